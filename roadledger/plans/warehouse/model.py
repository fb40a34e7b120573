"""Warehouse table schemas. The first column of each table is its primary key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from roadledger.operators.conform import storage_schema
from roadledger.sources.store import Batch

FACT_TABLE = "fact_deliveries"
CONTROL_TABLE = "control_daily_aggregates"
STAGING_TABLE = "staging_daily_load"
STAGING_DELIVERIES_TABLE = "staging_deliveries"

# Default customer for deliveries with no customer name, and default type for customers not listed by the sales office.
DEFAULT_CUSTOMER_KEY = 1
DEFAULT_CUSTOMER_NAME = "Consumidor Final"
DEFAULT_CUSTOMER_TYPE = "Individual"

# Downstream consumers depend on these column names and varchar lengths.
TABLE_SCHEMAS = {
    "dim_date": """
        date_key int not null, full_date date not null, day_of_week int, day_name varchar(10),
        day_of_month int, day_of_year int, week_of_year int, month_num int, month_name varchar(10),
        quarter int, year int, is_weekend boolean, is_holiday boolean, holiday_name varchar(50),
        fiscal_quarter int, fiscal_year int""",
    "dim_time": """
        time_key int not null, hour int, minute int, second int, time_of_day varchar(20),
        hour_24 varchar(5), hour_12 varchar(8), am_pm varchar(2), is_business_hour boolean,
        shift varchar(20)""",
    "dim_vehicle": """
        vehicle_key bigint not null, vehicle_id bigint not null, license_plate varchar(20),
        vehicle_type varchar(50), capacity_kg decimal(10,2), fuel_type varchar(20), acquisition_date date,
        age_months int, status varchar(20), last_maintenance_date date,
        valid_from date, valid_to date, is_current boolean""",
    "dim_driver": """
        driver_key bigint not null, driver_id bigint not null, employee_code varchar(20),
        full_name varchar(200), license_number varchar(50), license_expiry date, phone varchar(20),
        hire_date date, experience_months int, status varchar(20), on_time_share double,
        performance_category varchar(20), valid_from date, valid_to date, is_current boolean""",
    "dim_route": """
        route_key bigint not null, route_id bigint not null, route_code varchar(20),
        origin_city varchar(100), destination_city varchar(100), distance_km decimal(10,2),
        estimated_duration_hours decimal(5,2), toll_cost decimal(10,2), difficulty_level varchar(20),
        route_type varchar(20)""",
    "dim_customer": """
        customer_key bigint not null, customer_id bigint, customer_name varchar(200),
        customer_type varchar(50), city varchar(100), first_delivery_date date, total_deliveries bigint,
        customer_category varchar(20)""",
    FACT_TABLE: """
        delivery_key bigint not null, date_key int, scheduled_time_key int, delivered_time_key int,
        vehicle_key bigint, driver_key bigint, route_key bigint, customer_key bigint, named_customer_key bigint,
        delivery_id bigint not null, trip_id bigint not null, tracking_number varchar(50),
        package_weight_kg decimal(10,2), distance_km decimal(10,2), fuel_consumed_liters decimal(10,2),
        delivery_time_minutes decimal(12,2), delay_minutes decimal(12,2), deliveries_per_hour decimal(14,2),
        fuel_efficiency_km_per_liter decimal(5,2), cost_per_delivery decimal(10,2),
        revenue_per_delivery decimal(10,2), is_on_time boolean, on_time_limit_minutes double,
        is_damaged boolean, has_signature boolean, delivery_status varchar(20),
        etl_batch_id bigint, etl_timestamp timestamp_ntz""",
    CONTROL_TABLE: """
        batch_id bigint not null, job string, extraction_date timestamp_ntz, records_extracted bigint,
        records_transformed bigint, records_loaded bigint, errors bigint, records_on_time bigint,
        records_delayed bigint, total_deliveries bigint, total_revenue decimal(20,2),
        total_fuel_liters decimal(20,2), delayed_deliveries_count bigint""",
    STAGING_TABLE: "event_id bigint not null, raw_data variant, load_timestamp timestamp_ntz",
    STAGING_DELIVERIES_TABLE: """
        delivery_id bigint not null, trip_id bigint not null, tracking_number varchar(50),
        customer_name varchar(200), delivery_address string, package_weight_kg decimal(10,2),
        scheduled_datetime timestamp_ntz, delivered_datetime timestamp_ntz, delivery_status varchar(20),
        recipient_signature boolean, is_damaged boolean, load_timestamp timestamp_ntz""",
}

# Maps each fact foreign key to its dimension table. ``customer_key`` is the billed customer, which the nightly
# load sets to the default customer; ``named_customer_key`` always references the customer named on the delivery.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "scheduled_time_key": "dim_time",
    "delivered_time_key": "dim_time",
    "vehicle_key": "dim_vehicle",
    "driver_key": "dim_driver",
    "route_key": "dim_route",
    "customer_key": "dim_customer",
    "named_customer_key": "dim_customer",
}

STAR_TABLES = (FACT_TABLE, *dict.fromkeys(FOREIGN_KEYS.values()))


def get_primary_key(table: str) -> str:
    return TABLE_SCHEMAS[table].split()[0]


def natural_key(dimension: str) -> str:
    """Return the name of a dimension's natural key column, such as ``driver_id`` for ``dim_driver``."""
    return f"{dimension.removeprefix('dim_')}_id"


def create_tables(batch: Batch) -> None:
    """Create the warehouse tables that do not exist yet."""
    for table, ddl in TABLE_SCHEMAS.items():
        if table not in batch:
            batch.create(table, storage_schema(ddl))


def align_to_schema(
    df: DataFrame, table: str, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Align ``df`` to a warehouse table's schema without dropping rows or enforcing varchar lengths.

    Missing columns are filled from ``defaults``, or with null.
    """
    schema = storage_schema(TABLE_SCHEMAS[table])
    existing_columns = df.columns
    missing_columns = {
        name: (defaults or {}).get(name, lit(None))
        for name in schema.names
        if name not in existing_columns
    }
    return df.withColumns(missing_columns).to(schema)


def customer_name() -> Column:
    """Return the ``customer_name`` column with nulls replaced by the default customer name."""
    return coalesce("customer_name", lit(DEFAULT_CUSTOMER_NAME)).alias("customer_name")
