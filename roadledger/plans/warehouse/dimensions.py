"""Build the vehicle, driver, route and customer dimensions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from roadledger.functions.numeric import bucketize
from roadledger.functions.temporal import whole_months_between
from roadledger.functions.text import full_name
from roadledger.operators.keys import SurrogateKeys
from roadledger.operators.versions import MIN_VALID_FROM
from roadledger.plans.etl.on_time import is_on_time
from roadledger.plans.warehouse import model
from roadledger.sources.store import Batch

# Inclusive lower bound for each label; lower values map to 'Bajo', 'Fácil' and 'Ocasional' respectively.
PERFORMANCE_SHARE_THRESHOLDS = {"Medio": 0.4, "Alto": 0.6}
DIFFICULTY_KM_THRESHOLDS = {"Medio": 300, "Difícil": 700}
CATEGORY_DELIVERY_THRESHOLDS = {"Regular": 25, "Premium": 35}

RURAL_SPEED_THRESHOLD_KMH = 65


def _with_scd_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "valid_from": lit(MIN_VALID_FROM),
            "valid_to": lit(None).cast("date"),
            "is_current": lit(True),
        }
    )


def dim_vehicle(vehicles: DataFrame, as_of: date) -> DataFrame:
    """Build the vehicle dimension, adding each vehicle's key and age in whole months."""
    age = whole_months_between("acquisition_date", as_of)
    return _with_scd_defaults(
        vehicles.withColumns({"vehicle_key": col("vehicle_id"), "age_months": age})
    )


def with_last_service(
    vehicles: DataFrame, maintenance: DataFrame, as_of: date
) -> DataFrame:
    """Add each vehicle's ``last_maintenance_date`` on or before ``as_of``."""
    past_maintenance = maintenance.filter(col("maintenance_date") <= as_of)
    latest_maintenance = past_maintenance.groupBy("vehicle_id").agg(
        F.max("maintenance_date").alias("last_maintenance_date")
    )
    return vehicles.join(latest_maintenance, "vehicle_id", "left")


def dim_driver(drivers: DataFrame, as_of: date) -> DataFrame:
    """Build the driver dimension, adding each driver's full name and experience in whole months.

    ``drivers`` is either the source table, whose IDs are used as keys, or an SCD Type 2 history with surrogate keys.
    """
    if "driver_key" not in drivers.columns:
        drivers = _with_scd_defaults(drivers.withColumn("driver_key", col("driver_id")))
    experience = whole_months_between("hire_date", as_of)
    return drivers.withColumns(
        {"full_name": full_name(), "experience_months": experience}
    )


def with_performance(
    drivers: DataFrame,
    valid_trips: DataFrame,
    on_time_limit: float | None,
    category_thresholds: Mapping[str, float] = PERFORMANCE_SHARE_THRESHOLDS,
) -> DataFrame:
    """Add each driver's on-time share and performance category; both are null without valid deliveries."""
    on_time_count = F.sum(
        when(is_on_time(on_time_limit), col("deliveries")).otherwise(0)
    )
    on_time_shares = valid_trips.groupBy("driver_id").agg(
        (on_time_count / F.sum("deliveries")).alias("on_time_share")
    )
    drivers_with_share = drivers.join(on_time_shares, "driver_id", "left")
    return drivers_with_share.withColumn(
        "performance_category",
        bucketize("on_time_share", category_thresholds, below="Bajo"),
    )


def dim_route(
    routes: DataFrame,
    difficulty_thresholds: Mapping[str, float] = DIFFICULTY_KM_THRESHOLDS,
    rural_threshold_kmh: int = RURAL_SPEED_THRESHOLD_KMH,
) -> DataFrame:
    """Build the route dimension, deriving difficulty from distance and route type from cities and planned speed."""
    distance = col("distance_km")
    hours = col("estimated_duration_hours")
    route_type = (
        when(col("origin_city") == col("destination_city"), "Urbana")
        .when((hours > 0) & (distance < hours * rural_threshold_kmh), "Rural")
        .when((hours > 0) & distance.isNotNull(), "Interurbana")
    )
    return routes.withColumns(
        {
            "route_key": col("route_id"),
            "difficulty_level": bucketize(
                distance, difficulty_thresholds, below="Fácil"
            ),
            "route_type": route_type,
        }
    )


def with_customer_type(customers: DataFrame, customer_types: DataFrame) -> DataFrame:
    """Look up the customer type by exact name. Unmatched names get the default; a matched null type stays null."""
    joined = customers.join(
        customer_types.withColumn("_listed", lit(True)), "customer_name", "left"
    )
    customer_type = when(col("_listed"), col("customer_type")).otherwise(
        model.DEFAULT_CUSTOMER_TYPE
    )
    return joined.withColumn("customer_type", customer_type).drop("_listed")


def get_customer_keys() -> SurrogateKeys:
    """Return the surrogate key generator for customer names. The default customer's key matches the nightly load."""
    is_default = col("customer_name") == model.DEFAULT_CUSTOMER_NAME
    key_expr = when(is_default, model.DEFAULT_CUSTOMER_KEY).otherwise(
        xxhash64("customer_name")
    )
    return SurrogateKeys(["customer_name"], key_expr)


def with_customer_key(
    deliveries: DataFrame, keys: SurrogateKeys, *key_columns: str
) -> DataFrame:
    """Replace the customer name with its surrogate key to keep the name out of downstream shuffles."""
    return keys.add_to(
        deliveries.withColumn("customer_name", model.customer_name()), *key_columns
    ).drop("customer_name")


def merge_customers(
    batch: Batch, customers: DataFrame, overwrite: bool
) -> SurrogateKeys:
    """Merge customers into ``dim_customer`` and return the generator that assigns their keys to facts."""
    dim_df = model.align_to_schema(customers, "dim_customer")
    return get_customer_keys().merge(
        batch,
        "dim_customer",
        dim_df,
        "customer_key",
        "customer_id",
        overwrite=overwrite,
    )


def customer_profiles(
    deliveries: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    customer_types: DataFrame,
    category_thresholds: Mapping[str, int] = CATEGORY_DELIVERY_THRESHOLDS,
) -> DataFrame:
    """Return one row per exact customer name with its type, volume category, and first delivery date and city."""
    completed_delivery = when(
        col("delivered_datetime").isNotNull(),
        struct("delivered_datetime", "delivery_id", "trip_id"),
    )
    # min() on a struct forces a sort-based aggregation, and a hash sorts faster than names with a common prefix.
    customers = (
        deliveries.groupBy(xxhash64(model.customer_name()), model.customer_name())
        .agg(
            count("*").alias("total_deliveries"),
            F.min(completed_delivery).alias("first"),
        )
        .select(
            "customer_name",
            "total_deliveries",
            "first.delivered_datetime",
            "first.trip_id",
        )
    )
    cities = trips.join(routes, "route_id").select(
        "trip_id", col("destination_city").alias("city")
    )
    return (
        with_customer_type(customers, customer_types)
        .join(cities, "trip_id", "left")
        .select(
            "customer_name",
            "customer_type",
            "city",
            col("delivered_datetime").cast("date").alias("first_delivery_date"),
            "total_deliveries",
            bucketize("total_deliveries", category_thresholds, below="Ocasional").alias(
                "customer_category"
            ),
        )
    )
