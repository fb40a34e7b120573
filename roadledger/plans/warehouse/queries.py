"""Queries that build the star schema and its dimensions from a source in a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.defaults import (
    RECENT_RUNS,
    RECOVERY_POINT,
    RUN_TIME,
    STAR_REFRESH_TIMES,
    TODAY,
    VEHICLE_MERGE_TIMES,
    YEAR_START,
)
from roadledger.plans.warehouse import (
    calendars,
    changes,
    dimensions,
    history,
    model,
    refresh,
    star,
    views,
)
from roadledger.sources.scratch import new_scratch_path
from roadledger.sources.store import Snapshot, Store
from roadledger.sources.tables import (
    Source,
    read_table,
    read_tables,
    create_small_dataframe,
)


def _build_scratch_star(spark: SparkSession, source: Source) -> Snapshot:
    return star.build_star(
        spark, source, new_scratch_path(spark, "warehouse"), RUN_TIME
    )


def star_warehouse_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the full star schema and return the facts joined to their dimensions."""
    columns_by_key = {
        f"{dimension}_key": [f"{dimension}_id"]
        for dimension in ("vehicle", "driver", "route")
    }
    return star.join_facts_to_dimensions(
        _build_scratch_star(spark, source),
        **columns_by_key,
        customer_key=["customer_name"],
    ).select(
        "delivery_id",
        "delivery_key",
        "date_key",
        "scheduled_time_key",
        "delivered_time_key",
        "vehicle_id",
        "driver_id",
        "route_id",
        "customer_name",
        "distance_km",
        "fuel_efficiency_km_per_liter",
        "has_signature",
        "is_damaged",
        "etl_batch_id",
    )


def star_nightly_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run three nightly incremental refreshes and return the facts joined to their dimensions."""
    warehouse = new_scratch_path(spark, "warehouse")
    *_, snapshot = (
        refresh.refresh_star(spark, source, warehouse, run_time)
        for run_time in STAR_REFRESH_TIMES
    )
    facts = star.join_facts_to_dimensions(
        snapshot,
        date_key=["full_date"],
        vehicle_key=["license_plate"],
        driver_key=["status AS driver_status", "license_expiry"],
        route_key=["route_code"],
        customer_key=["customer_name", "customer_type"],
    )
    dimension_columns = (
        "full_date",
        "license_plate",
        "driver_status",
        "license_expiry",
        "route_code",
        "customer_name",
    )
    return facts.select(
        "delivery_id", "etl_batch_id", *dimension_columns, "customer_type"
    )


def warehouse_catalog_publish(
    spark: SparkSession, source: Source, *, schema: str = views.DEFAULT_SCHEMA
) -> DataFrame:
    """Build and publish the star schema twice, then summarize each table and view by name from a new session."""
    warehouse = new_scratch_path(spark, "warehouse")
    previous_run_time = RECENT_RUNS[-2]
    views.publish(
        star.build_star(
            spark,
            source,
            warehouse,
            previous_run_time,
            arrived_before=previous_run_time,
        ),
        schema,
    )
    star.build_star(spark, source, warehouse, RUN_TIME)

    def build_summary_sql(name: str) -> str:
        kind = "view" if name in views.ROLE_VIEWS else "table"
        revenue = (
            "sum(revenue_per_delivery)"
            if name in (model.FACT_TABLE, views.SALES_VIEW)
            else "NULL"
        )
        return f"SELECT '{name}', '{kind}', count(*), {revenue} FROM `{schema}`.{name}"

    summary_rows = (
        spark.newSession()
        .sql(
            " UNION ALL ".join(
                map(build_summary_sql, (*model.STAR_TABLES, *views.ROLE_VIEWS))
            )
        )
        .collect()
    )
    return create_small_dataframe(
        spark,
        summary_rows,
        "object_name string, kind string, row_count bigint, total_revenue decimal(20,2)",
    )


def _create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "warehouse"))


def _stored(table: str, dim_df: DataFrame) -> DataFrame:
    """Write a dimension to a scratch store and read it back."""
    return _create_scratch_store(dim_df.sparkSession).publish(
        table, model.align_to_schema(dim_df, table)
    )


def _move_key_first(natural_key: str, dim_df: DataFrame) -> DataFrame:
    return dim_df.select(
        natural_key, *(name for name in dim_df.columns if name != natural_key)
    )


def dim_date_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension for all years covered by trips, with ISO weeks, holidays and fiscal periods."""
    days = calendars.days_of_trip_years(read_table(spark, source, "trips"))
    return _stored("dim_date", calendars.dim_date(days))


def dim_time_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the time dimension at minute grain, with time-of-day periods, shifts and departure counts."""
    minutes = _stored("dim_time", calendars.dim_time(spark))
    return calendars.count_departures_by_minute(
        minutes, read_table(spark, source, "trips")
    )


def dim_vehicle_build(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Build the vehicle dimension with age and last maintenance date."""
    vehicles, maintenance = read_tables(spark, source, "vehicles", "maintenance")
    dim_df = dimensions.with_last_service(
        dimensions.dim_vehicle(vehicles, as_of), maintenance, as_of
    )
    return _move_key_first("vehicle_id", _stored("dim_vehicle", dim_df))


def dim_driver_build(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Build the driver dimension with experience and a performance category based on deliveries."""
    drivers, trips, deliveries = read_tables(
        spark, source, "drivers", "trips", "deliveries"
    )
    valid_trips, limit_minutes = star.timed_trips(deliveries, trips, "driver_id")
    dim_df = dimensions.with_performance(
        dimensions.dim_driver(drivers, as_of), valid_trips, limit_minutes
    )
    return _stored("dim_driver", dim_df).drop(
        "driver_key", "valid_from", "valid_to", "is_current"
    )


def dim_route_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the route dimension with difficulty level and route type."""
    return _move_key_first(
        "route_id",
        _stored("dim_route", dimensions.dim_route(read_table(spark, source, "routes"))),
    )


def dim_customer_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer dimension from the names on deliveries, with type, first delivery and volume category."""
    tables = read_tables(
        spark, source, "deliveries", "trips", "routes", "customer_types"
    )
    with _create_scratch_store(spark).begin() as batch:
        star.store_customers(batch, dimensions.customer_profiles(*tables))
    return _move_key_first(
        "customer_name", batch.read("dim_customer").drop("customer_id")
    )


def vehicle_scd1_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the update feed into the vehicles (SCD Type 1) and return each vehicle with its merge action."""
    vehicles, updates = read_tables(spark, source, "vehicles", "fleet_updates")
    store = _create_scratch_store(spark)
    with store.begin() as batch:
        changes.insert_new_vehicles(batch, vehicles)
    before = store.read(changes.VEHICLE_MASTER_TABLE)
    with store.begin(changes.JOB_NAME, RUN_TIME) as batch:
        changes.merge_vehicles(batch, updates)
    merged = changes.diff_vehicles(before, store.read(changes.VEHICLE_MASTER_TABLE))
    return merged.select(
        "vehicle_id", "vehicle_key", *changes.VEHICLE_ATTRIBUTES, "action"
    )


def dimension_time_travel(spark: SparkSession, source: Source) -> DataFrame:
    """Replay four vehicle merges, then compare an earlier snapshot with the current table."""
    vehicles, updates = read_tables(spark, source, "vehicles", "fleet_updates")
    store = _create_scratch_store(spark)
    with store.begin() as batch:
        changes.insert_new_vehicles(batch, vehicles)
    for since, merged_at in zip((None, *VEHICLE_MERGE_TIMES), VEHICLE_MERGE_TIMES):
        with store.begin(changes.JOB_NAME, merged_at) as batch:
            changes.merge_vehicles(
                batch, changes.filter_received_between(updates, since, merged_at)
            )
    history.expire_history(store, RUN_TIME)
    historical_vehicles = history.get_snapshot_as_of(
        store, RECOVERY_POINT, RUN_TIME
    ).read(changes.VEHICLE_MASTER_TABLE)
    return (
        changes.diff_vehicles(
            historical_vehicles, store.read(changes.VEHICLE_MASTER_TABLE)
        )
        .filter(col("before").isNotNull())
        .select(
            "vehicle_id",
            "before.license_plate",
            "before.capacity_kg",
            "before.status",
            col("status").alias("current_status"),
            (col("action") == "updated").alias("changed_since"),
        )
    )


def driver_scd2_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 driver history after two merges: prior years' updates, then the current year's."""
    drivers, updates = read_tables(spark, source, "drivers", "fleet_updates")
    store = _create_scratch_store(spark)
    with store.begin() as batch:
        changes.insert_new_drivers(batch, drivers)
    with store.begin(changes.JOB_NAME, YEAR_START) as batch:
        changes.merge_drivers(
            batch, changes.filter_received_between(updates, before=YEAR_START)
        )
    with store.begin(changes.JOB_NAME, RUN_TIME) as batch:
        changes.merge_drivers(
            batch, changes.filter_received_between(updates, since=YEAR_START)
        )
    return store.read(changes.DRIVER_HISTORY_TABLE)


def fact_driver_version_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Join each valid delivery to its driver's version as of the arrival date, and flag expired licenses."""
    versions = changes.driver_history(
        *read_tables(spark, source, "drivers", "fleet_updates")
    )
    return changes.deliveries_with_license(
        *read_tables(spark, source, "deliveries", "trips"), versions
    )


def sales_deliveries_view(spark: SparkSession, source: Source) -> DataFrame:
    """Build the star schema and return the sales view: customers and revenue, excluding government customers."""
    return views.register_role_view(
        _build_scratch_star(spark, source), views.SALES_VIEW
    )


def operations_deliveries_view(spark: SparkSession, source: Source) -> DataFrame:
    """Build the star schema and return the operations view: fleet, route, customer and performance details."""
    return views.register_role_view(
        _build_scratch_star(spark, source), views.OPERATIONS_VIEW
    )
