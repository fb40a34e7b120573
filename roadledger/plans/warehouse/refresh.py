"""Refresh the star schema incrementally each night, without rebuilding the fact table.

Each run is a single store batch. It loads new dimension rows, fleet updates and calendar dates, appends new
deliveries, and rekeys existing facts for late-arriving dimension rows and backdated driver versions.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    struct,
    substring_index,
)

from roadledger.functions.temporal import is_within
from roadledger.operators.joins import skew_join
from roadledger.plans.warehouse import (
    calendars,
    changes,
    dimensions,
    model,
    star,
    views,
)
from roadledger.session import run_concurrently
from roadledger.sources.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from roadledger.sources.store import Batch, TablePart, Snapshot, Store
from roadledger.sources.tables import (
    Source,
    read_table_snapshot,
    read_table,
    read_tables,
)

JOB_NAME = "star_refresh"

_DIMENSIONS = ("vehicle", "driver", "route")
_DIMENSION_KEYS = [f"{dimension}_key" for dimension in _DIMENSIONS]
# Facts use a warehouse-generated tracking number and take their timing from the trip.
_UNUSED_DELIVERY_COLUMNS = ("delivery_address", "tracking_number", "scheduled_datetime")


def refresh_star(
    spark: SparkSession, source: Source, warehouse: str, run_time: datetime
) -> Snapshot:
    """Refresh the star schema up to ``run_time``, creating it if needed. Already completed runs are skipped.

    Includes trip arrivals, received updates, vehicle acquisitions and driver hires before ``run_time``, plus
    vehicles and drivers with a null date. Existing facts keep their measures, on-time flag and batch ID.
    """
    store = Store(spark, warehouse)
    if not (previous_snapshot := store.snapshot()).has_run(JOB_NAME, run_time):
        with scratch_scope(spark), store.begin(JOB_NAME, run_time) as batch:
            _stage_refresh(batch, previous_snapshot, source, run_time)
    views.republish(snapshot := store.snapshot())
    return snapshot


def _stage_refresh(
    batch: Batch, previous_snapshot: Snapshot, source: Source, run_time: datetime
) -> None:
    spark = batch.spark
    model.create_tables(batch)
    all_trips = read_table_snapshot(spark, source, "trips")
    deliveries = read_table_snapshot(spark, source, "deliveries")
    trips = all_trips.filter(is_within("arrival_datetime", before=run_time))
    routes, customer_types = read_tables(spark, source, "routes", "customer_types")
    customers = dimensions.customer_profiles(deliveries, trips, routes, customer_types)
    results = run_concurrently(
        spark,
        {
            "timing": partial(star.timed_trips, deliveries, trips, *star.TRIP_COLUMNS),
            "customers": partial(
                dimensions.merge_customers, batch, customers, overwrite=True
            ),
            "calendars": partial(calendars.extend_calendars, batch, trips),
            "routes": partial(_merge_routes, batch, routes),
            "vehicles": partial(_merge_vehicles, batch, source, run_time),
            "drivers": partial(_merge_drivers, batch, source, run_time),
        },
    )
    valid_trips, limit_minutes = results["timing"]
    drivers = dimensions.dim_driver(
        batch.read(changes.DRIVER_HISTORY_TABLE), run_time.date()
    )
    star.store_shaped(
        batch,
        "dim_driver",
        dimensions.with_performance(drivers, valid_trips, limit_minutes),
    )

    if previous_snapshot.count(model.FACT_TABLE):
        _rekey_facts(batch, previous_snapshot, all_trips)
        deliveries = deliveries.join(
            previous_snapshot.read(model.FACT_TABLE).select("delivery_id"),
            "delivery_id",
            "left_anti",
        )
        deliveries = materialize(deliveries.drop(*_UNUSED_DELIVERY_COLUMNS), "pending")
        valid_trips = materialize(
            valid_trips.join(deliveries.select("trip_id").distinct(), "trip_id"),
            "pending-trips",
        )
    keyed_trips = star.resolve_trip_keys(valid_trips, batch, versioned_drivers=True)
    facts = star.build_facts(
        deliveries, keyed_trips, results["customers"], limit_minutes, run_time
    )
    star.audit(
        batch,
        JOB_NAME,
        run_time,
        batch.append(
            model.FACT_TABLE, model.align_to_schema(facts, model.FACT_TABLE)
        ).rows,
    )


def _read_before_run_time(
    batch: Batch, source: Source, table: str, time_column: str, run_time: datetime
) -> DataFrame:
    return read_table(batch.spark, source, table).filter(
        isnull(time_column) | is_within(time_column, before=run_time)
    )


def _merge_vehicles(batch: Batch, source: Source, run_time: datetime) -> None:
    changes.insert_new_vehicles(
        batch,
        _read_before_run_time(batch, source, "vehicles", "acquisition_date", run_time),
    )
    changes.merge_vehicles(
        batch,
        _read_before_run_time(batch, source, "fleet_updates", "received_at", run_time),
    )
    as_of = run_time.date()
    maintenance = read_table(batch.spark, source, "maintenance")
    vehicles = dimensions.dim_vehicle(batch.read(changes.VEHICLE_MASTER_TABLE), as_of)
    star.store_shaped(
        batch, "dim_vehicle", dimensions.with_last_service(vehicles, maintenance, as_of)
    )


def _merge_drivers(batch: Batch, source: Source, run_time: datetime) -> None:
    drivers = _read_before_run_time(batch, source, "drivers", "hire_date", run_time)
    changes.merge_drivers(
        batch,
        _read_before_run_time(batch, source, "fleet_updates", "received_at", run_time),
        drivers,
    )


def _merge_routes(batch: Batch, routes: DataFrame) -> None:
    """Upsert routes, retaining those deleted from the source because existing facts may reference them."""
    deleted_routes = batch.read("dim_route").join(routes, "route_id", "left_anti")
    batch.replace(
        "dim_route",
        model.align_to_schema(dimensions.dim_route(routes), "dim_route").unionByName(
            deleted_routes
        ),
    )


def _rekey_facts(batch: Batch, previous_snapshot: Snapshot, trips: DataFrame) -> None:
    """Re-resolve the dimension keys of existing facts, rewriting only the folders in which a key changes.

    Trips deleted from the source are resolved using the dimension rows their facts already reference.
    """
    folder = substring_index(
        substring_index("_metadata.file_path", "/", -3), "/", 2
    ).alias("folder")
    existing_keys = (
        previous_snapshot.read(model.FACT_TABLE)
        .select("trip_id", "date_key", struct(_DIMENSION_KEYS).alias("old"), folder)
        .distinct()
    )
    previous_driver_keys = previous_snapshot.read("dim_driver").selectExpr(
        "driver_key AS old_key", "driver_id AS old_driver_id"
    )
    trips_with_natural_keys = (
        existing_keys.join(trips, "trip_id", "left")
        .join(previous_driver_keys, col("old.driver_key") == col("old_key"), "left")
        .select(
            *existing_keys.columns,
            coalesce("old.vehicle_key", "vehicle_id").alias("vehicle_id"),
            coalesce("old_driver_id", "driver_id").alias("driver_id"),
            coalesce("old.route_key", "route_id").alias("route_id"),
            expr(
                "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
            ).alias("arrival_datetime"),
        )
    )
    keyed_trips = star.with_dimension_keys(
        materialize(trips_with_natural_keys, "stored-trips"),
        batch,
        versioned_drivers=True,
    )
    key_changes = keyed_trips.select(
        *existing_keys.columns, struct(_DIMENSION_KEYS).alias("new")
    ).filter("old != new")
    key_changes, totals = materialize_with_totals(
        key_changes, "moved-trips", folders=collect_set("folder")
    )
    if affected_parts := [
        part
        for part in previous_snapshot.parts(model.FACT_TABLE)
        if part.folder in totals["folders"]
    ]:
        _rewrite_fact_parts(
            batch, affected_parts, key_changes.drop("folder").distinct()
        )


def _rewrite_fact_parts(
    batch: Batch, parts: list[TablePart], key_changes: DataFrame
) -> None:
    facts = batch.read(model.FACT_TABLE, parts).withColumn(
        "old", struct(_DIMENSION_KEYS)
    )
    rekeyed = skew_join(facts, key_changes, ["trip_id", "date_key", "old"], "left")
    batch.withdraw(model.FACT_TABLE, parts)
    batch.append(
        model.FACT_TABLE,
        rekeyed.withColumns(
            {key: coalesce("new", "old")[key] for key in _DIMENSION_KEYS}
        ),
    )
