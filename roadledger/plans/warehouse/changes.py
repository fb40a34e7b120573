"""Merge the fleet update feed into vehicles (SCD Type 1) and drivers (SCD Type 2).

Each merge is a single store batch, so an interrupted merge leaves the previous tables readable. The result
depends only on the set of updates processed, regardless of ordering, duplicates or batch boundaries.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from roadledger.functions.temporal import is_within
from roadledger.operators.joins import as_of_join
from roadledger.operators.keys import SurrogateKeys
from roadledger.operators.versions import (
    MIN_VALID_FROM,
    detect_changes,
    upsert_latest,
    build_scd2_history,
)
from roadledger.plans.etl.transform import has_valid_times, valid_deliveries
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Batch, Snapshot, Store
from roadledger.sources.tables import Source, read_tables

JOB_NAME = "fleet_update_merge"
VEHICLE_MASTER_TABLE = "vehicle_master"
DRIVER_RECORDS_TABLE = "driver_records"
DRIVER_HISTORY_TABLE = "driver_history"

VEHICLE_ATTRIBUTES = (
    "license_plate",
    "vehicle_type",
    "capacity_kg",
    "fuel_type",
    "acquisition_date",
    "status",
)
DRIVER_ATTRIBUTES = (
    "employee_code",
    "first_name",
    "last_name",
    "license_number",
    "license_expiry",
    "phone",
    "hire_date",
    "status",
)

# Composite key that uniquely identifies a driver version.
_VERSION_KEYS = ("driver_id", "valid_from")


def filter_received_between(
    updates: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return updates received between ``since`` (inclusive) and ``before`` (exclusive)."""
    return updates.filter(is_within("received_at", since, before))


def _extract_update_records(updates: DataFrame, entity: str) -> DataFrame:
    valid_updates = updates.filter(
        f"{entity}_id IS NOT NULL AND {entity} IS NOT NULL AND effective_date IS NOT NULL"
    )
    return valid_updates.select(
        f"{entity}_id", f"{entity}.*", "effective_date", "update_id"
    )


def _to_initial_records(df: DataFrame) -> DataFrame:
    """Convert source rows to initial records, whose null effective date sorts before every update."""
    return df.withColumns(
        {
            "effective_date": lit(None).cast("date"),
            "update_id": lit(None).cast("bigint"),
        }
    )


def merge_fleet_updates(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    run_time: datetime,
    received_since: datetime | None = None,
) -> Snapshot:
    """Insert new vehicles and drivers from the source, and merge the updates received before ``run_time``."""
    store = Store(spark, warehouse)
    if (snapshot := store.snapshot()).has_run(JOB_NAME, run_time):
        return snapshot
    vehicles, drivers, updates = read_tables(
        spark, source, "vehicles", "drivers", "fleet_updates"
    )
    updates = filter_received_between(updates, received_since, run_time)
    with store.begin(JOB_NAME, run_time) as batch:
        insert_new_vehicles(batch, vehicles)
        merge_vehicles(batch, updates)
        merge_drivers(batch, updates, drivers)
    return batch


def _with_vehicle_key(records: DataFrame) -> DataFrame:
    return records.withColumn("vehicle_key", col("vehicle_id"))


def insert_new_vehicles(batch: Batch, vehicles: DataFrame) -> None:
    """Insert source vehicles that are not yet in the vehicle master table."""
    batch.insert_new(
        VEHICLE_MASTER_TABLE,
        _with_vehicle_key(_to_initial_records(vehicles)),
        "vehicle_id",
    )


def merge_vehicles(batch: Batch, updates: DataFrame) -> None:
    """Upsert the latest full record for each vehicle by effective date, breaking ties by highest update ID."""
    records = _with_vehicle_key(_extract_update_records(updates, "vehicle"))
    merged = upsert_latest(
        batch.read(VEHICLE_MASTER_TABLE),
        records,
        ["vehicle_id"],
        ["effective_date", "update_id"],
    )
    batch.replace(VEHICLE_MASTER_TABLE, merged)


def diff_vehicles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each vehicle in ``after`` with its ``before`` record and its change type in ``action``."""
    return detect_changes(before, after, "vehicle_id", VEHICLE_ATTRIBUTES)


def _extract_driver_updates(updates: DataFrame) -> DataFrame:
    return _extract_update_records(updates, "driver").filter(
        col("effective_date") > MIN_VALID_FROM
    )


def _merge_driver_records(records: DataFrame, new_records: DataFrame) -> DataFrame:
    return upsert_latest(
        records, new_records, ["driver_id", "effective_date"], ["update_id"]
    )


def _build_driver_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 driver versions with a null placeholder for the surrogate key."""
    null_key = lit(None).cast("bigint").alias("driver_key")
    versions = build_scd2_history(
        records, "driver_id", "effective_date", DRIVER_ATTRIBUTES
    )
    return versions.select(
        "driver_id",
        "valid_from",
        null_key,
        *DRIVER_ATTRIBUTES,
        "valid_to",
        "is_current",
    )


def _store_history(batch: Batch, versions: DataFrame) -> None:
    SurrogateKeys(_VERSION_KEYS).store(
        batch, DRIVER_HISTORY_TABLE, versions, "driver_key"
    )


def driver_history(drivers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the full driver history from scratch. Merging the same updates incrementally gives the same rows."""
    versions = materialize(
        _build_driver_versions(
            _merge_driver_records(
                _to_initial_records(drivers), _extract_driver_updates(updates)
            )
        ),
        "versions",
    )
    return SurrogateKeys(_VERSION_KEYS).settled(versions).add_to(versions, "driver_key")


def insert_new_drivers(batch: Batch, drivers: DataFrame) -> None:
    """Insert the source row as the initial record for each driver that does not have one yet."""
    _merge_into_history(batch, _find_new_drivers(batch, drivers))


def merge_drivers(
    batch: Batch, updates: DataFrame, drivers: DataFrame | None = None
) -> None:
    """Merge updates, including backdated ones, into the history and insert new ``drivers`` in the same pass."""
    records = _extract_driver_updates(updates)
    _merge_into_history(
        batch,
        (
            records
            if drivers is None
            else records.unionByName(_find_new_drivers(batch, drivers))
        ),
    )


def _find_new_drivers(snapshot: Snapshot, drivers: DataFrame) -> DataFrame:
    if snapshot.count(DRIVER_RECORDS_TABLE):
        drivers = drivers.join(
            snapshot.read(DRIVER_RECORDS_TABLE).filter("effective_date IS NULL"),
            "driver_id",
            "left_anti",
        )
    return _to_initial_records(drivers)


def _merge_into_history(batch: Batch, records: DataFrame) -> None:
    """Merge ``records`` into the history, rebuilding versions only for the affected drivers.

    The latest record per driver and effective date is stored alongside the versions, because a no-op update
    can become a real change when a backdated update is inserted before it.
    """
    batch.create(DRIVER_RECORDS_TABLE, records.schema)
    batch.replace(
        DRIVER_RECORDS_TABLE,
        _merge_driver_records(batch.read(DRIVER_RECORDS_TABLE), records),
    )
    if DRIVER_HISTORY_TABLE not in batch:
        _store_history(batch, _build_driver_versions(batch.read(DRIVER_RECORDS_TABLE)))
        return
    affected_ids = records.select("driver_id").distinct()
    rebuilt_versions = _build_driver_versions(
        batch.read(DRIVER_RECORDS_TABLE).join(affected_ids, "driver_id", "left_semi")
    )
    _store_history(
        batch,
        batch.read(DRIVER_HISTORY_TABLE)
        .join(affected_ids, "driver_id", "left_anti")
        .unionByName(rebuilt_versions),
    )


def with_driver_version(
    trips: DataFrame, history: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``event_date`` (the arrival date) and the driver's key and ``attributes`` as of that date."""
    # The initial version also covers dates before its nominal valid_from.
    valid_from = when(col("valid_from") > MIN_VALID_FROM, col("valid_from")).otherwise(
        expr("DATE '0001-01-01'")
    )
    versions = history.select(
        "driver_id", valid_from.alias("valid_from"), "driver_key", *attributes
    )
    trips_with_date = trips.withColumn(
        "event_date", col("arrival_datetime").cast("date")
    )
    return as_of_join(
        trips_with_date, versions, ["driver_id"], "event_date", "valid_from", "trip_id"
    )


def deliveries_with_license(
    deliveries: DataFrame, trips: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each valid delivery to its driver's version as of the arrival date, and flag expired licenses."""
    completed_trips = trips.filter(has_valid_times()).select(
        "trip_id", "driver_id", "departure_datetime", "arrival_datetime"
    )
    driver_versions = history.withColumnRenamed("status", "driver_status")
    trips_with_driver = with_driver_version(
        completed_trips,
        driver_versions,
        "driver_status",
        "license_number",
        "license_expiry",
    )
    return valid_deliveries(deliveries, trips_with_driver).select(
        "delivery_id",
        "event_date",
        "driver_id",
        "driver_key",
        col("driver_status").alias("status"),
        "license_number",
        "license_expiry",
        (col("license_expiry") < col("event_date")).alias("license_expired"),
    )
