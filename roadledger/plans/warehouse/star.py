"""Build the full star schema: six dimensions and the delivery fact table, checked for referential integrity."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, desc, try_divide

from roadledger.functions.temporal import is_within, time_key
from roadledger.operators.keys import SurrogateKeys, find_key_violations
from roadledger.plans.etl import transform
from roadledger.plans.etl.nightly import append_control_totals
from roadledger.plans.etl.on_time import flag_on_time, on_time_limit
from roadledger.plans.warehouse import calendars, changes, dimensions, model, views
from roadledger.session import run_concurrently
from roadledger.sources.scratch import materialize, scratch_scope
from roadledger.sources.store import Batch, Snapshot, Store
from roadledger.sources.tables import Source, read_table_snapshot, read_tables

JOB_NAME = "star_build"

# Trip columns required to build the fact table.
TRIP_COLUMNS = (
    "trip_id",
    "vehicle_id",
    "driver_id",
    "route_id",
    "arrival_datetime",
    "date_key",
    "scheduled_time_key",
    "trip_fuel_liters",
    "deliveries_in_trip",
)


class KeyIntegrityError(RuntimeError):
    """Raised when a fact's primary key is duplicated or a foreign key does not match exactly one dimension row."""


def build_star(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    run_time: datetime,
    arrived_before: datetime | None = None,
) -> Snapshot:
    """Rebuild the star schema from the source in one batch, committed only if the key integrity checks pass.

    If fleet updates have been merged, vehicles and drivers are read from the warehouse, along with any new ones
    from the source. The driver dimension then holds every version, and each fact references the one valid on
    its arrival date. ``arrived_before`` excludes later trips so that a past build can be replayed.
    """
    store = Store(spark, warehouse)
    if not store.snapshot().has_run(JOB_NAME, run_time):
        with scratch_scope(spark), store.begin(JOB_NAME, run_time) as batch:
            _stage_build(batch, source, run_time, arrived_before)
    views.republish(snapshot := store.snapshot())
    return snapshot


def _stage_build(
    batch: Batch, source: Source, run_time: datetime, arrived_before: datetime | None
) -> None:
    spark, as_of = batch.spark, run_time.date()
    vehicles, drivers = read_tables(spark, source, "vehicles", "drivers")
    if changes.VEHICLE_MASTER_TABLE in batch:
        changes.insert_new_vehicles(batch, vehicles)
        vehicles = batch.read(changes.VEHICLE_MASTER_TABLE)
    if has_driver_history := changes.DRIVER_HISTORY_TABLE in batch:
        changes.insert_new_drivers(batch, drivers)
        drivers = batch.read(changes.DRIVER_HISTORY_TABLE)

    model.create_tables(batch)
    routes, maintenance, customer_types = read_tables(
        spark, source, "routes", "maintenance", "customer_types"
    )
    trips = read_table_snapshot(spark, source, "trips").filter(
        is_within("arrival_datetime", before=arrived_before)
    )
    deliveries = read_table_snapshot(spark, source, "deliveries")
    customers = dimensions.customer_profiles(deliveries, trips, routes, customer_types)
    dim_dfs = {
        "dim_date": calendars.dim_date(calendars.days_of_trip_years(trips)),
        "dim_time": calendars.dim_time(spark),
        "dim_vehicle": dimensions.with_last_service(
            dimensions.dim_vehicle(vehicles, as_of), maintenance, as_of
        ),
        "dim_route": dimensions.dim_route(routes),
    }
    results = run_concurrently(
        spark,
        {
            "timing": partial(timed_trips, deliveries, trips, *TRIP_COLUMNS),
            "dim_customer": partial(store_customers, batch, customers),
            **{
                table: partial(store_shaped, batch, table, dim_df)
                for table, dim_df in dim_dfs.items()
            },
        },
    )
    valid_trips, limit_minutes = results["timing"]
    store_shaped(
        batch,
        "dim_driver",
        dimensions.with_performance(
            dimensions.dim_driver(drivers, as_of), valid_trips, limit_minutes
        ),
    )

    keyed_trips = resolve_trip_keys(valid_trips, batch, has_driver_history)
    store_shaped(
        batch,
        model.FACT_TABLE,
        build_facts(
            deliveries, keyed_trips, results["dim_customer"], limit_minutes, run_time
        ),
    )
    audit(batch, JOB_NAME, run_time, batch.count(model.FACT_TABLE))


def store_shaped(batch: Batch, table: str, rows: DataFrame) -> None:
    """Overwrite a warehouse table with ``rows``, aligned to the table's schema."""
    batch.replace(table, model.align_to_schema(rows, table))


def audit(batch: Batch, job: str, run_time: datetime, records_loaded: int) -> None:
    """Record the control totals and raise ``KeyIntegrityError`` on any key violation."""
    counters = {"records_loaded": records_loaded, "errors": 0}
    results = run_concurrently(
        batch.spark,
        {
            "worst": partial(broken_keys(batch).orderBy(desc("rows")).take, 5),
            "totals": partial(append_control_totals, batch, job, run_time, counters),
        },
    )
    if results["worst"]:
        raise KeyIntegrityError(
            f"the star was not published; for example: {results['worst']}"
        )


def store_customers(batch: Batch, profiles: DataFrame) -> SurrogateKeys:
    """Write the customer dimension and return the generator that assigns the same surrogate keys to facts."""
    dim_df = model.align_to_schema(profiles, "dim_customer")
    return dimensions.get_customer_keys().store(
        batch, "dim_customer", dim_df, "customer_key", "customer_id"
    )


def timed_trips(
    deliveries: DataFrame, trips: DataFrame, *kept: str
) -> tuple[DataFrame, float | None]:
    """Return the valid trips and the on-time limit (the median duration, weighted by delivery count).

    Each trip includes its duration, its valid delivery count and the columns in ``kept``.
    """
    valid_trips = transform.get_valid_trips(deliveries, trips).select(
        "delivery_time_minutes", "deliveries", *kept
    )
    valid_trips = materialize(valid_trips, "timed-trips")
    return valid_trips, on_time_limit(valid_trips, weight="deliveries")


def with_dimension_keys(
    trips: DataFrame, snapshot: Snapshot, versioned_drivers: bool
) -> DataFrame:
    """Add the vehicle, driver and route keys and the route distance to trips. Unmatched lookups yield null."""
    if versioned_drivers:
        trips = changes.with_driver_version(trips, snapshot.read("dim_driver"))
    else:
        trips = trips.join(
            snapshot.read("dim_driver").select("driver_id", "driver_key"),
            "driver_id",
            "left",
        )
    trips = trips.join(
        snapshot.read("dim_vehicle").select("vehicle_id", "vehicle_key"),
        "vehicle_id",
        "left",
    )
    return trips.join(
        snapshot.read("dim_route").select("route_id", "route_key", "distance_km"),
        "route_id",
        "left",
    )


def resolve_trip_keys(
    trips: DataFrame, snapshot: Snapshot, versioned_drivers: bool = False
) -> DataFrame:
    """Add dimension keys and route measures to ``get_valid_trips`` output before the deliveries join fans it out."""
    km_per_liter = bround(try_divide("distance_km", "trip_fuel_liters"), 2).try_cast(
        "decimal(5,2)"
    )
    return with_dimension_keys(trips, snapshot, versioned_drivers).withColumn(
        "fuel_efficiency_km_per_liter", km_per_liter
    )


def build_facts(
    deliveries: DataFrame,
    keyed_trips: DataFrame,
    customer_keys: SurrogateKeys,
    limit_minutes: float | None,
    run_time: datetime,
) -> DataFrame:
    """Build one fact per valid delivery with all keys and measures. No source records damage, so it stays null."""
    keyed_deliveries = dimensions.with_customer_key(
        deliveries, customer_keys, "customer_key", "named_customer_key"
    ).withColumns(
        {
            "delivered_time_key": time_key("delivered_datetime"),
            "has_signature": col("recipient_signature"),
        }
    )
    facts = transform.with_measures(
        keyed_deliveries.join(transform.with_throughput(keyed_trips), "trip_id")
    )
    return transform.with_fact_identifiers(
        flag_on_time(transform.with_costs(facts), limit_minutes), run_time
    )


def broken_keys(snapshot: Snapshot) -> DataFrame:
    """Return duplicate fact primary keys and non-null foreign keys that do not match exactly one dimension row."""
    parent_keys = {
        key: snapshot.read(table).select(model.get_primary_key(table))
        for key, table in model.FOREIGN_KEYS.items()
    }
    violations = find_key_violations(
        snapshot.read(model.FACT_TABLE),
        model.get_primary_key(model.FACT_TABLE),
        parent_keys,
    )
    return violations.filter(col("problem") != "null")


def join_facts_to_dimensions(
    snapshot: Snapshot, **attributes: Sequence[str]
) -> DataFrame:
    """Left join facts to their dimensions. ``attributes`` maps each foreign key to the columns to select."""
    facts = snapshot.read(model.FACT_TABLE)
    for key, columns in attributes.items():
        facts = facts.join(
            snapshot.read(model.FOREIGN_KEYS[key]).selectExpr(key, *columns),
            key,
            "left",
        )
    return facts
