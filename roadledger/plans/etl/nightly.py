"""Nightly load: append new delivery facts, the dimension members and dates they reference, and control totals.

Each run commits atomically as one batch in the warehouse store. An interrupted run can simply be retried;
a completed run is identified by its run time and skipped, so the job is idempotent.
"""

import logging
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from roadledger.functions.temporal import epoch_seconds, is_within, timestamp_literal
from roadledger.operators.conform import ConformResult, conform, violates_schema
from roadledger.operators.membership import anti_join_known, bloom_prefilter
from roadledger.plans.etl.on_time import flag_on_time, is_on_time, on_time_limit
from roadledger.plans.etl.transform import (
    count_deliveries_per_trip,
    rejected_deliveries,
    with_fact_identifiers,
    with_measures,
)
from roadledger.plans.warehouse import calendars, dimensions, model, views
from roadledger.plans.warehouse.changes import DRIVER_HISTORY_TABLE, with_driver_version
from roadledger.session import run_concurrently
from roadledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_totals,
    scratch_scope,
)
from roadledger.sources.store import Batch, Snapshot, Store
from roadledger.sources.tables import (
    Source,
    has_table,
    read_table_snapshot,
    read_table,
    read_tables,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

JOB_NAME = "nightly_load"
LOAD_ERRORS_TABLE = "fact_load_errors"
QUARANTINE_TABLE = "rejected_deliveries"

# Status of inferred dimension members, which are known only from the facts that reference them.
OBSERVED_STATUS = "Activo"

_OBSERVED_DIMENSIONS = ("vehicle", "driver", "route")
_DELIVERY_COLUMNS = (
    "delivery_id",
    "trip_id",
    "customer_name",
    "package_weight_kg",
    "delivery_status",
)
_TRIP_COLUMNS = (
    "trip_id",
    "vehicle_id",
    "driver_id",
    "route_id",
    "departure_datetime",
    "arrival_datetime",
)


@dataclass(frozen=True)
class LoadOptions:
    """Source filters and load settings for a run. By default the entire source is read."""

    # On-time policy. The median is computed over the run's entire input; existing facts keep their flag.
    policy: str = "median"
    # Inclusive lower bound on trip arrival time. On a large source, this makes the work scale with recent trips.
    arrived_since: datetime | None = None
    # Exclusive upper bound on trip arrival time, which allows past runs to be replayed.
    arrived_before: datetime | None = None
    # If False, append without checking for existing facts, which saves a join when the source has only new rows.
    skip_stored: bool = True


@dataclass(frozen=True)
class LoadReport:
    """Counters for a run. ``errors`` counts valid rows that were not loaded because they violate the fact schema."""

    batch_id: int
    records_extracted: int
    records_transformed: int
    records_loaded: int = 0
    errors: int = 0
    records_on_time: int = 0
    records_delayed: int = 0


class Extract(NamedTuple):
    """Output of the extract step."""

    # Source deliveries not yet in the warehouse, each with the surrogate key for its customer name.
    pending: DataFrame
    # Row count of ``pending``, or None if the check for existing facts was skipped.
    pending_rows: int | None
    # One row per trip with valid deliveries, which is enough to derive the median and the dimension members.
    trips: DataFrame
    on_time_limit: float | None
    extracted: int
    transformed: int
    # Number of deliveries whose source columns violate the fact schema. Derived columns always conform.
    misfits: int


def run_nightly_load(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load the source's valid deliveries into the warehouse and return the run's counters."""
    store = Store(spark, warehouse)
    if store.snapshot().has_run(JOB_NAME, run_time):
        report = _read_load_report(store, run_time)
    else:
        with store.begin(JOB_NAME, run_time) as batch:
            report = stage_load(batch, source, run_time, options)
        logger.info("nightly load finished: %s", report)
    views.republish(store.snapshot())
    return report


def _read_load_report(store: Store, run_time: datetime) -> LoadReport:
    control = store.read(model.CONTROL_TABLE).filter(
        (col("batch_id") == epoch_seconds(run_time)) & (col("job") == JOB_NAME)
    )
    return LoadReport(
        *control.select([field.name for field in fields(LoadReport)]).first()
    )


def stage_load(
    batch: Batch, source: Source, run_time: datetime, options: LoadOptions
) -> LoadReport:
    """Stage all of a run's writes in ``batch`` without committing it."""
    model.create_tables(batch)
    batch.withdraw(LOAD_ERRORS_TABLE)
    with scratch_scope(batch.spark):
        extract = _extract(batch, source, options)
        counters = _load(batch, extract, run_time) if extract.transformed else {}
    report = LoadReport(
        epoch_seconds(run_time), extract.extracted, extract.transformed, **counters
    )
    append_control_totals(batch, JOB_NAME, run_time, asdict(report))
    return report


def _extract(batch: Batch, source: Source, options: LoadOptions) -> Extract:
    deliveries = read_table_snapshot(
        batch.spark, source, "deliveries", *_DELIVERY_COLUMNS
    )
    trips = read_table_snapshot(batch.spark, source, "trips", *_TRIP_COLUMNS)
    trips = trips.filter(
        is_within("arrival_datetime", options.arrived_since, options.arrived_before)
    )
    existing_ids = batch.read(model.FACT_TABLE).select("delivery_id")
    if options.arrived_since is not None:
        trips = materialize(trips, "recent-trips")
        recent = deliveries.join(trips.select("trip_id"), "trip_id")
        deliveries, id_range = materialize_with_totals(
            recent, "recent", low=F.min("delivery_id"), high=F.max("delivery_id")
        )
        # IDs mostly increase over time, so this range filter skips the files of older facts.
        existing_ids = existing_ids.filter(
            col("delivery_id").between(id_range["low"], id_range["high"])
        )

    def compute_trip_stats() -> tuple[DataFrame, float | None, int, int, int]:
        violations = count_if(
            violates_schema(deliveries, model.TABLE_SCHEMAS[model.FACT_TABLE])
        ).alias("misfits")
        sums = {
            name: F.sum(name)
            for name in ("deliveries_in_trip", "deliveries", "misfits")
        }
        trip_stats, totals = materialize_with_totals(
            count_deliveries_per_trip(deliveries, trips, violations), "trips", **sums
        )
        valid = trip_stats.filter(col("deliveries") > 0)
        return (
            valid,
            on_time_limit(valid, options.policy, "deliveries"),
            *(totals[name] or 0 for name in sums),
        )

    def find_pending_deliveries() -> tuple[DataFrame, int | None]:
        pending, row_count = deliveries, None
        if options.skip_stored and batch.count(model.FACT_TABLE):
            pending, row_count = materialize_with_count(
                anti_join_known(deliveries, existing_ids, "delivery_id"), "pending"
            )
        return _resolve_customer_keys(batch, source, pending), row_count

    results = run_concurrently(
        batch.spark, {"trips": compute_trip_stats, "pending": find_pending_deliveries}
    )
    return Extract(*results["pending"], *results["trips"])


def _resolve_customer_keys(
    batch: Batch, source: Source, pending: DataFrame
) -> DataFrame:
    """Insert new customers into the dimension and add the customer's surrogate key to each delivery.

    If the source lacks the sales office's ``customer_types`` table, their type stays null, which hides them from sales.
    """
    names = pending.select(model.customer_name()).distinct()
    if has_table(batch.spark, source, "customer_types"):
        customers = dimensions.with_customer_type(
            names, read_table(batch.spark, source, "customer_types")
        )
    else:
        is_default = col("customer_name") == model.DEFAULT_CUSTOMER_NAME
        customers = names.withColumn(
            "customer_type", when(is_default, model.DEFAULT_CUSTOMER_TYPE)
        )
    keys = dimensions.merge_customers(batch, customers, overwrite=False)
    return dimensions.with_customer_key(pending, keys, "named_customer_key")


def _load(batch: Batch, extract: Extract, run_time: datetime) -> dict[str, int]:
    """Load facts and dimensions concurrently and return the counters."""
    tasks = {
        "facts": partial(_load_facts, batch, extract, run_time),
        "dimensions": partial(load_observed_dimensions, batch, extract.trips),
        "calendars": partial(calendars.extend_calendars, batch, extract.trips),
    }
    return run_concurrently(batch.spark, tasks)["facts"]


def _load_facts(batch: Batch, extract: Extract, run_time: datetime) -> dict[str, int]:
    limit = extract.on_time_limit
    candidate_trips = extract.trips
    if extract.pending_rows is not None:
        candidate_trips = bloom_prefilter(
            candidate_trips, extract.pending, "trip_id", extract.pending_rows
        )

    def build_facts(trips: DataFrame) -> ConformResult:
        valid = with_measures(
            extract.pending.join(
                _with_dimension_keys(trips.drop("misfits"), batch), "trip_id"
            )
        )
        return conform(
            with_fact_identifiers(flag_on_time(valid, limit), run_time),
            model.TABLE_SCHEMAS[model.FACT_TABLE],
        )

    conformed = build_facts(candidate_trips).fitting
    rejected = build_facts(extract.trips.filter("misfits > 0")).rejected
    results = run_concurrently(
        batch.spark,
        {
            "facts": partial(batch.append, model.FACT_TABLE, conformed),
            "errors": partial(
                batch.append,
                LOAD_ERRORS_TABLE,
                rejected if extract.misfits else rejected.limit(0),
            ),
            "on_time": extract.trips.filter(is_on_time(limit))
            .agg(F.sum("deliveries"))
            .first,
        },
    )
    on_time_count = results["on_time"][0] or 0
    return {
        "records_loaded": results["facts"].rows,
        "errors": results["errors"].rows,
        "records_on_time": on_time_count,
        "records_delayed": extract.transformed - on_time_count,
    }


def _with_dimension_keys(trips: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Add dimension keys to trips, using their operational IDs and the default customer.

    If the driver dimension has SCD Type 2 history for a trip's driver, use the version in effect for that trip.
    """
    keys = {f"{dim}_key": col(f"{dim}_id") for dim in _OBSERVED_DIMENSIONS}
    keys["customer_key"] = lit(model.DEFAULT_CUSTOMER_KEY).cast("bigint")
    if DRIVER_HISTORY_TABLE in warehouse:
        trips = with_driver_version(trips, warehouse.read("dim_driver"))
        keys["driver_key"] = coalesce("driver_key", "driver_id")
    return trips.withColumns(keys)


def observed_dimensions(valid: DataFrame) -> dict[str, DataFrame]:
    """Return inferred dimension rows for the vehicles, drivers and routes referenced by ``valid``."""
    members = {}
    for dim in _OBSERVED_DIMENSIONS:
        table = f"dim_{dim}"
        member_id = col(f"{dim}_id")
        ids = valid.select(member_id).filter(member_id.isNotNull()).distinct()
        members[table] = model.align_to_schema(
            ids, table, {f"{dim}_key": member_id, "status": lit(OBSERVED_STATUS)}
        )
    return members


def default_customer(spark: SparkSession) -> DataFrame:
    """Return the default customer dimension row that nightly facts are billed to."""
    key = model.DEFAULT_CUSTOMER_KEY
    schema = "customer_key bigint, customer_id bigint, customer_name string, customer_type string"
    df = create_small_dataframe(
        spark,
        [(key, key, model.DEFAULT_CUSTOMER_NAME, model.DEFAULT_CUSTOMER_TYPE)],
        schema,
    )
    return model.align_to_schema(df, "dim_customer")


def load_observed_dimensions(batch: Batch, valid: DataFrame) -> None:
    """Insert missing dimension members referenced by ``valid``. Dimensions with no new members are left unchanged."""

    def load_default_customer() -> None:
        is_default = col("customer_key") == model.DEFAULT_CUSTOMER_KEY
        default_exists = (
            batch.count("dim_customer")
            and not batch.read("dim_customer").filter(is_default).isEmpty()
        )
        if not default_exists and not valid.isEmpty():
            batch.append("dim_customer", default_customer(batch.spark))

    tasks = {
        table: partial(batch.insert_new, table, members, key=model.natural_key(table))
        for table, members in observed_dimensions(valid).items()
    }
    run_concurrently(batch.spark, {**tasks, "dim_customer": load_default_customer})


def fact_totals(facts: DataFrame) -> DataFrame:
    """Return one row of totals over the entire fact table. The sums are null if the table is empty."""
    return facts.agg(
        count("*").alias("total_deliveries"),
        F.sum("revenue_per_delivery").alias("total_revenue"),
        F.sum("fuel_consumed_liters").alias("total_fuel_liters"),
        F.sum((~col("is_on_time")).cast("int")).alias("delayed_deliveries_count"),
    )


def append_control_totals(
    batch: Batch, job: str, run_time: datetime, counters: dict[str, int]
) -> None:
    """Append a control row with the batch's counters and the fact table totals, including this batch's facts."""
    values = {"batch_id": epoch_seconds(run_time), "job": job, **counters}
    literals = {name: lit(value) for name, value in values.items()} | {
        "extraction_date": timestamp_literal(run_time)
    }
    batch.append(
        model.CONTROL_TABLE,
        model.align_to_schema(
            fact_totals(batch.read(model.FACT_TABLE)), model.CONTROL_TABLE, literals
        ),
    )


def quarantine_rejected(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write rejected deliveries and their rejection reasons to the quarantine table, and return them."""
    rejected = rejected_deliveries(*read_tables(spark, source, "deliveries", "trips"))
    return Store(spark, output).publish(QUARANTINE_TABLE, rejected)
