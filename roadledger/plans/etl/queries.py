"""Entry points that run the nightly load and related queries from a source into a scratch warehouse."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadledger.defaults import (
    AUDIT_TIME,
    AUDIT_TIMESTAMPS,
    FIRST_RUN,
    RECENT_RUNS,
    RUN_TIME,
)
from roadledger.plans.etl import nightly, staging
from roadledger.plans.etl.on_time import count_on_time_by_policy
from roadledger.plans.etl.transform import compute_delivery_costs, get_valid_trips
from roadledger.plans.warehouse import history, model
from roadledger.sources.scratch import materialize, new_scratch_path
from roadledger.sources.store import Store
from roadledger.sources.tables import Source, read_tables


def daily_delivery_etl(spark: SparkSession, source: Source) -> DataFrame:
    """Run the nightly load into an empty warehouse and return the stored facts."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    nightly.run_nightly_load(spark, source, warehouse_path, RUN_TIME)
    facts = Store(spark, warehouse_path).read(model.FACT_TABLE)
    return facts.select(
        "delivery_id",
        "trip_id",
        "date_key",
        "scheduled_time_key",
        "vehicle_key",
        "driver_key",
        "route_key",
        "customer_key",
        "tracking_number",
        "delivery_time_minutes",
        "delay_minutes",
        "package_weight_kg",
        "fuel_consumed_liters",
        "revenue_per_delivery",
        "delivery_status",
        "is_on_time",
    )


def incremental_fact_load(spark: SparkSession, source: Source) -> DataFrame:
    """Replay three loads to exercise failure recovery and return each fact with the batch that loaded it.

    The second load writes its files without committing and is then retried. The third is run twice.
    """
    store = Store(spark, new_scratch_path(spark, "warehouse"))
    first_run, failed_run, last_run = RECENT_RUNS
    _replay_loads(store, source, first_run)
    uncommitted_batch = store.begin(nightly.JOB_NAME, failed_run)
    nightly.stage_load(
        uncommitted_batch,
        source,
        failed_run,
        nightly.LoadOptions(arrived_before=failed_run),
    )
    _replay_loads(store, source, failed_run, last_run, last_run)
    return store.read(model.FACT_TABLE).select(
        "delivery_id",
        "etl_batch_id",
        "etl_timestamp",
        "delivery_time_minutes",
        col("on_time_limit_minutes").alias("batch_median_minutes"),
        "is_on_time",
    )


def etl_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Replay four loads and return their audit trail: counters and running totals."""
    store = Store(spark, new_scratch_path(spark, "warehouse"))
    _replay_loads(store, source, FIRST_RUN, *RECENT_RUNS)
    return (
        store.read(model.CONTROL_TABLE)
        .drop("job", "records_on_time", "records_delayed")
        .orderBy("batch_id")
    )


def fact_time_travel(spark: SparkSession, source: Source) -> DataFrame:
    """Replay three loads, expire old history, and summarize the fact table as of four timestamps."""
    store = Store(spark, new_scratch_path(spark, "warehouse"))
    _replay_loads(store, source, *RECENT_RUNS)
    history.expire_history(store, AUDIT_TIME)
    return history.summarize_fact_snapshots(store, AUDIT_TIMESTAMPS, AUDIT_TIME)


def _replay_loads(store: Store, source: Source, *run_times: datetime) -> None:
    for run_time in run_times:
        options = nightly.LoadOptions(arrived_before=run_time)
        nightly.run_nightly_load(store.spark, source, store.root, run_time, options)


def delivery_cost_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the throughput, prorated cost and margin of each valid delivery."""
    return compute_delivery_costs(
        *read_tables(spark, source, "deliveries", "trips")
    ).select(
        "delivery_id",
        "trip_id",
        "deliveries_in_trip",
        "trip_duration_hours",
        "deliveries_per_hour",
        "fuel_consumed_liters",
        "cost_per_delivery",
        "revenue_per_delivery",
        "margin",
    )


def etl_rejected_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the deliveries rejected by the load, each with its rejection reason."""
    return nightly.quarantine_rejected(
        spark, source, new_scratch_path(spark, "quarantine")
    )


def compare_on_time_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Count on-time and delayed deliveries under each of the three policies."""
    return count_on_time_by_policy(*read_tables(spark, source, "deliveries", "trips"))


def load_observed_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Load the dimension members referenced by the facts twice and return the stored members."""
    store = Store(spark, new_scratch_path(spark, "warehouse"))
    trips = get_valid_trips(*read_tables(spark, source, "deliveries", "trips"))
    referenced_ids = materialize(
        trips.select("vehicle_id", "driver_id", "route_id"), "used-members"
    )
    for _ in range(2):
        with store.begin() as batch:
            model.create_tables(batch)
            nightly.load_observed_dimensions(batch, referenced_ids)

    def read_members(dimension: str, *attributes: str) -> DataFrame:
        table = f"dim_{dimension}"
        key_columns = lit(table).alias("dimension"), col(f"{dimension}_id").alias(
            "member_id"
        )
        return batch.read(table).select(*key_columns, *attributes)

    member_dfs = (
        read_members("vehicle", "status"),
        read_members("driver", "status"),
        read_members("route"),
        read_members("customer", "customer_name", "customer_type"),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), member_dfs
    )


def load_conformed_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Load the source rows that conform to the warehouse schema and report why the others were rejected."""
    snapshot = staging.load_conformed(
        spark, source, new_scratch_path(spark, "warehouse"), RUN_TIME
    )
    return staging.get_conform_outcomes(snapshot)


def load_raw_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the app's JSON payloads without a fixed schema and extract selected fields."""
    snapshot = staging.stage_payloads(
        spark, source, new_scratch_path(spark, "warehouse"), RUN_TIME
    )
    return staging.extract_staged_fields(snapshot)
