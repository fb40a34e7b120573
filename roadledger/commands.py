"""CLI command implementations.

A function's parameters become the command's options, its docstring the help text, and its return value the exit code.
"""

import inspect
import json
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadledger import catalog
from roadledger.plans.etl import nightly, staging
from roadledger.plans.models import lateness, learning, trips
from roadledger.plans.quality import checks, summary
from roadledger.plans.reports.publish import publish_reports
from roadledger.plans.storage import backup, clustering, cutover, migration
from roadledger.plans.warehouse import changes, history, refresh, star, views
from roadledger.sources.store import Snapshot, Store
from roadledger.sources.tables import read_tables, write_table
from roadledger.streaming import deliveries, dispatch, vehicles

STREAMS = {
    "verify-deliveries": deliveries.VerifyDeliveries,
    "status-upsert": deliveries.StatusUpsert,
    "mark-verification": deliveries.MarkVerification,
    "vehicle-tracking": vehicles.VehicleTracking,
    "eta-refresh": vehicles.EtaRefresh,
    "deviation-alerts": vehicles.DeviationAlerts,
    "deviation-episodes": vehicles.DeviationEpisodes,
    "vehicle-sessions": vehicles.VehicleSessions,
    "dispatch-state": dispatch.DispatchState,
}
# Model name -> (training function, inference function).
MODELS = {
    "fuel": (trips.train_fuel_model, trips.apply_fuel_model),
    "duration": (trips.train_duration_model, trips.apply_duration_model),
    "late-risk": (lateness.train_risk_model, lateness.apply_risk_model),
}


def _print_row_counts(snapshot: Snapshot) -> None:
    print(
        json.dumps({table: snapshot.count(table) for table in sorted(snapshot.tables)})
    )


def _write_or_show(df: DataFrame, output: str | None, shown_rows: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(shown_rows, truncate=False)


def nightly_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    run_time: datetime,
    policy: str = "median",
    arrived_since: datetime | None = None,
    arrived_before: datetime | None = None,
) -> None:
    """Load new delivery facts into the warehouse and print the run metrics."""
    options = nightly.LoadOptions(policy, arrived_since, arrived_before)
    print(
        json.dumps(
            asdict(
                nightly.run_nightly_load(spark, source, warehouse, run_time, options)
            )
        )
    )


def build_star(
    spark: SparkSession, source: str, warehouse: str, run_time: datetime
) -> None:
    """Rebuild all dimensions and the fact table, including previously merged fleet updates."""
    _print_row_counts(star.build_star(spark, source, warehouse, run_time))


def refresh_star(
    spark: SparkSession, source: str, warehouse: str, run_time: datetime
) -> None:
    """Refresh the star schema with new dimension members, fleet updates, calendar dates and facts."""
    _print_row_counts(refresh.refresh_star(spark, source, warehouse, run_time))


def publish(
    spark: SparkSession, warehouse: str, schema: str = views.DEFAULT_SCHEMA
) -> None:
    """Register the star schema and its role views under persistent names and print the DDL."""
    print(views.publish(Store(spark, warehouse).snapshot(), schema))


def merge_updates(
    spark: SparkSession,
    source: str,
    warehouse: str,
    run_time: datetime,
    received_since: datetime | None = None,
) -> None:
    """Merge the fleet updates received before the run time into the vehicles and the driver history."""
    _print_row_counts(
        changes.merge_fleet_updates(spark, source, warehouse, run_time, received_since)
    )


def stage_payloads(
    spark: SparkSession,
    source: str,
    warehouse: str,
    run_time: datetime,
    received_since: datetime | None = None,
) -> None:
    """Load the app's new JSON payloads into the staging table."""
    _print_row_counts(
        staging.stage_payloads(spark, source, warehouse, run_time, received_since)
    )


def conform(spark: SparkSession, source: str, output: str, run_time: datetime) -> None:
    """Load operational rows that satisfy the warehouse constraints and quarantine the rest."""
    _print_row_counts(staging.load_conformed(spark, source, output, run_time))


def quarantine(spark: SparkSession, source: str, output: str) -> None:
    """Quarantine deliveries rejected by the nightly load and print counts by reason."""
    nightly.quarantine_rejected(spark, source, output).groupBy("reason").count().show(
        truncate=False
    )


def sql(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    as_of: datetime | None = None,
    now: datetime | None = None,
    output: str | None = None,
    shown_rows: int = 50,
) -> None:
    """Run SQL on the tables and role views of a warehouse or job output, with optional time travel."""
    store = Store(spark, warehouse)
    views.register_warehouse_views(
        history.get_snapshot_as_of(store, as_of, now) if as_of else store.snapshot()
    )
    _write_or_show(spark.sql(statement), output, shown_rows)


def expire(spark: SparkSession, warehouse: str, now: datetime) -> None:
    """Expire history older than the retention period and list the directories that can be deleted."""
    store = Store(spark, warehouse)
    history.expire_history(store, now)
    print(*store.unused_folders(), sep="\n")


def reports(spark: SparkSession, source: str, output: str, report_date: date) -> None:
    """Publish the twelve operational reports for a date."""
    _print_row_counts(publish_reports(spark, source, output, report_date))


def check(spark: SparkSession, source: str) -> int:
    """Run the data quality checks; exit with code 1 if any fail."""
    counts = checks.count_violations(
        *read_tables(spark, source, "vehicles", "trips", "deliveries")
    ).first()
    print(json.dumps(counts.asDict()))
    return 0 if counts["all_passed"] else 1


def summarize(
    spark: SparkSession, source: str, output: str, run_time: datetime
) -> None:
    """Write table sizes and the data quality status as JSON."""
    summary.write_summary(spark, source, output, run_time).show(vertical=True)


def migrate(spark: SparkSession, source: str, target: str) -> int:
    """Copy the operational tables to a store and reconcile them; exit with code 1 if any row differs."""
    migration.migrate(spark, source, target)
    reconciliation_df = migration.reconcile(spark, source, target)
    reconciliation_df.show()
    return 0 if reconciliation_df.filter("differing_rows > 0").isEmpty() else 1


def cut_over(
    spark: SparkSession, source: str, target: str, output: str, run_time: datetime
) -> None:
    """Validate a cutover by running the daily jobs on the source and migrated target; fail if any row differs."""
    cutover.validate_cutover(spark, source, target, output, run_time).show(
        truncate=False
    )


def back_up(
    spark: SparkSession, source: str, archive: str, compression: str = "none"
) -> None:
    """Write a cold archive and verify it."""
    backup.back_up(spark, source, archive, compression)


def restore(spark: SparkSession, archive: str, target: str) -> None:
    """Insert the tables from a cold archive into a source directory or database."""
    for name in backup.FORMATS:
        write_table(backup.restore(spark, archive, name), target, name)


def cluster(spark: SparkSession, source: str, output: str) -> None:
    """Cluster the trips, deliveries and maintenance tables for the reports' access patterns."""
    clustering.cluster_tables(spark, source, output)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    every: str | None = None,
    export: str | None = None,
) -> None:
    """Run a streaming job until it has caught up, or indefinitely at a trigger interval such as '5 minutes'."""
    streaming_job = STREAMS[job](spark, source, output)
    if every:
        streaming_job.start(every).awaitTermination()
        return
    result_df = streaming_job.catch_up()
    if export:
        result_df.write.parquet(export)


def train(
    spark: SparkSession, model: str, source: str, output: str, holdout_start: date
) -> None:
    """Train and save a model, then print its holdout evaluation metrics."""
    train_model, _ = MODELS[model]
    print(json.dumps(train_model(spark, source, output, holdout_start).evaluation))


def predict(
    spark: SparkSession, model: str, trained: str, source: str, since: date, output: str
) -> None:
    """Apply a saved model to a source's trips or deliveries and write the predictions as Parquet."""
    _, apply_model = MODELS[model]
    apply_model(
        spark, source, Store(spark, trained).read(learning.MODEL_TABLE), since
    ).write.parquet(output)


def query(
    spark: SparkSession,
    name: str,
    source: str,
    as_of: date | None = None,
    seed: int | None = None,
    output: str | None = None,
    shown_rows: int = 50,
) -> None:
    """Run a built-in query and show its result, or write it as Parquet."""
    query_fn = catalog.queries()[name]
    kwargs = {
        option: value
        for option, value in {"as_of": as_of, "seed": seed}.items()
        if value is not None
    }
    if unsupported := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{name} does not take {' or '.join(sorted(unsupported))}")
    _write_or_show(query_fn(spark, source, **kwargs), output, shown_rows)


def list_queries() -> None:
    """List the built-in queries with their descriptions."""
    for name, query_fn in catalog.queries().items():
        print(f"{name:35} {inspect.getdoc(query_fn).splitlines()[0]}")


COMMANDS = (
    nightly_load,
    build_star,
    refresh_star,
    publish,
    merge_updates,
    stage_payloads,
    conform,
    quarantine,
    sql,
    expire,
    reports,
    check,
    summarize,
    migrate,
    cut_over,
    back_up,
    restore,
    cluster,
    stream,
    train,
    predict,
    query,
    list_queries,
)
