"""Query entry points that run the storage jobs against a source and write to scratch paths."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import RUN_TIME, TODAY
from roadledger.plans.storage import backup, clustering, cutover, migration
from roadledger.sources.schemas import OPERATIONAL_TABLES
from roadledger.sources.scratch import new_scratch_path
from roadledger.sources.store import Store
from roadledger.sources.tables import Source, read_table


def _migrate_with_restart(spark: SparkSession, source: Source) -> str:
    """Simulate a migration interrupted before trips is committed, resume it, and return the target path."""
    target = new_scratch_path(spark, "migrated")
    migration.migrate(
        spark, source, target, OPERATIONAL_TABLES[: OPERATIONAL_TABLES.index("trips")]
    )
    Store(spark, target).begin().append("trips", read_table(spark, source, "trips"))
    migration.migrate(spark, source, target)
    return target


def migrate_operational_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Migrate the six tables with a simulated failure and restart, then reconcile the target with the source."""
    return migration.reconcile(spark, source, _migrate_with_restart(spark, source))


def migration_cutover(spark: SparkSession, source: Source) -> DataFrame:
    """Migrate, then verify that the reports, checks and nightly load produce the same rows on source and target."""
    target = _migrate_with_restart(spark, source)
    return cutover.validate_cutover(
        spark, source, target, new_scratch_path(spark, "cutover"), RUN_TIME
    )


def cold_archive_restore(spark: SparkSession, source: Source) -> DataFrame:
    """Back up and verify all tables, then return the deliveries table restored from CSV."""
    archive = new_scratch_path(spark, "archive")
    backup.back_up(spark, source, archive)
    return backup.restore(spark, archive, "deliveries")


def clustered_table_layout(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Write clustered copies of the large tables and use them to count last month's deliveries by day and driver."""
    tables = clustering.cluster_tables(
        spark, source, new_scratch_path(spark, "clustered")
    )
    last_month = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    two_months_ago = (last_month - timedelta(days=1)).replace(day=1)
    return clustering.count_daily_driver_deliveries(
        tables["trips"], tables["deliveries"], last_month, two_months_ago
    )
