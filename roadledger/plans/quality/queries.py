"""Query entry points for data quality checks and profiling."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import RUN_TIME
from roadledger.plans.quality import checks, hygiene
from roadledger.plans.quality.summary import write_summary
from roadledger.sources.scratch import new_scratch_path
from roadledger.sources.tables import Source, read_operational_tables, read_tables


def data_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return violation counts for the five checks and the overall pass/fail status."""
    return checks.build_quality_report(
        *read_tables(spark, source, "vehicles", "trips", "deliveries")
    )


def quality_violation_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the rows that fail each check."""
    return checks.find_violations(
        *read_tables(spark, source, "vehicles", "trips", "deliveries")
    )


def dataset_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Write row counts, deliveries-per-trip statistics and validation status as JSON, and return the summary."""
    return write_summary(spark, source, new_scratch_path(spark, "summary"), RUN_TIME)


def duplicate_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find operational rows that duplicate a row with a lower ID."""
    return hygiene.find_duplicate_records(read_operational_tables(spark, source))


def operational_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the null count, blank count and maximum string length of every operational column."""
    return hygiene.profile_columns(read_operational_tables(spark, source))
