"""Single-row summary statistics for a loaded dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from roadledger.functions.temporal import timestamp_literal
from roadledger.plans.quality.checks import combine_summaries, count_violations
from roadledger.sources.store import Store
from roadledger.sources.tables import Source, read_operational_tables

SUMMARY_TABLE = "dataset_summary"


def summarize(spark: SparkSession, source: Source, summary_time: datetime) -> DataFrame:
    """Compute table row counts, deliveries-per-trip statistics and the overall validation status.

    The per-trip statistics cover only trip IDs that appear in the deliveries table.
    """
    tables = read_operational_tables(spark, source)
    row_counts = {
        f"{name}_rows": df.agg(count("*").alias(f"{name}_rows"))
        for name, df in tables.items()
    }
    stats = {"avg_deliveries": avg, "min_deliveries": F.min, "max_deliveries": F.max}
    delivery_aggs = (
        agg_func("deliveries").alias(name) for name, agg_func in stats.items()
    )
    check_results = count_violations(
        tables["vehicles"], tables["trips"], tables["deliveries"], *delivery_aggs
    )
    return combine_summaries(check_results, *row_counts.values()).select(
        timestamp_literal(summary_time).alias("summary_time"),
        *row_counts,
        expr(" + ".join(row_counts)).alias("total_records"),
        *stats,
        col("all_passed").alias("validations_passed"),
    )


def write_summary(
    spark: SparkSession, source: Source, output: str, summary_time: datetime
) -> DataFrame:
    """Write the summary as JSON and return it."""
    return Store(spark, output).publish(
        SUMMARY_TABLE, summarize(spark, source, summary_time), "json"
    )
