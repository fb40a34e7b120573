"""Partitioning and clustering of the large operational tables to match report access patterns."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadledger.functions.temporal import timestamp_literal
from roadledger.session import run_concurrently
from roadledger.sources.layout import BucketSpec, Layout, write_clustered
from roadledger.sources.tables import Source, read_table

# Partition on derived columns so that the source columns remain unchanged in the data files.
LAYOUTS = {
    "trips": Layout(
        folders={"departure_month": "trunc(date(departure_datetime), 'month')"},
        cluster_by=("driver_id", "departure_datetime", "trip_id"),
    ),
    "deliveries": Layout(
        folders={
            "is_delivered": "delivery_status <=> 'delivered'",
            "delivered_month": "trunc(date(delivered_datetime), 'month')",
        },
        cluster_by=("trip_id", "delivery_id"),
    ),
    "maintenance": Layout(
        cluster_by=("vehicle_id", "maintenance_date", "maintenance_id")
    ),
}


def cluster_tables(
    spark: SparkSession,
    source: Source,
    output: str,
    buckets: Mapping[str, BucketSpec] | None = None,
) -> dict[str, DataFrame]:
    """Write clustered copies of trips, deliveries and maintenance, validate their row counts, and return them."""

    def cluster_table(name: str) -> DataFrame:
        df = read_table(spark, source, name)
        clustered = write_clustered(
            df, f"{output}/{name}", LAYOUTS[name], (buckets or {}).get(name)
        )
        if (written_count := clustered.count()) != (expected_count := df.count()):
            raise RuntimeError(
                f"{name}: stored {written_count} rows of {expected_count}"
            )
        return clustered

    return run_concurrently(
        spark, {name: partial(cluster_table, name) for name in LAYOUTS}
    )


def count_daily_driver_deliveries(
    trips: DataFrame, deliveries: DataFrame, month: date, departed_since: date
) -> DataFrame:
    """Count completed deliveries in ``month`` by day and driver, using partition pruning to limit the scan."""
    delivered = deliveries.filter(
        col("is_delivered") & (col("delivered_month") == month.replace(day=1))
    )
    recent_trips = trips.filter(
        (col("departure_month") >= departed_since.replace(day=1))
        & (col("departure_datetime") >= timestamp_literal(departed_since))
    )
    trip_totals = delivered.groupBy(
        "trip_id", col("delivered_datetime").cast("date").alias("delivered_date")
    ).agg(count("*").alias("deliveries"), F.sum("package_weight_kg").alias("weight_kg"))
    return (
        trip_totals.join(recent_trips, "trip_id")
        .groupBy("delivered_date", "driver_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("trips"),
            F.sum("weight_kg").cast("decimal(20,2)").alias("weight_kg"),
        )
    )
