"""Customer segmentation by delivery volume, weight and recency."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from roadledger.functions.temporal import timestamp_literal
from roadledger.plans.etl.transform import has_valid_weight
from roadledger.session import run_concurrently
from roadledger.sources.scratch import materialize

MEASURES = ("deliveries", "weight_kg", "recency_days")

# Customers are binned on a grid with this many bins per standard deviation.
GRID_STEPS = 10
GRID_PARTITIONS = 2
NUM_RESTARTS = 3


def customer_activity(deliveries: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the count, weight and recency of deliveries completed before ``as_of``, by exact customer name."""
    is_completed = (col("delivery_status") == "delivered") & (
        col("delivered_datetime") < timestamp_literal(as_of)
    )
    return (
        deliveries.filter(
            col("customer_name").isNotNull() & is_completed & has_valid_weight()
        )
        .groupBy("customer_name")
        .agg(
            count("*").alias("deliveries"),
            F.sum("package_weight_kg").alias("weight_kg"),
            datediff(lit(as_of), F.max("delivered_datetime")).alias("recency_days"),
        )
    )


def segment_customers(
    deliveries: DataFrame, as_of: date, seed: int, num_segments: int = 3
) -> DataFrame:
    """Cluster customers with k-means on standardised log features. Segment 1 has the highest mean delivery count."""
    customers = materialize(customer_activity(deliveries, as_of), "customer-activity")
    log_measures = [log1p(measure) for measure in MEASURES]
    stats = customers.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_measures)
    ).first()
    features = [
        (value - mean) * (GRID_STEPS / stddev) if (stddev or 0) > 1e-9 else lit(0.0)
        for value, (mean, stddev) in zip(log_measures, stats)
    ]

    def squared_distance_to(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    distances = array(
        *map(
            squared_distance_to, _fit_centroids(customers, features, num_segments, seed)
        )
    )
    clustered = customers.withColumn(
        "cluster", array_position(distances, array_min(distances)).cast("int")
    )
    volumes = (
        clustered.groupBy("cluster").agg(avg("deliveries").alias("volume")).collect()
    )
    ranked_clusters = [
        row["cluster"]
        for row in sorted(volumes, key=lambda row: (-row["volume"], row["cluster"]))
    ]
    segment = array_position(lit(ranked_clusters).cast("array<int>"), col("cluster"))
    return clustered.withColumn("segment", segment.cast("int")).drop("cluster")


def _fit_centroids(
    customers: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Run k-means with several restarts on the weighted grid points and return the lowest-cost centroids.

    The grid stays small regardless of the number of customers. Its integer coordinates sum exactly and its rows
    are sorted deterministically, so the centroids do not depend on input partitioning.
    """
    grid = (
        customers.groupBy(
            array(*(F.round(feature).cast("int") for feature in features)).alias(
                "point"
            )
        )
        .count()
        .repartition(GRID_PARTITIONS, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "count")
        .persist()
    )
    try:
        if grid.count() <= k:
            return [point.tolist() for point, _ in grid.collect()] or [
                [0.0] * len(features)
            ]
        fit_tasks = {
            str(restart): partial(
                KMeans(
                    k=k, weightCol="count", seed=seed + restart, maxIter=100, tol=0.02
                ).fit,
                grid,
            )
            for restart in range(NUM_RESTARTS)
        }
        best_model = min(
            run_concurrently(grid.sparkSession, fit_tasks).values(),
            key=lambda model: round(model.summary.trainingCost),
        )
        return [centroid.tolist() for centroid in best_model.clusterCenters()]
    finally:
        grid.unpersist()
