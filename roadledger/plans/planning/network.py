"""Candidate routes and shortest paths between served cities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from roadledger.functions.text import serial_code
from roadledger.operators.graph import shortest_paths
from roadledger.operators.ordered import position, scan
from roadledger.sources.scratch import materialize_with_totals

# Planning assumptions for a route that has not been driven yet.
DEFAULT_DISTANCE_KM = 500
MAX_SPEED_KMH = 80
MIN_SPEED_KMH = 60
TOLL_PER_100_KM = 15_000

# Number of candidate routes per city pair; pairs that include the hub get one extra.
VARIANTS = 2


def compute_toll(distance_km: Column) -> Column:
    """Compute the planned toll as a fixed amount per full 100 km."""
    return (floor(distance_km / 100) * TOLL_PER_100_KM).cast("decimal(14,2)")


def _filter_valid_legs(routes: DataFrame) -> DataFrame:
    return routes.filter(
        (col("origin_city") != col("destination_city")) & (col("distance_km") > 0)
    )


def build_route_catalog(routes: DataFrame) -> DataFrame:
    """Build numbered candidate routes for every ordered pair of served cities, with distance, duration and toll.

    The hub is the city with the most outbound routes. Each pair uses its shortest route distance in either direction.
    """
    endpoints = routes.selectExpr(
        "stack(2, origin_city, 1, destination_city, 0) AS (city, starts)"
    )
    outbound_counts = (
        endpoints.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(F.sum("starts").alias("starts"))
    )
    cities, totals = materialize_with_totals(
        scan(outbound_counts, [], ["city"], number=position()),
        "cities",
        count=count("*"),
        hub=min_by("number", struct(-col("starts"), "number")),
    )
    city_lookup = cities.select("number", "city")

    join_keys = ["origin_city", "destination_city"]
    bidirectional_legs = (
        _filter_valid_legs(routes)
        .select(*join_keys, "distance_km")
        .union(_filter_valid_legs(routes).select(*join_keys[::-1], "distance_km"))
    )
    distance = coalesce("known_km", lit(DEFAULT_DISTANCE_KM)).cast("decimal(10,2)")
    return (
        _enumerate_candidate_routes(routes.sparkSession, totals["count"], totals["hub"])
        .join(city_lookup.toDF("origin", "origin_city"), "origin")
        .join(city_lookup.toDF("destination", "destination_city"), "destination")
        .join(
            bidirectional_legs.groupBy(join_keys).agg(
                F.min("distance_km").alias("known_km")
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "variant",
            serial_code("R", "serial", 3).alias("route_code"),
            distance.alias("distance_km"),
            (distance.cast("double") / MAX_SPEED_KMH).alias("min_hours"),
            (distance.cast("double") / MIN_SPEED_KMH).alias("max_hours"),
            compute_toll(distance).alias("toll_cost"),
        )
    )


def _enumerate_candidate_routes(
    spark: SparkSession, num_cities: int, hub: int | None
) -> DataFrame:
    """Generate (``origin``, ``destination``, ``variant``) rows with a ``serial`` in that order; cities are 1-indexed.

    All values are derived from the pair's index in ``spark.range``, which splits evenly into any number of partitions.
    """
    num_destinations = max(num_cities - 1, 1)
    pair_index = col("id")
    origin = col("origin")
    destination = col("destination")
    destination_rank = pair_index % num_destinations + 1
    num_variants = VARIANTS + ((origin == hub) | (destination == hub)).cast("int")

    # Each preceding origin contributes one hub pair, except the hub itself, which contributes all of its pairs.
    prior_origin_hub_pairs = (
        origin - 1 + when(origin > hub, num_destinations - 1).otherwise(0)
    )
    same_origin_hub_pairs = when(origin == hub, destination_rank - 1).otherwise(
        (destination > hub).cast("int")
    )
    preceding_hub_pairs = prior_origin_hub_pairs + same_origin_hub_pairs
    return (
        spark.range(num_cities * max(num_cities - 1, 0))
        .withColumn("origin", expr(f"id div {num_destinations} + 1"))
        .withColumn(
            "destination", destination_rank + (destination_rank >= origin).cast("int")
        )
        .withColumn("variant", explode(sequence(lit(1), num_variants)))
        .withColumn(
            "serial", pair_index * VARIANTS + preceding_hub_pairs + col("variant")
        )
    )


def compute_shortest_distances(routes: DataFrame) -> DataFrame:
    """Compute the shortest directed path for each connected city pair, along with the direct distance if any."""
    direct_routes = (
        _filter_valid_legs(routes)
        .groupBy(
            col("origin_city").alias("source"), col("destination_city").alias("target")
        )
        .agg(F.min("distance_km").alias("direct_km"))
    )
    edges = direct_routes.select(
        "source", "target", col("direct_km").cast("decimal(14,2)").alias("length")
    )
    paths = shortest_paths(edges).join(direct_routes, ["source", "target"], "left")
    return paths.toDF(
        "origin_city", "destination_city", "distance_km", "legs", "direct_km"
    )
