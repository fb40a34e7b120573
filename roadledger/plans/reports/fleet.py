"""Reports on vehicles and routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    sum_distinct,
)

from roadledger.functions.numeric import amount_or_zero, rounded_ratio


def count_by(df: DataFrame, group_key: str, alias: str) -> DataFrame:
    """Count rows by ``group_key``, highest count first."""
    return (
        df.groupBy(group_key)
        .agg(count("*").alias(alias))
        .orderBy(desc(alias), asc_nulls_last(group_key))
    )


def fleet_composition(vehicles: DataFrame) -> DataFrame:
    """Count vehicles by type, regardless of status."""
    return count_by(vehicles, "vehicle_type", "vehicles")


def route_fuel_per_km(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute litres per kilometre for each route with trips, highest consumption first.

    Trips without a fuel reading still count towards the total distance.
    """
    usage = trips.groupBy("route_id").agg(
        count("*").alias("trips"), F.sum("fuel_consumed_liters").alias("fuel")
    )
    distance = (col("distance_km") * col("trips")).cast("decimal(24,2)")
    return (
        routes.join(usage, "route_id")
        .withColumn(
            "liters_per_km", rounded_ratio("fuel", distance, 4).cast("decimal(18,4)")
        )
        .select(
            "route_id",
            "route_code",
            "origin_city",
            "destination_city",
            "liters_per_km",
            "trips",
        )
        .orderBy(desc_nulls_first("liters_per_km"), "route_id")
    )


def maintenance_cost_per_km(
    vehicles: DataFrame, maintenance: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build the legacy maintenance report, retained for comparability with historical figures.

    It counts each maintenance record once per trip and sums only distinct loads and distances. Both sides are
    pre-aggregated and then multiplied, which avoids a many-to-many join between maintenance and trips.
    """
    usage_aggs = [
        count("*").alias("trips"),
        sum_distinct("total_weight_kg").alias("load_kg"),
        sum_distinct("distance_km").alias("distance_km"),
    ]
    cost = amount_or_zero(col("cost") * coalesce("trips", lit(1)), 28)
    return (
        _join_cost_and_usage(vehicles, maintenance, trips, routes, usage_aggs)
        .select(
            "vehicle_id",
            "vehicle_type",
            cost.alias("maintenance_cost"),
            amount_or_zero("load_kg").alias("load_kg"),
            rounded_ratio(cost, "distance_km", 2)
            .cast("decimal(28,2)")
            .alias("cost_per_km"),
        )
        .orderBy(desc_nulls_first("cost_per_km"), "vehicle_id")
    )


def compute_corrected_maintenance_cost_per_km(
    vehicles: DataFrame, maintenance: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute maintenance cost per kilometre driven, counting each maintenance record and trip once."""
    usage_aggs = [
        F.sum("total_weight_kg").alias("load_kg"),
        F.sum("distance_km").alias("distance_km"),
    ]
    return (
        _join_cost_and_usage(vehicles, maintenance, trips, routes, usage_aggs)
        .select(
            "vehicle_id",
            "vehicle_type",
            amount_or_zero("cost").alias("maintenance_cost"),
            amount_or_zero("load_kg").alias("load_kg"),
            amount_or_zero("distance_km").alias("distance_km"),
        )
        .withColumn(
            "cost_per_km",
            rounded_ratio("maintenance_cost", "distance_km", 2).cast("decimal(20,2)"),
        )
        .orderBy(desc_nulls_first("cost_per_km"), "vehicle_id")
    )


def _join_cost_and_usage(
    vehicles: DataFrame,
    maintenance: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    usage_aggs: list[Column],
) -> DataFrame:
    costs = maintenance.groupBy("vehicle_id").agg(F.sum("cost").alias("cost"))
    usage = (
        trips.join(routes, "route_id", "left").groupBy("vehicle_id").agg(*usage_aggs)
    )
    return vehicles.join(costs, "vehicle_id", "left").join(usage, "vehicle_id", "left")
