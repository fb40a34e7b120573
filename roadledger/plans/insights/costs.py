"""Revenue, margin and fleet operating cost analytics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, get, grouping_id, lit, when

from roadledger.functions.numeric import amount_or_zero, ratio
from roadledger.functions.temporal import month_start, whole_months_between
from roadledger.plans.etl.transform import PRICE_PER_LITER, compute_delivery_costs

# Indexed by the grouping id of a cube over month and city.
_ROLLUP_LEVELS = ["month_city", "month", "city", "total"]


def compute_margin_rollup(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate revenue, prorated cost and margin by arrival month and destination city, with all subtotals."""
    trips_with_city = trips.join(
        routes.select("route_id", "destination_city"), "route_id", "left"
    )
    # Pre-aggregate to the finest grain, because the cube replicates each input row per grouping set.
    month_city_totals = (
        compute_delivery_costs(deliveries, trips_with_city)
        .groupBy(month_start("arrival_datetime").alias("month"), "destination_city")
        .agg(
            count("*").alias("deliveries"),
            F.sum("revenue_per_delivery").alias("revenue"),
            F.sum("cost_per_delivery").alias("cost"),
        )
    )
    return (
        month_city_totals.cube("month", "destination_city")
        .agg(
            get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
            F.sum("deliveries").alias("deliveries"),
            amount_or_zero(F.sum("revenue")).alias("revenue"),
            amount_or_zero(F.sum("cost")).alias("cost"),
        )
        .select("level", "month", "destination_city", "deliveries", "revenue", "cost")
        .withColumn("margin", amount_or_zero(col("revenue") - col("cost")))
    )


def compute_fleet_cost_by_age(
    vehicles: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    maintenance: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute fuel, toll and maintenance cost per kilometre by vehicle type and completed years in the fleet."""
    trip_totals = (
        trips.join(routes, "route_id", "left")
        .groupBy("vehicle_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("distance_km", "toll_cost", "fuel_consumed_liters")
            )
        )
    )
    maintenance_costs = maintenance.groupBy("vehicle_id").agg(
        F.sum("cost").alias("cost")
    )
    age_months = whole_months_between("acquisition_date", as_of)
    return (
        vehicles.join(trip_totals, "vehicle_id", "left")
        .join(maintenance_costs, "vehicle_id", "left")
        .groupBy(
            "vehicle_type",
            when(age_months >= 0, floor(age_months / 12))
            .cast("int")
            .alias("age_years"),
        )
        .agg(
            count("*").alias("vehicles"),
            amount_or_zero(F.sum("distance_km")).alias("distance_km"),
            amount_or_zero(F.sum("fuel_consumed_liters") * PRICE_PER_LITER, 24).alias(
                "fuel_cost"
            ),
            amount_or_zero(F.sum("toll_cost")).alias("toll_cost"),
            amount_or_zero(F.sum("cost")).alias("maintenance_cost"),
        )
        .withColumn(
            "cost_per_km",
            ratio(expr("fuel_cost + toll_cost + maintenance_cost"), "distance_km"),
        )
    )
