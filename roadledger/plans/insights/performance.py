"""Route and driver performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    when,
)

from roadledger.functions.numeric import ratio
from roadledger.functions.temporal import (
    minutes_between,
    month_number,
    month_start,
    seconds_between,
)
from roadledger.operators.joins import skew_join
from roadledger.operators.percentiles import exact_percentiles
from roadledger.plans.etl.transform import get_valid_trips
from roadledger.plans.reports.demand import is_late


def compute_route_durations(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare actual and estimated travel times per route, using trips with a positive duration."""
    time_cols = ("departure_datetime", "arrival_datetime")
    durations = trips.filter("arrival_datetime > departure_datetime").withColumn(
        "minutes", minutes_between(*time_cols)
    )
    estimated_hours = when(
        col("estimated_duration_hours") > 0, col("estimated_duration_hours")
    )
    overrun = seconds_between(*time_cols) - estimated_hours * 3600
    totals = (
        skew_join(durations, routes, "route_id")
        .withColumn(
            "delay_minutes",
            when(overrun > 0, overrun.cast("double") / 60).when(overrun <= 0, 0.0),
        )
        .groupBy(
            "route_id", (estimated_hours * 60).cast("double").alias("estimated_minutes")
        )
        .agg(
            count("*").alias("trips"),
            avg("minutes").alias("mean_minutes"),
            F.sum((col("delay_minutes") > 0).cast("int")).alias("overrun_trips"),
            avg("delay_minutes").alias("mean_delay_minutes"),
        )
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return totals.join(
        exact_percentiles(durations, ["route_id"], "minutes", quantiles), "route_id"
    ).select(
        "route_id",
        "trips",
        "mean_minutes",
        *quantiles,
        "estimated_minutes",
        "overrun_trips",
        "mean_delay_minutes",
    )


def build_monthly_scorecard(
    drivers: DataFrame, trips: DataFrame, routes: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize completed trips by driver and month: fuel use, lateness, signatures and rolling 3-month late rate."""
    delivery_counts = deliveries.groupBy("trip_id").agg(
        count("*").alias("deliveries"),
        count_if(is_late()).alias("late"),
        count_if("recipient_signature").alias("signed"),
    )
    has_readings = (col("fuel_consumed_liters") > 0) & (col("distance_km") > 0)
    fuel, distance = (
        F.sum(when(has_readings, col(name)))
        for name in ("fuel_consumed_liters", "distance_km")
    )
    window_3m = (
        Window.partitionBy("driver_id")
        .orderBy(month_number("month"))
        .rangeBetween(-2, 0)
    )
    return (
        trips.filter(
            (col("status") == "completed") & col("departure_datetime").isNotNull()
        )
        .join(routes, "route_id", "left")
        .join(delivery_counts, "trip_id", "left")
        .groupBy("driver_id", month_start("departure_datetime").alias("month"))
        .agg(
            count("*").alias("trips"),
            ratio(fuel, distance).alias("liters_per_km"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("deliveries", "late", "signed")
            ),
        )
        .join(drivers.select("driver_id"), "driver_id")
        .withColumn(
            "late_share_3m",
            ratio(F.sum("late").over(window_3m), F.sum("deliveries").over(window_3m)),
        )
    )


def compute_delivery_time_quantiles(
    deliveries: DataFrame, trips: DataFrame
) -> DataFrame:
    """Compute p50, p90 and p99 delivery times, per arrival month and overall.

    All deliveries on a trip share one duration, rounded to a hundredth of a minute, so a histogram of trip
    durations weighted by delivery count stays bounded as the data grows. This is cheaper than adding each
    delivery to a quantile sketch, and the result is exact.
    """
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    histogram = (
        get_valid_trips(deliveries, trips)
        .groupBy(
            month_start("arrival_datetime").alias("month"), "delivery_time_minutes"
        )
        .agg(F.sum("deliveries").alias("deliveries"))
        .withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
    )
    percentiles = exact_percentiles(
        histogram, ["period"], "delivery_time_minutes", quantiles, weight="deliveries"
    )
    return percentiles.withColumnRenamed("count", "deliveries")
