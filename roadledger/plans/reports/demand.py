"""Reports on trip and delivery volume by status, destination and time period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    extract,
    hour,
    lag,
    lead,
    lit,
    weekofyear,
)

from roadledger.functions.temporal import WEEKDAYS, interval, iso_weekday, weekday_name
from roadledger.plans.reports.fleet import count_by

GRACE_PERIOD = timedelta(minutes=30)


def is_late(grace_period: timedelta = GRACE_PERIOD) -> Column:
    """Return whether the delivery delay exceeds ``grace_period``, or null if either timestamp is null."""
    return col("delivered_datetime") - col("scheduled_datetime") > interval(
        grace_period
    )


def recent_trips(trips: DataFrame, as_of: date, months: int) -> DataFrame:
    """Return trips that departed at or after midnight on the date ``months`` months before ``as_of``."""
    return trips.filter(
        col("departure_datetime")
        >= add_months(lit(as_of), -months).cast("timestamp_ntz")
    )


def with_delivery_counts(
    trips: DataFrame, deliveries: DataFrame, **measures: Column
) -> DataFrame:
    """Add a ``deliveries`` count and any extra ``measures`` to each trip, dropping trips with no deliveries.

    Pre-aggregating keeps the join one-to-one, regardless of how many deliveries a trip has.
    """
    extra_aggs = (measure.alias(name) for name, measure in measures.items())
    return trips.join(
        deliveries.groupBy("trip_id").agg(count("*").alias("deliveries"), *extra_aggs),
        "trip_id",
    )


def trips_by_status(trips: DataFrame) -> DataFrame:
    """Count trips by status."""
    return count_by(trips, "status", "trips")


def deliveries_by_destination(
    deliveries: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    as_of: date,
    months: int = 2,
) -> DataFrame:
    """Count deliveries of any status on recent trips by destination city, highest count first."""
    return (
        deliveries.join(recent_trips(trips, as_of, months), "trip_id")
        .groupBy("route_id")
        .agg(count("*").alias("deliveries"))
        .join(routes, "route_id")
        .groupBy("destination_city")
        .agg(F.sum("deliveries").alias("deliveries"))
        .orderBy(desc("deliveries"), asc_nulls_last("destination_city"))
    )


def undelivered_by_weekday(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Count deliveries with a status other than 'delivered' by trip departure weekday."""
    return (
        with_delivery_counts(
            trips, deliveries.filter(col("delivery_status") != "delivered")
        )
        .groupBy(iso_weekday("departure_datetime").alias("iso_dow"))
        .agg(F.sum("deliveries").alias("undelivered"))
        .select("iso_dow", weekday_name("iso_dow").alias("day_name"), "undelivered")
        .orderBy(asc_nulls_last("iso_dow"))
    )


def count_late_by_weekday(
    deliveries: DataFrame, trips: DataFrame, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Count total and late deliveries by trip departure weekday, excluding rows with missing timestamps."""
    timestamped = deliveries.filter(
        "scheduled_datetime IS NOT NULL AND delivered_datetime IS NOT NULL"
    )
    departed = trips.filter(col("departure_datetime").isNotNull())
    return (
        with_delivery_counts(
            departed, timestamped, late=count_if(is_late(grace_period))
        )
        .groupBy(iso_weekday("departure_datetime").alias("iso_dow"))
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("late").alias("late"))
        .select(
            "iso_dow", weekday_name("iso_dow").alias("day_name"), "deliveries", "late"
        )
        .withColumn("late_share", col("late") / col("deliveries"))
        .orderBy("iso_dow")
    )


def weekly_trip_trend(trips: DataFrame) -> DataFrame:
    """Build the legacy report of weekly trip counts, with the change from the previous week in the result.

    It groups by calendar year and ISO week, so the last days of December can fall into week 1 of the same year.
    """
    return _count_trips_by_week(trips, F.year("departure_datetime")).drop("next_trips")


def compute_iso_weekly_trip_trend(trips: DataFrame) -> DataFrame:
    """Count trips by ISO year and week, with the counts of the previous and next weeks in the result."""
    departed = trips.filter(col("departure_datetime").isNotNull())
    return _count_trips_by_week(
        departed, extract(lit("YEAROFWEEK"), "departure_datetime")
    )


def _count_trips_by_week(trips: DataFrame, year: Column) -> DataFrame:
    sort_keys = [asc_nulls_last("year"), asc_nulls_last("week")]
    # An unpartitioned window is safe here: it runs after aggregation, over at most 53 rows per year.
    window = Window.orderBy(*sort_keys)
    return (
        trips.groupBy(
            year.alias("year"), weekofyear("departure_datetime").alias("week")
        )
        .agg(count("*").alias("trips"))
        .withColumns(
            {
                "previous_trips": lag("trips").over(window),
                "next_trips": lead("trips").over(window),
            }
        )
        .withColumn("change", col("trips") - col("previous_trips"))
        .orderBy(*sort_keys)
    )


def delivery_heatmap(deliveries: DataFrame) -> DataFrame:
    """Count completed deliveries by hour of day, pivoted to one column per weekday."""
    delivered_at = col("delivered_datetime")
    day_counts = (
        count_if(col("day") == day).alias(name.lower())
        for day, name in enumerate(WEEKDAYS, start=1)
    )
    return (
        deliveries.filter(
            (col("delivery_status") == "delivered") & delivered_at.isNotNull()
        )
        .select(
            hour(delivered_at).alias("hour"), iso_weekday(delivered_at).alias("day")
        )
        .groupBy("hour")
        .agg(*day_counts)
        .orderBy("hour")
    )
