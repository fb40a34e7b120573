"""Health metrics for the event feeds: duplicates and late arrivals."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from roadledger.functions.temporal import interval, minutes_between

# Allowed lateness for pings on the live display.
LATE_EVENT_THRESHOLD = timedelta(minutes=10)


def compute_feed_health(
    feeds: Mapping[str, DataFrame], late_threshold: timedelta = LATE_EVENT_THRESHOLD
) -> DataFrame:
    """Count distinct events, duplicates and events delayed beyond ``late_threshold``, per feed and event date.

    A watermark of ``late_threshold`` may drop the late events. The maximum delay is the lookback that the
    streaming jobs need.
    """
    event_columns = ("event_id", "event_time", "received_at")
    events = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("feed"), *event_columns)
            for name, df in feeds.items()
        ),
    )
    return (
        events.groupBy("feed", *event_columns)
        .agg(count("*").alias("copies"))
        .groupBy("feed", col("event_time").cast("date").alias("day"))
        .agg(
            count("*").alias("events"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_if(
                col("received_at") - col("event_time") > interval(late_threshold)
            ).alias("late_events"),
            F.max(minutes_between("event_time", "received_at")).alias(
                "longest_delay_minutes"
            ),
        )
    )
