"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from roadledger.functions.temporal import (
    interval,
    timestamp_literal,
    whole_seconds_between,
)

Measure = tuple[Callable[[Column | str], Column], Column]


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
    until: str | None = None,
) -> DataFrame:
    """Return one row per session, with ``session_start``, ``session_end`` and the measures.

    Events at most ``gap`` apart belong to the same session; ``gap`` must be at least one second. Each measure
    pairs a re-aggregatable function (sum, min, max) with the value to aggregate. ``until`` names an optional
    end time column, so existing sessions can be passed as events and merged.

    A session boundary cannot fall within a time bucket of length ``gap``, so events are pre-aggregated per
    bucket. The window then processes at most one row per bucket, however many events the key has.
    """
    bucket = floor(
        whole_seconds_between(timestamp_literal(datetime.min), time_col)
        / int(gap.total_seconds())
    )
    buckets = events.groupBy(*keys, bucket.alias("_slot")).agg(
        F.min(time_col).alias("_first"),
        F.max(until or time_col).alias("_last"),
        *(agg_func(value).alias(name) for name, (agg_func, value) in measures.items()),
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("_first") - previous_end <= interval(gap)
    return (
        buckets.withColumn(
            "_opening", when(is_same_session, None).otherwise(col("_first"))
        )
        .withColumn(
            "session_start",
            F.max("_opening").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "session_start")
        .agg(
            F.max("_last").alias("session_end"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
    )
