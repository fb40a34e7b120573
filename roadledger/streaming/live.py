"""Five-minute ETA estimates backed by Spark's state store, for dashboards that tolerate dropping late pings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from roadledger.functions.temporal import (
    add_seconds,
    seconds_between,
    timestamp_literal,
)
from roadledger.plans.telemetry import eta
from roadledger.plans.telemetry.feeds import LATE_EVENT_THRESHOLD


def stream_live_estimates(
    pings_df: DataFrame,
    window_duration: timedelta = eta.REFRESH_INTERVAL,
    watermark_delay: timedelta = LATE_EVENT_THRESHOLD,
) -> DataFrame:
    """Return a stream of ETA estimates per vehicle and window, for any sink in update or append mode.

    Pings more than ``watermark_delay`` behind the latest event time may be dropped, which keeps the state small.
    Use ``EtaRefresh`` for complete results.
    """
    # Watermarks require a time-zone-aware timestamp, so the naive event time is interpreted as UTC.
    epoch = timestamp_literal(date(1970, 1, 1))
    estimates_df = (
        eta.ping_estimates(pings_df)
        .withColumn("instant", timestamp_seconds(seconds_between(epoch, "event_time")))
        .withWatermark("instant", f"{watermark_delay.total_seconds():.0f} seconds")
        .dropDuplicates(["event_id", "instant"])
    )
    windowed_df = eta.aggregate_estimates_by_window(
        estimates_df, window_duration, clock="instant"
    )
    return windowed_df.withColumn(
        "window_start", add_seconds(epoch, unix_seconds("window_start"))
    ).drop("event_time")
