"""Peak trip concurrency for vehicle and driver capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, struct, when

from roadledger.functions.temporal import timestamp_literal
from roadledger.functions.text import equals_normalized
from roadledger.operators.ordered import running_sum, scan
from roadledger.sources.scratch import materialize

# Trips in progress for longer than this are treated as stale records that were never closed.
MAX_TRIP_DURATION = timedelta(hours=48)


def compute_daily_peak_concurrency(
    trips: DataFrame, as_of: datetime, max_duration: timedelta = MAX_TRIP_DURATION
) -> DataFrame:
    """Return the peak number of concurrent trips and when it was first reached, for each day with an active trip.

    A trip is active over the half-open interval [departure, arrival). An in-progress trip counts until ``as_of`` if
    it departed at most ``max_duration`` earlier. Other trips without an arrival are excluded because their end time
    is unknown. Cancelled trips are also excluded. Concurrency is a running sum of departures minus arrivals, which
    avoids a self-join.
    """
    departure = col("departure_datetime")
    is_in_progress = equals_normalized("status", "in_progress") & (
        departure >= timestamp_literal(as_of - max_duration)
    )
    end = coalesce("arrival_datetime", when(is_in_progress, timestamp_literal(as_of)))
    intervals = trips.filter(
        (end > departure) & ~equals_normalized("status", "cancelled")
    ).withColumn("end", end)

    trip_events = intervals.selectExpr(
        "stack(2, departure_datetime, 1, arrival_datetime, -1) AS (moment, step)"
    )
    cutoff_events = intervals.filter("arrival_datetime IS NULL").selectExpr("end", "-1")
    # Add a zero-delta event at each midnight so that trips carried over from the previous day are counted.
    date_ranges = intervals.selectExpr(
        "date(departure_datetime) AS first", "date(end) AS last"
    ).distinct()
    midnight_events = date_ranges.selectExpr(
        "explode(sequence(first, last)) AS day"
    ).selectExpr("cast(day AS timestamp_ntz)", "0")
    deltas = (
        trip_events.filter("moment IS NOT NULL")
        .union(cutoff_events)
        .union(midnight_events)
        .groupBy("moment")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("departures"))
    )
    return (
        scan(
            materialize(deltas, "moments"),
            [],
            ["moment"],
            under_way=running_sum("step"),
        )
        .filter("under_way > 0")
        .groupBy(col("moment").cast("date").alias("day"))
        .agg(
            F.sum("departures").alias("departures"),
            F.max("under_way").alias("peak_trips"),
            min_by("moment", struct(-col("under_way"), "moment")).alias("peak_time"),
        )
    )
