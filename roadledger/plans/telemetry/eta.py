"""Remaining distance and estimated time of arrival (ETA)."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    rint,
    struct,
    when,
    window,
)

from roadledger.functions.geo import is_blank_point, is_finite_point, planar_km
from roadledger.functions.numeric import is_finite
from roadledger.functions.temporal import (
    add_seconds,
    minutes_between,
    timestamp_literal,
    whole_seconds_between,
)
from roadledger.operators.intervals import enclosing_interval_join
from roadledger.operators.percentiles import binned_percentiles
from roadledger.operators.versions import newest
from roadledger.sources.scratch import materialize

DEFAULT_SPEED_KMH = 60.0
REFRESH_INTERVAL = timedelta(minutes=5)
ETA_TOLERANCE_MINUTES = 30

EVENT_ORDER = ("event_time", "event_id")

_POSITION_COLUMNS = ("current_location", "destination", "current_speed_kmh")
_ESTIMATE_COLUMNS = (*EVENT_ORDER, "distance_remaining_km", "eta")


def is_id_present(id_column: str) -> Column:
    """Check that an id is neither null nor 0, the values devices send for a missing id."""
    return col(id_column).isNotNull() & (col(id_column) != 0)


def is_usable_position() -> Column:
    """Check that a row has a vehicle id and finite coordinates for its location and destination."""
    return (
        is_id_present("vehicle_id")
        & is_finite_point("current_location")
        & is_finite_point("destination")
    )


def _speed_or_default() -> Column:
    return coalesce("current_speed_kmh", lit(DEFAULT_SPEED_KMH))


def with_estimate(positions: DataFrame, is_valid: Column | None = None) -> DataFrame:
    """Add ``distance_remaining_km``, ``eta`` and ``estimated_minutes``, all null for rows that fail ``is_valid``.

    If the speed is not positive or the ETA falls after the year 9999, only the distance is populated.
    """
    distance = planar_km("current_location", "destination")
    seconds = when(
        _speed_or_default() > 0, rint(col("_km") / _speed_or_default() * 3600)
    )
    is_eta_in_range = col("_seconds") <= whole_seconds_between(
        "event_time", timestamp_literal(datetime.max)
    )
    return (
        positions.withColumn(
            "_km", distance if is_valid is None else when(is_valid, distance)
        )
        .withColumn("_seconds", seconds)
        .select(
            *positions.columns,
            bround("_km", 2).alias("distance_remaining_km"),
            when(
                is_eta_in_range,
                add_seconds("event_time", col("_seconds").cast("bigint")),
            ).alias("eta"),
            when(
                is_eta_in_range,
                rint(60 * col("_km") / _speed_or_default()).cast("bigint"),
            ).alias("estimated_minutes"),
        )
    )


def estimate_arrivals(pings: DataFrame) -> DataFrame:
    """Add a validation outcome to every ping, and an arrival estimate where the outcome is 'ok'."""
    is_incomplete = (
        ~is_id_present("vehicle_id")
        | is_blank_point("current_location")
        | is_blank_point("destination")
    )
    outcome = (
        when(is_incomplete, "invalid")
        .when(is_usable_position(), "ok")
        .otherwise("error")
    )
    return with_estimate(pings.withColumn("outcome", outcome), col("outcome") == "ok")


def get_latest_positions(
    pings: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return each vehicle's latest valid position and its ETA. Streaming state is one row per vehicle."""
    positions = pings.filter(is_usable_position()).select(
        "vehicle_id", *order_by, *_POSITION_COLUMNS
    )
    return with_estimate(newest(positions, ["vehicle_id"], order_by)).select(
        "vehicle_id",
        *reversed(order_by),
        "current_location.lat",
        "current_location.lon",
        col("destination.lat").alias("destination_lat"),
        col("destination.lon").alias("destination_lon"),
        _speed_or_default().alias("current_speed_kmh"),
        "distance_remaining_km",
        "eta",
    )


def ping_estimates(pings: DataFrame) -> DataFrame:
    """Return the vehicle and event ids, timestamps and arrival estimate of each valid ping."""
    estimates = with_estimate(pings.filter(is_usable_position()))
    return estimates.select("vehicle_id", "received_at", *_ESTIMATE_COLUMNS)


def aggregate_estimates_by_window(
    estimates: DataFrame,
    window_duration: timedelta = REFRESH_INTERVAL,
    clock: str = "event_time",
) -> DataFrame:
    """Aggregate deduplicated ``ping_estimates`` to a ping count and latest estimate per vehicle and tumbling window."""
    return (
        estimates.groupBy(
            "vehicle_id",
            window(clock, f"{window_duration.total_seconds():.0f} seconds"),
        )
        .agg(count("*").alias("pings"), _last_estimate())
        .select(
            "vehicle_id", col("window.start").alias("window_start"), "pings", "last.*"
        )
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_estimates_by_window`` results computed over disjoint sets of pings."""
    return (
        windows.groupBy("vehicle_id", "window_start")
        .agg(F.sum("pings").alias("pings"), _last_estimate())
        .select("vehicle_id", "window_start", "pings", "last.*")
    )


def _last_estimate() -> Column:
    return F.max(struct(*_ESTIMATE_COLUMNS)).alias("last")


def evaluate_eta_accuracy(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute ETA error metrics per route, comparing each ping's estimate with its trip's actual arrival.

    Errors are in minutes and positive when the ETA is later than the actual arrival.
    """
    moving_pings = pings.filter(
        is_usable_position()
        & is_finite(_speed_or_default())
        & (_speed_or_default() > 0)
        & col("route_id").isNotNull()
    )
    remaining_minutes = (
        planar_km("current_location", "destination") / _speed_or_default() * 60
    )
    estimates = moving_pings.select(
        "event_id",
        "vehicle_id",
        "route_id",
        "event_time",
        remaining_minutes.alias("minutes_to_go"),
    )
    time_range = pings.agg(array(F.min("event_time"), F.max("event_time"))).scalar()
    matched = enclosing_interval_join(
        estimates,
        trips.filter(
            (col("arrival_datetime") >= time_range[0])
            & (col("departure_datetime") <= time_range[1])
        ),
        ["vehicle_id", "route_id"],
        at="event_time",
        row_id="event_id",
        start="departure_datetime",
        end="arrival_datetime",
        interval_id="trip_id",
    )
    error = col("minutes_to_go") - minutes_between("event_time", "arrival_datetime")
    errors = materialize(
        matched.select("route_id", "trip_id", error.alias("error")), "errors"
    )
    errors = errors.withColumn("miss", F.abs("error"))
    medians = binned_percentiles(
        errors, ["route_id"], "miss", {"median_abs_error_minutes": 0.5}
    )
    trip_metrics = errors.groupBy("route_id", "trip_id").agg(
        count("*").alias("pings"),
        F.sum("error").alias("error"),
        count_if(col("miss") <= ETA_TOLERANCE_MINUTES).alias("good"),
    )
    route_metrics = trip_metrics.groupBy("route_id").agg(
        F.sum("pings").alias("pings"),
        count("*").alias("trips"),
        (F.sum("error") / F.sum("pings")).alias("mean_error_minutes"),
        (F.sum("good") / F.sum("pings")).alias("within_30_share"),
    )
    return route_metrics.join(medians, "route_id").select(
        "route_id",
        "pings",
        "trips",
        "mean_error_minutes",
        "median_abs_error_minutes",
        "within_30_share",
    )
