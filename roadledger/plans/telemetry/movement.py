"""Sessionize pings into deviation episodes and driving sessions, in batch or incrementally."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, struct, when

from roadledger.functions.geo import has_gps_fix, planar_km
from roadledger.functions.numeric import is_finite
from roadledger.functions.temporal import interval
from roadledger.operators.ordered import forward_fill, scan
from roadledger.operators.sessions import Measure, sessionize
from roadledger.plans.telemetry.deviation import filter_off_route, is_complete
from roadledger.plans.telemetry.eta import EVENT_ORDER, is_id_present

EPISODE_GAP = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)

# Columns retained from a ping to compute the distance to the next one.
TRACE_COLUMNS = (*EVENT_ORDER, "current_location")


def off_route_pings(pings: DataFrame, routes_waypoints: DataFrame) -> DataFrame:
    """Return the distinct off-route pings, ignoring routes without waypoints."""
    mapped_routes = routes_waypoints.filter(array_size("waypoints") > 0)
    return filter_off_route(pings.filter(is_complete()), mapped_routes).drop(
        "driver_id", "current_location"
    )


def deviation_episodes(
    off_route: DataFrame,
    existing_sessions: DataFrame | None = None,
    gap: timedelta = EPISODE_GAP,
) -> DataFrame:
    """Merge new ``off_route_pings`` into ``existing_sessions``, with one session per detour by vehicle and route."""
    measures = {"pings": (F.sum, lit(1)), "max_deviation_km": (F.max, col("exact_km"))}
    return _merge_pings_into_sessions(
        existing_sessions, off_route, ["vehicle_id", "route_id"], gap, measures
    )


def located_pings(pings: DataFrame) -> DataFrame:
    """Return the pings that have a vehicle id and a GPS fix."""
    valid_pings = pings.filter(
        is_id_present("vehicle_id") & has_gps_fix("current_location")
    )
    return valid_pings.select(
        "event_id",
        "event_time",
        "received_at",
        "vehicle_id",
        "current_location",
        "current_speed_kmh",
    )


def build_driving_sessions(
    new_pings: DataFrame,
    existing_sessions: DataFrame | None = None,
    adjacent_pings: DataFrame | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Merge new ``located_pings`` into each vehicle's ``existing_sessions`` and compute the distance covered.

    ``adjacent_pings`` holds ``vehicle_id`` and ``TRACE_COLUMNS`` for already processed pings, including at least those
    adjacent to a new ping within ``gap``. A new ping between two of them replaces their leg, so sessions are never
    recomputed.
    """
    pings = new_pings.withColumn("is_new", lit(True))
    trace = struct(*TRACE_COLUMNS)
    if adjacent_pings is not None:
        pings = pings.unionByName(
            adjacent_pings.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
    previous_ping = forward_fill(struct(*TRACE_COLUMNS, "is_new"), inclusive=False)
    previous_processed_ping = forward_fill(when(~col("is_new"), trace), inclusive=False)
    legs = scan(
        pings,
        ["vehicle_id"],
        EVENT_ORDER,
        before=previous_ping,
        formerly=previous_processed_ping,
    ).filter("is_new OR before.is_new")

    def leg_km(origin_column: str) -> Column:
        is_within_gap = col("event_time") - col(
            f"{origin_column}.event_time"
        ) <= interval(gap)
        return when(
            is_within_gap,
            planar_km(f"{origin_column}.current_location", "current_location"),
        ).otherwise(0)

    replaced_km = when(
        ~col("is_new") & is_finite(leg_km("formerly")), leg_km("formerly")
    ).otherwise(0)
    measures = {
        "pings": (F.sum, col("is_new").cast("int")),
        "stopped_pings": (F.sum, col("current_speed_kmh").eqNullSafe(0).cast("int")),
        "distance_km": (F.sum, leg_km("before") - replaced_km),
        "last_ping": (F.max, trace),
    }
    return _merge_pings_into_sessions(
        existing_sessions, legs, ["vehicle_id"], gap, measures
    )


def _merge_pings_into_sessions(
    existing_sessions: DataFrame | None,
    pings: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Convert each ping to a single-event session, then merge these with each other and ``existing_sessions``."""
    session_bounds = (
        col("event_time").alias(name) for name in ("session_start", "session_end")
    )
    partial_sessions = pings.select(
        *keys,
        *session_bounds,
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    if existing_sessions is not None:
        partial_sessions = partial_sessions.unionByName(existing_sessions)
    merge_measures = {
        name: (agg_func, col(name)) for name, (agg_func, _) in measures.items()
    }
    return sessionize(
        partial_sessions,
        keys,
        "session_start",
        gap,
        merge_measures,
        until="session_end",
    )
