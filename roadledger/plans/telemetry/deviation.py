"""Route deviation detection. Distance is measured to the nearest waypoint, not to the segment between waypoints.

The distance to a route without waypoints is infinite, so its pings raise alerts until the route is mapped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from roadledger.functions.geo import is_blank_point
from roadledger.operators.nearest import SiteIndex
from roadledger.plans.telemetry.eta import is_id_present

THRESHOLD_KM = 5.0
ALERT_TYPE = "ROUTE_DEVIATION"

PING_COLUMNS = (
    "event_id",
    "event_time",
    "received_at",
    "vehicle_id",
    "driver_id",
    "route_id",
    "current_location",
)


def build_waypoint_index(
    routes_waypoints: DataFrame, radius_km: float = THRESHOLD_KM
) -> SiteIndex:
    """Build an index for nearest-waypoint lookups by route."""
    return SiteIndex(routes_waypoints, "route_id", "waypoints", radius_km)


def is_complete() -> Column:
    """Check that a ping has a vehicle id, a route id and a location."""
    return (
        is_id_present("vehicle_id")
        & is_id_present("route_id")
        & ~is_blank_point("current_location")
    )


def check_deviation(
    pings: DataFrame,
    routes_waypoints: DataFrame,
    *passthrough_columns: str,
    refusal: Column | None = None,
    threshold_km: float = THRESHOLD_KM,
) -> DataFrame:
    """Return one row per ``event_id`` with ``passthrough_columns``, the outcome and, for 'ok' rows, the deviation.

    ``refusal`` gives the outcome for rows that fail validation. It defaults to 'invalid' for incomplete pings.
    """
    pings = pings.withColumn(
        "_refusal", when(~is_complete(), "invalid") if refusal is None else refusal
    )
    index = build_waypoint_index(routes_waypoints)
    distances = index.distances(
        pings, "current_location", ["event_id", *passthrough_columns, "_refusal"], "_km"
    )
    outcome = coalesce(
        "_refusal",
        when(isnull("_km"), "not_found").when(isnan("_km"), "error").otherwise("ok"),
    )
    km = when(col("outcome") == "ok", col("_km"))
    return distances.withColumn("outcome", outcome).select(
        "event_id",
        *passthrough_columns,
        "outcome",
        bround(km, 2).alias("deviation_km"),
        (km > threshold_km).alias("is_deviated"),
    )


def filter_off_route(
    pings: DataFrame,
    routes_waypoints: DataFrame,
    *passthrough_columns: str,
    threshold_km: float = THRESHOLD_KM,
) -> DataFrame:
    """Return the distinct off-route pings with their unrounded distance as ``exact_km``. Expects validated pings."""
    index = build_waypoint_index(routes_waypoints, threshold_km)
    candidates = index.distances_if_far(
        pings, "current_location", [*PING_COLUMNS, *passthrough_columns], "exact_km"
    )
    return candidates.filter(isnotnull("exact_km") & ~isnan("exact_km"))


def build_alerts(
    pings: DataFrame,
    routes_waypoints: DataFrame,
    *feed_columns: str,
    threshold_km: float = THRESHOLD_KM,
) -> DataFrame:
    """Build one alert per off-route ping. The alert id is derived from the event id, so it is stable across replays.

    ``feed_columns`` distinguish feeds whose event ids may collide.
    """
    return filter_off_route(
        pings, routes_waypoints, *feed_columns, threshold_km=threshold_km
    ).select(
        "event_id",
        *feed_columns,
        concat_ws("-", lit("DEV"), *feed_columns, col("event_id").cast("string")).alias(
            "alert_id"
        ),
        "vehicle_id",
        "driver_id",
        "route_id",
        bround("exact_km", 2).alias("deviation_km"),
        "current_location.lat",
        "current_location.lon",
        "event_time",
        "received_at",
        lit(ALERT_TYPE).alias("alert_type"),
    )


def build_notifications(alerts: DataFrame) -> DataFrame:
    """Select the dispatcher notification fields for each alert."""
    return alerts.select(
        "alert_id",
        "alert_type",
        col("event_time").alias("timestamp"),
        "vehicle_id",
        "driver_id",
        "route_id",
        "deviation_km",
        struct("lat", "lon").alias("current_location"),
    )
