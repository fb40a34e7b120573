"""Match pings to trips to detect unrecorded arrivals and compute detour costs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
    zeroifnull,
)

from roadledger.functions.geo import has_gps_fix, is_finite_point, planar_km
from roadledger.functions.numeric import is_finite, ratio
from roadledger.functions.temporal import minutes_between
from roadledger.functions.text import equals_normalized
from roadledger.operators.intervals import enclosing_interval_join
from roadledger.operators.joins import as_of_join, skew_join
from roadledger.operators.ordered import forward_fill, scan
from roadledger.operators.versions import newest
from roadledger.plans.etl.transform import add_trip_context
from roadledger.plans.telemetry.deviation import THRESHOLD_KM, build_waypoint_index
from roadledger.plans.telemetry.eta import EVENT_ORDER, is_id_present
from roadledger.sources.scratch import materialize

ARRIVAL_RADIUS_KM = 5.0

# Bounds on a plausible trip duration: multiples of the route's estimate, or fixed durations if it has none.
PLAUSIBLE_FACTORS = (0.5, 3.0)
PLAUSIBLE_DURATIONS = (timedelta(minutes=15), timedelta(hours=48))

_JOURNEY_KEYS = ["vehicle_id", "route_id"]


def find_unrecorded_arrivals(
    pings: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Find trips with no recorded arrival whose vehicle reached the destination, and the time of its first ping there.

    The nightly load defers an open trip's deliveries until it is closed. Each ping is matched to the most recently
    departed non-cancelled trip for its vehicle and route, with ties broken by highest trip id. A ping counts as an
    arrival only if the elapsed time is plausible and an earlier ping on the trip was away from the destination.
    """
    is_open = isnull("arrival_datetime").alias("is_open")
    non_cancelled_trips = trips.filter(
        ~equals_normalized("status", "cancelled")
    ).select(*_JOURNEY_KEYS, "departure_datetime", "trip_id", is_open)
    open_journey_keys = materialize(
        non_cancelled_trips.filter("is_open").select(_JOURNEY_KEYS).distinct(),
        "open-journeys",
    )
    departures = newest(
        skew_join(non_cancelled_trips, open_journey_keys, _JOURNEY_KEYS),
        [*_JOURNEY_KEYS, "departure_datetime"],
        ["trip_id"],
    )
    departures = departures.join(
        routes.select("route_id", "estimated_duration_hours"), "route_id", "left"
    )
    departures = materialize(
        departures.withColumn("since", col("departure_datetime")), "departures"
    )

    is_at_destination = (
        planar_km("current_location", "destination") <= radius_km
    ).alias("is_there")
    valid_pings = pings.filter(
        is_id_present("vehicle_id")
        & has_gps_fix("current_location")
        & is_finite_point("destination")
    )
    candidate_pings = materialize(
        skew_join(
            valid_pings.select(*_JOURNEY_KEYS, *EVENT_ORDER, is_at_destination),
            open_journey_keys,
            _JOURNEY_KEYS,
        ),
        "pings",
    )
    open_trip_pings = as_of_join(
        candidate_pings, departures, _JOURNEY_KEYS, "event_time", "since", "event_id"
    ).filter("is_open")

    first_away_times = (
        open_trip_pings.filter("NOT is_there")
        .groupBy("trip_id")
        .agg(F.min("event_time").alias("first_away"))
    )
    return (
        skew_join(
            open_trip_pings.filter(col("is_there") & _has_plausible_duration()),
            first_away_times,
            "trip_id",
        )
        .filter("event_time > first_away")
        .groupBy("trip_id", *_JOURNEY_KEYS)
        .agg(F.min("event_time").alias("seen_at_destination"))
    )


def _has_plausible_duration() -> Column:
    estimated_minutes = col("estimated_duration_hours") * 60
    bounds = (
        when(estimated_minutes > 0, estimated_minutes * factor).otherwise(
            duration.total_seconds() / 60
        )
        for factor, duration in zip(PLAUSIBLE_FACTORS, PLAUSIBLE_DURATIONS)
    )
    return minutes_between("departure_datetime", "event_time").between(*bounds)


def compute_detour_costs(
    pings: DataFrame, routes_waypoints: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute each tracked trip's off-route distance, time and prorated fuel, and its overrun of the route estimate.

    A leg between consecutive pings is a detour if both are off route. Routes without valid waypoints are excluded.
    """
    valid_pings = pings.filter(
        is_id_present("vehicle_id")
        & is_id_present("route_id")
        & has_gps_fix("current_location")
    )
    passthrough_columns = [*EVENT_ORDER, *_JOURNEY_KEYS, "current_location"]
    distances = build_waypoint_index(routes_waypoints).distances(
        valid_pings, "current_location", passthrough_columns, "km"
    )
    time_range = pings.agg(array(F.min("event_time"), F.max("event_time"))).scalar()
    trip_pings = enclosing_interval_join(
        distances.filter(is_finite("km")).withColumn(
            "is_off", col("km") > THRESHOLD_KM
        ),
        trips.filter(
            (col("arrival_datetime") >= time_range[0])
            & (col("departure_datetime") <= time_range[1])
        ),
        _JOURNEY_KEYS,
        at="event_time",
        row_id="event_id",
        start="departure_datetime",
        end="arrival_datetime",
        interval_id="trip_id",
    )
    trip_pings = materialize(
        trip_pings.select("trip_id", *EVENT_ORDER, "current_location", "is_off"),
        "trip-pings",
    )
    previous_ping = forward_fill(
        struct("event_time", "current_location", "is_off"), inclusive=False
    )

    def sum_over_detours(value: Column) -> Column:
        return F.sum(when(col("is_off") & col("before.is_off"), value).otherwise(0))

    leg_km = planar_km("before.current_location", "current_location")
    totals = (
        scan(trip_pings, ["trip_id"], EVENT_ORDER, before=previous_ping)
        .groupBy("trip_id")
        .agg(
            count("*").alias("pings"),
            count_if("is_off").alias("deviated_pings"),
            F.sum(zeroifnull(leg_km)).alias("tracked_km"),
            sum_over_detours(leg_km).alias("detour_km"),
            sum_over_detours(minutes_between("before.event_time", "event_time")).alias(
                "detour_minutes"
            ),
        )
    )
    estimated_minutes = col("estimated_duration_hours") * 60
    overrun = when(
        estimated_minutes > 0, col("delivery_time_minutes") - estimated_minutes
    ).cast("decimal(14,2)")
    return (
        totals.join(add_trip_context(trips), "trip_id")
        .join(routes, "route_id", "left")
        .select(
            "trip_id",
            "driver_id",
            *totals.columns[1:],
            ratio(col("trip_fuel_liters") * col("detour_km"), "tracked_km").alias(
                "detour_liters"
            ),
            overrun.alias("overrun_minutes"),
        )
    )
