"""Infer the corridor actually driven on each route from GPS pings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    get,
    lag,
    lead,
    least,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    transform,
    when,
)

from roadledger.functions.geo import has_gps_fix, is_finite_point, planar_km
from roadledger.plans.telemetry.deviation import THRESHOLD_KM, build_waypoint_index
from roadledger.plans.telemetry.eta import is_id_present

SPACING_KM = 4.0

# Stored waypoints are flagged when more than this share of the learned corridor is off the stored route.
MAX_OFF_ROUTE_SHARE = 0.1

# Journeys (vehicle-days) needed to confirm a waypoint, since a single journey may be a detour.
MIN_JOURNEYS = 3

# GPS noise accumulates on busy routes, so a waypoint also needs this share of the route's maximum journey count.
MIN_SUPPORT = 0.1


def learn_corridors(pings: DataFrame, spacing_km: float = SPACING_KM) -> DataFrame:
    """Infer waypoints about ``spacing_km`` apart for each route, numbered in travel order.

    Pings are binned by distance to the destination, and each bin is reduced to its median position, which is
    robust to occasional detours. Low-support points, and unconfirmed points far from their neighbours, are
    dropped as GPS noise. This assumes the distance to the destination decreases along the route.
    """

    def is_valid_location(point: str) -> Column:
        return (
            has_gps_fix(point)
            & (F.abs(f"{point}.lat") <= 90)
            & (F.abs(f"{point}.lon") <= 180)
        )

    pings_with_ids = pings.filter(
        is_id_present("route_id") & is_id_present("vehicle_id")
    )
    valid_pings = pings_with_ids.filter(
        is_valid_location("current_location") & is_valid_location("destination")
    )
    bin_id = floor(planar_km("current_location", "destination") / spacing_km)
    # Keep one sample per journey and bin, so that repeated pings or a vehicle parked off the road cannot
    # bias the median.
    samples = valid_pings.groupBy(
        "route_id", bin_id.alias("stage"), "vehicle_id", col("event_time").cast("date")
    ).agg(
        *(
            min_by(f"current_location.{axis}", "event_id").alias(axis)
            for axis in ("lat", "lon")
        )
    )
    bin_medians = samples.groupBy("route_id", "stage").agg(
        struct(
            *(percentile_approx(axis, 0.5).alias(axis) for axis in ("lat", "lon"))
        ).alias("point"),
        count("*").alias("journeys"),
    )
    # Window partitions stay small: the number of distance bins per route is bounded by the size of the Earth.
    route_window = Window.partitionBy("route_id")
    ordered_window = route_window.orderBy(desc("stage"))
    neighbour_km = least(
        *(
            planar_km("point", shift("point").over(ordered_window))
            for shift in (lag, lead)
        )
    )
    return (
        bin_medians.withColumn(
            "support", col("journeys") / F.max("journeys").over(route_window)
        )
        .filter(col("support") >= MIN_SUPPORT)
        .withColumn("continues", neighbour_km <= 3 * spacing_km)
        .filter(col("continues") | (col("journeys") >= MIN_JOURNEYS))
        .select(
            "route_id",
            row_number().over(ordered_window).alias("position"),
            "point",
            "journeys",
        )
    )


def propose_waypoints(pings: DataFrame, routes_waypoints: DataFrame) -> DataFrame:
    """Return the learned waypoints with their distance from the stored ones and the status of the stored list.

    ``stored_state`` is 'missing' if there is no usable list. A list that misses too much of the corridor raises
    false alerts; it is 'sparse' if its gaps explain this, 'outdated' if enough journeys confirm the deviation,
    and 'unconfirmed' otherwise. Any other list is 'current'. Missing, sparse and outdated lists are ``proposed``
    for replacement.
    """
    stored = routes_waypoints.filter(
        (array_size("waypoints") > 0) & forall("waypoints", is_finite_point)
    )
    segment_lengths = transform(
        "waypoints", lambda point, index: planar_km(point, get("waypoints", index + 1))
    )
    max_gaps = stored.select(
        "route_id", array_max(segment_lengths).alias("widest_gap_km")
    )
    learned = learn_corridors(pings)
    distances = build_waypoint_index(stored).distances(
        learned, "point", learned.columns, "stored_distance_km"
    )

    def exceeds_off_route_share(condition: Column) -> Column:
        return (
            avg(condition.cast("int")).over(Window.partitionBy("route_id"))
            > MAX_OFF_ROUTE_SHARE
        )

    is_off_route = col("stored_distance_km") > THRESHOLD_KM
    state = (
        when(col("stored_distance_km").isNull(), "missing")
        .when(~exceeds_off_route_share(is_off_route), "current")
        .when(coalesce(col("widest_gap_km") > 2 * THRESHOLD_KM, lit(True)), "sparse")
        .when(
            exceeds_off_route_share(is_off_route & (col("journeys") >= MIN_JOURNEYS)),
            "outdated",
        )
        .otherwise("unconfirmed")
    )
    return (
        distances.join(max_gaps, "route_id", "left")
        .withColumn("stored_state", state)
        .select(
            "route_id",
            "position",
            "point.*",
            "journeys",
            "stored_distance_km",
            "stored_state",
        )
        .withColumn(
            "proposed", col("stored_state").isin("missing", "sparse", "outdated")
        )
    )
