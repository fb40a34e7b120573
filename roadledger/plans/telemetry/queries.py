"""Batch telemetry queries over a source's stored events. Duplicate events are counted once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import TODAY
from roadledger.plans.telemetry import calls, deviation, eta, feeds, journeys
from roadledger.session import apply_payload_settings
from roadledger.sources.tables import Source, read_table, read_tables


def _read_app_events(spark: SparkSession, source: Source) -> DataFrame:
    apply_payload_settings(spark)
    return read_table(spark, source, "app_events")


def event_payload_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Report the required fields missing from each app request."""
    return calls.validate_calls(_read_app_events(spark, source)).distinct()


def app_eta_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the response to each ETA request from the app."""
    return calls.build_eta_responses(_read_app_events(spark, source)).distinct()


def app_deviation_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the response to each route deviation request from the app."""
    return calls.build_deviation_responses(
        _read_app_events(spark, source), read_table(spark, source, "routes_waypoints")
    )


def ping_eta_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ping's validation outcome and, where available, its arrival estimate."""
    estimates = eta.estimate_arrivals(read_table(spark, source, "gps_pings"))
    return estimates.select(
        "event_id",
        "vehicle_id",
        "outcome",
        "distance_remaining_km",
        "eta",
        "estimated_minutes",
    ).distinct()


def route_deviation_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ping's distance from its route, or the reason it could not be computed."""
    pings, routes_waypoints = read_tables(
        spark, source, "gps_pings", "routes_waypoints"
    )
    return deviation.check_deviation(pings, routes_waypoints, "vehicle_id", "route_id")


def eta_accuracy_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ETA error metrics per route against actual arrival times."""
    return eta.evaluate_eta_accuracy(*read_tables(spark, source, "gps_pings", "trips"))


def status_store_reconciliation(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Find deliveries that differ between the app's status store and the operational table."""
    return calls.find_status_mismatches(
        *read_tables(spark, source, "deliveries", "deliveries_status"), as_of
    )


def event_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of events, duplicates and late events for both feeds."""
    return feeds.compute_feed_health(
        {name: read_table(spark, source, name) for name in ("gps_pings", "app_events")}
    )


def unclosed_trip_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Find open trips whose pings show that they reached their destination."""
    return journeys.find_unrecorded_arrivals(
        *read_tables(spark, source, "gps_pings", "trips", "routes")
    )


def trip_detour_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance, time and fuel spent on detours for each tracked trip."""
    return journeys.compute_detour_costs(
        *read_tables(spark, source, "gps_pings", "routes_waypoints", "trips", "routes")
    )
