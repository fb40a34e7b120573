"""Entry points that run each streaming job over all available events in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.scratch import new_scratch_path
from roadledger.streaming import deliveries, dispatch, vehicles


def stream_verify_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return the response to each request to verify that a delivery is completed."""
    return deliveries.VerifyDeliveries(
        spark, source, new_scratch_path(spark, "responses")
    ).catch_up()


def stream_status_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Return the delivery status table after upserting the couriers' mark events."""
    return deliveries.StatusUpsert(
        spark, source, new_scratch_path(spark, "statuses")
    ).catch_up()


def stream_mark_verification(spark: SparkSession, source: str) -> DataFrame:
    """Match each 'delivered' mark event to the verify requests in the following ten minutes."""
    return deliveries.MarkVerification(
        spark, source, new_scratch_path(spark, "marks")
    ).catch_up()


def stream_vehicle_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Return each vehicle's latest position, remaining distance and ETA."""
    return vehicles.VehicleTracking(
        spark, source, new_scratch_path(spark, "tracking")
    ).catch_up()


def stream_eta_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return one ETA per vehicle and five-minute window."""
    return vehicles.EtaRefresh(
        spark, source, new_scratch_path(spark, "estimates")
    ).catch_up()


def stream_deviation_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return an alert for every ping more than 5 km from its route."""
    return vehicles.DeviationAlerts(
        spark, source, new_scratch_path(spark, "alerts")
    ).catch_up()


def stream_deviation_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per route deviation episode."""
    return vehicles.DeviationEpisodes(
        spark, source, new_scratch_path(spark, "episodes")
    ).catch_up()


def stream_vehicle_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return each vehicle's driving sessions and the distance covered."""
    return vehicles.VehicleSessions(
        spark, source, new_scratch_path(spark, "sessions")
    ).catch_up()


def stream_dispatch_state(spark: SparkSession, source: str) -> DataFrame:
    """Combine GPS pings and app events into each vehicle's position, alerts and unsent messages."""
    return dispatch.DispatchState(
        spark, source, new_scratch_path(spark, "dispatch")
    ).catch_up()
