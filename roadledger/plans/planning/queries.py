"""Planning queries over a source's tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import SEED, TODAY
from roadledger.plans.planning import (
    assignments,
    capacity,
    network,
    servicing,
    timetable,
)
from roadledger.sources.tables import Source, read_table, read_tables


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def dispatch_hour_assignment(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Assign a dispatch hour to each pending delivery."""
    return assignments.assign_dispatch_hours(
        read_table(spark, source, "deliveries"), seed
    )


def inspection_date_assignment(
    spark: SparkSession, source: Source, *, as_of: date = TODAY, seed: int = SEED
) -> DataFrame:
    """Assign each vehicle an inspection date in the 90 days starting at ``as_of``."""
    return assignments.assign_inspection_dates(
        read_table(spark, source, "vehicles"), as_of, seed
    )


def standby_crew_assignment(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Assign a standby vehicle and driver to each trip in progress."""
    return assignments.assign_standby_crews(
        *read_tables(spark, source, "trips", "vehicles", "drivers"), seed
    )


def tracking_number_backfill(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Generate replacements for missing or duplicate delivery tracking numbers."""
    return assignments.backfill_tracking_numbers(
        read_table(spark, source, "deliveries"), as_of.year
    )


def license_plate_reissue(spark: SparkSession, source: Source) -> DataFrame:
    """Assign unused license plates to vehicles with a missing or duplicate plate."""
    return assignments.reissue_plates(read_table(spark, source, "vehicles"))


def route_catalog_expansion(spark: SparkSession, source: Source) -> DataFrame:
    """Generate candidate routes between all served cities."""
    return network.build_route_catalog(read_table(spark, source, "routes"))


def city_shortest_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shortest path distance for each connected city pair."""
    return network.compute_shortest_distances(read_table(spark, source, "routes"))


def trip_schedule_leveling(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Distribute all trips evenly over the last 730 days."""
    return timetable.build_level_schedule(
        *read_tables(spark, source, "trips", "routes"), _midnight(as_of)
    )


def trip_stop_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a scheduled time for each delivery."""
    return timetable.build_stop_schedule(
        *read_tables(spark, source, "trips", "deliveries", "routes")
    )


def trip_weight_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each trip's measured weight across its packages."""
    return timetable.allocate_by_declared_weight(
        *read_tables(spark, source, "trips", "deliveries")
    )


def delivery_outcome_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly shares of early, on-time, late and failed deliveries."""
    return timetable.summarize_outcome_bands(read_table(spark, source, "deliveries"))


def vehicle_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trip count and the first and last departure for each vehicle."""
    return servicing.vehicle_activity(*read_tables(spark, source, "vehicles", "trips"))


def maintenance_plan(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Schedule one service per 20 trips for each vehicle, with costs estimated from maintenance history."""
    catalog = servicing.service_catalog(read_table(spark, source, "maintenance"))
    return servicing.plan_maintenance(vehicle_activity(spark, source), catalog, seed)


def daily_fleet_peaks(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Compute the daily peak number of concurrent trips for fleet and staff capacity planning."""
    return capacity.compute_daily_peak_concurrency(
        read_table(spark, source, "trips"), _midnight(as_of)
    )
