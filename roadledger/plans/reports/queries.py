"""Query entry points for the operational reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import TODAY
from roadledger.plans.reports import crew, demand, fleet
from roadledger.plans.reports.publish import publish_reports
from roadledger.sources.scratch import new_scratch_path
from roadledger.sources.tables import (
    Source,
    read_table,
    read_tables,
    create_small_dataframe,
)


def fleet_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Count vehicles by type."""
    return fleet.fleet_composition(read_table(spark, source, "vehicles"))


def expiring_licenses(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Return drivers whose licence has expired or expires within 60 days."""
    return crew.expiring_licenses(read_table(spark, source, "drivers"), as_of)


def trips_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips by status."""
    return demand.trips_by_status(read_table(spark, source, "trips"))


def deliveries_by_destination(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Count deliveries by destination city over the last two months."""
    return demand.deliveries_by_destination(
        *read_tables(spark, source, "deliveries", "trips", "routes"), as_of
    )


def driver_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed trips per active driver."""
    return crew.driver_workload(*read_tables(spark, source, "drivers", "trips"))


def deliveries_per_trip_by_driver(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Compute each driver's average deliveries per trip over the last six months."""
    return crew.deliveries_per_trip_by_driver(
        *read_tables(spark, source, "drivers", "trips", "deliveries"), as_of
    )


def route_fuel_per_km(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each route's fuel consumption in litres per kilometre."""
    return fleet.route_fuel_per_km(*read_tables(spark, source, "routes", "trips"))


def undelivered_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count deliveries with a status other than 'delivered' by trip departure weekday."""
    return demand.undelivered_by_weekday(
        *read_tables(spark, source, "deliveries", "trips")
    )


def late_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count deliveries more than 30 minutes late by trip departure weekday."""
    return demand.count_late_by_weekday(
        *read_tables(spark, source, "deliveries", "trips")
    )


def maintenance_cost_per_km(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each vehicle's maintenance cost, load and cost per kilometre using the legacy calculation."""
    return fleet.maintenance_cost_per_km(
        *read_tables(spark, source, "vehicles", "maintenance", "trips", "routes")
    )


def maintenance_cost_per_km_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each vehicle's maintenance cost per kilometre, counting each maintenance record and trip once."""
    tables = read_tables(spark, source, "vehicles", "maintenance", "trips", "routes")
    return fleet.compute_corrected_maintenance_cost_per_km(*tables)


def driver_efficiency_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed trip counts and fuel consumption per driver, with the legacy two-level rank."""
    return crew.driver_efficiency_rank(*read_tables(spark, source, "drivers", "trips"))


def driver_efficiency_rank_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Rank drivers by litres per kilometre."""
    return crew.rank_drivers_by_fuel_efficiency(
        *read_tables(spark, source, "drivers", "trips", "routes")
    )


def weekly_trip_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips by calendar year and week number, with the week-over-week change."""
    return demand.weekly_trip_trend(read_table(spark, source, "trips"))


def weekly_trip_trend_iso(spark: SparkSession, source: Source) -> DataFrame:
    """Count trips by ISO week, with the counts of the previous and next weeks."""
    return demand.compute_iso_weekly_trip_trend(read_table(spark, source, "trips"))


def delivery_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed deliveries by hour and weekday."""
    return demand.delivery_heatmap(read_table(spark, source, "deliveries"))


def operational_reports_run(
    spark: SparkSession, source: Source, *, as_of: date = TODAY
) -> DataFrame:
    """Publish the twelve daily reports and return the row count of each."""
    snapshot = publish_reports(spark, source, new_scratch_path(spark, "reports"), as_of)
    row_counts = [
        (report, snapshot.count(report)) for report in sorted(snapshot.tables)
    ]
    return create_small_dataframe(spark, row_counts, "report string, row_count bigint")
