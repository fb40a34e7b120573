"""Daily job that publishes the twelve operational reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.reports import crew, demand, fleet
from roadledger.sources.schemas import OPERATIONAL_TABLES
from roadledger.sources.store import Snapshot, Store
from roadledger.sources.tables import Source, read_tables


def build_operational_reports(
    spark: SparkSession, source: Source, as_of: date
) -> dict[str, DataFrame]:
    """Build the report DataFrames, keyed by report name."""
    vehicles, drivers, routes, trips, deliveries, maintenance = read_tables(
        spark, source, *OPERATIONAL_TABLES
    )
    return {
        "fleet_composition": fleet.fleet_composition(vehicles),
        "expiring_licenses": crew.expiring_licenses(drivers, as_of),
        "trips_by_status": demand.trips_by_status(trips),
        "deliveries_by_destination": demand.deliveries_by_destination(
            deliveries, trips, routes, as_of
        ),
        "driver_workload": crew.driver_workload(drivers, trips),
        "deliveries_per_trip_by_driver": crew.deliveries_per_trip_by_driver(
            drivers, trips, deliveries, as_of
        ),
        "route_fuel_per_km": fleet.route_fuel_per_km(routes, trips),
        "undelivered_by_weekday": demand.undelivered_by_weekday(deliveries, trips),
        "maintenance_cost_per_km": fleet.maintenance_cost_per_km(
            vehicles, maintenance, trips, routes
        ),
        "driver_efficiency_rank": crew.driver_efficiency_rank(drivers, trips),
        "weekly_trip_trend": demand.weekly_trip_trend(trips),
        "delivery_heatmap": demand.delivery_heatmap(deliveries),
    }


def get_report_store(spark: SparkSession, output: str, report_date: date) -> Store:
    """Return the store that holds the reports for ``report_date``."""
    return Store(spark, f"{output}/{report_date.isoformat()}")


def publish_reports(
    spark: SparkSession, source: Source, output: str, report_date: date
) -> Snapshot:
    """Write each report to a table of the same name. A rerun atomically replaces all twelve for that date only."""
    with get_report_store(spark, output, report_date).begin() as batch:
        batch.replace_all(build_operational_reports(spark, source, report_date))
    return batch
