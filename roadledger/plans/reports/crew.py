"""Reports on driver licences, workload and fuel efficiency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from roadledger.functions.numeric import rounded_ratio
from roadledger.operators.ordered import with_rank
from roadledger.plans.reports.demand import recent_trips, with_delivery_counts
from roadledger.sources.scratch import materialize, materialize_with_totals

_DRIVER_IDENTITY_COLUMNS = ("driver_id", "employee_code", "first_name", "last_name")
_DRIVER_NAME_COLUMNS = ("driver_id", "first_name", "last_name")


def expiring_licenses(drivers: DataFrame, as_of: date, days: int = 60) -> DataFrame:
    """Return drivers of any status whose licence has expired or expires within ``days``, earliest expiry first."""
    return (
        drivers.filter(col("license_expiry") <= as_of + timedelta(days=days))
        .select(*_DRIVER_IDENTITY_COLUMNS, "license_number", "license_expiry")
        .orderBy("license_expiry", "driver_id")
    )


def driver_workload(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Count completed trips per active driver, including drivers with none."""
    trip_counts = _filter_completed(trips).groupBy("driver_id").count()
    return (
        drivers.filter(col("status") == "active")
        .join(trip_counts, "driver_id", "left")
        .select(
            *_DRIVER_IDENTITY_COLUMNS,
            coalesce("count", lit(0)).alias("completed_trips")
        )
        .orderBy(desc("completed_trips"), "driver_id")
    )


def deliveries_per_trip_by_driver(
    drivers: DataFrame,
    trips: DataFrame,
    deliveries: DataFrame,
    as_of: date,
    months: int = 6,
) -> DataFrame:
    """Compute each driver's average deliveries per recent trip, excluding trips with no deliveries."""
    totals = (
        with_delivery_counts(recent_trips(trips, as_of, months), deliveries)
        .groupBy("driver_id")
        .agg(
            F.sum("deliveries").cast("decimal(20,0)").alias("deliveries"),
            count("*").cast("decimal(20,0)").alias("trips"),
        )
    )
    return (
        drivers.join(totals, "driver_id")
        .select(
            *_DRIVER_IDENTITY_COLUMNS,
            rounded_ratio("deliveries", "trips", 2)
            .cast("decimal(12,2)")
            .alias("avg_deliveries")
        )
        .orderBy(desc("avg_deliveries"), "driver_id")
    )


def driver_efficiency_rank(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Build the legacy report of completed trips and fuel consumption per driver.

    The rank has only two levels: drivers with a non-zero fuel total tie for first, and all others tie after them.
    It can therefore be computed from a count, without a sort.
    """
    usage = (
        _filter_completed(trips)
        .groupBy("driver_id")
        .agg(
            count("*").alias("trips"),
            F.sum("fuel_consumed_liters").alias("fuel_liters"),
        )
    )
    has_fuel = col("fuel_liters") != 0
    driver_usage = drivers.select(*_DRIVER_NAME_COLUMNS).join(usage, "driver_id")
    driver_usage, totals = materialize_with_totals(
        driver_usage, "fuel-use", ranked_first=count_if(has_fuel)
    )
    rank = when(has_fuel, 1).otherwise(totals["ranked_first"] + 1)
    return driver_usage.withColumn("efficiency_rank", rank.cast("bigint"))


def rank_drivers_by_fuel_efficiency(
    drivers: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Rank drivers by litres per kilometre, lowest first, over completed trips with positive fuel and distance."""
    totals = (
        _filter_completed(trips)
        .filter(col("fuel_consumed_liters") > 0)
        .join(routes.filter(col("distance_km") > 0), "route_id")
        .groupBy("driver_id")
        .agg(
            count("*").alias("trips"),
            F.sum("fuel_consumed_liters").alias("fuel_liters"),
            F.sum("distance_km").alias("distance_km"),
        )
        .withColumn(
            "liters_per_km",
            rounded_ratio("fuel_liters", "distance_km", 4).cast("decimal(18,4)"),
        )
    )
    driver_usage = materialize(
        drivers.select(*_DRIVER_NAME_COLUMNS).join(totals, "driver_id"), "fuel-use"
    )
    return with_rank(driver_usage, col("liters_per_km"), "efficiency_rank")


def _filter_completed(trips: DataFrame) -> DataFrame:
    return trips.filter(col("status") == "completed")
