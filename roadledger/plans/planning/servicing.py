"""Vehicle usage metrics and usage-based maintenance scheduling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, datediff, expr, floor

from roadledger.functions.draws import KeyedRandom
from roadledger.functions.numeric import ratio
from roadledger.functions.temporal import whole_seconds_between
from roadledger.operators.allocation import assign_parent, repeat_rows
from roadledger.sources.scratch import materialize

TRIPS_PER_SERVICE = 20


def vehicle_activity(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trip count and the first and last departure for each vehicle, including vehicles with no trips."""
    usage = trips.groupBy("vehicle_id").agg(
        count("*").alias("trip_count"),
        F.min("departure_datetime").alias("first_trip"),
        F.max("departure_datetime").alias("last_trip"),
    )
    return (
        vehicles.select("vehicle_id", "vehicle_type")
        .join(usage, "vehicle_id", "left")
        .fillna({"trip_count": 0})
    )


def service_catalog(maintenance: DataFrame) -> DataFrame:
    """Compute the mean cost and the mean service interval in whole days for each maintenance type."""
    return (
        maintenance.filter(col("maintenance_type").isNotNull())
        .groupBy("maintenance_type")
        .agg(
            ratio(F.sum("cost"), count("cost")).alias("expected_cost"),
            floor(avg(datediff("next_maintenance_date", "maintenance_date")))
            .cast("int")
            .alias("days_to_next"),
        )
    )


def plan_maintenance(
    activity: DataFrame,
    catalog: DataFrame,
    seed: int,
    trips_per_service: int = TRIPS_PER_SERVICE,
) -> DataFrame:
    """Schedule one service per ``trips_per_service`` trips, evenly spaced between each vehicle's first and last trip.

    Every vehicle with a departure gets at least one service. Maintenance types are sampled from ``catalog``.
    """
    vehicles_with_trips = activity.filter(col("first_trip").isNotNull()).select(
        "vehicle_id",
        col("first_trip").cast("date").alias("first_day"),
        floor(whole_seconds_between("first_trip", "last_trip") / 86_400).alias("days"),
        expr(f"greatest(1, trip_count div {trips_per_service})").alias("services"),
    )
    services = repeat_rows(
        vehicles_with_trips, "vehicle_id", "services", "service_number"
    )
    rng = KeyedRandom(seed, "vehicle_id", "service_number")
    return (
        assign_parent(
            services, materialize(catalog, "service-catalog"), "maintenance_type", rng
        )
        .withColumn(
            "planned_date",
            expr("date_add(first_day, int(days * service_number div (services + 1)))"),
        )
        .select(
            "vehicle_id",
            col("service_number").cast("int"),
            col("services").cast("int"),
            "planned_date",
            "maintenance_type",
            "expected_cost",
            date_add("planned_date", "days_to_next").alias("next_date"),
        )
    )
