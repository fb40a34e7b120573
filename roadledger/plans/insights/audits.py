"""Trip audits for fuel outliers, overdue maintenance and double bookings."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, max_by

from roadledger.operators.intervals import overlaps
from roadledger.operators.joins import as_of_join, skew_join
from roadledger.operators.percentiles import exact_percentiles
from roadledger.sources.scratch import materialize


def find_fuel_outliers(
    trips: DataFrame,
    vehicles: DataFrame,
    factor: Decimal = Decimal("1.5"),
    min_group_size: int = 5,
) -> DataFrame:
    """Find trips whose fuel consumption exceeds ``factor`` times the median for their route and vehicle type."""
    group_keys = ["route_id", "vehicle_type"]
    fuel = col("fuel_consumed_liters")
    vehicle_types = vehicles.select("vehicle_id", "vehicle_type").filter(
        col("vehicle_type").isNotNull()
    )
    eligible_trips = trips.filter((fuel > 0) & col("route_id").isNotNull()).join(
        vehicle_types, "vehicle_id"
    )
    group_medians = exact_percentiles(
        eligible_trips, group_keys, "fuel_consumed_liters", {"median_liters": 0.5}
    )
    # The mean of two readings has three decimal places, so this cast makes the comparison exact.
    median = col("median_liters").cast("decimal(12,3)")
    return (
        skew_join(
            eligible_trips,
            group_medians.filter(col("count") >= min_group_size),
            group_keys,
        )
        .filter(fuel > median * factor)
        .select(
            "trip_id",
            "vehicle_id",
            "driver_id",
            "route_id",
            fuel,
            col("count").alias("peer_trips"),
            median.cast("double").alias("median_liters"),
            (fuel - median).cast("double").alias("excess_liters"),
        )
    )


def find_trips_past_service_due(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Find trips that departed after the due date set by the vehicle's most recent prior service."""
    services = maintenance.groupBy("vehicle_id", "maintenance_date").agg(
        F.max("maintenance_id").alias("maintenance_id"),
        max_by("next_maintenance_date", "maintenance_id").alias(
            "next_maintenance_date"
        ),
    )
    departures = trips.filter(
        "vehicle_id IS NOT NULL AND departure_datetime IS NOT NULL"
    ).select(
        "trip_id",
        "vehicle_id",
        col("departure_datetime").cast("date").alias("departure_date"),
    )
    services = materialize(services, "services")
    return (
        as_of_join(
            departures,
            services,
            ["vehicle_id"],
            "departure_date",
            "maintenance_date",
            "trip_id",
        )
        .withColumn("days_overdue", datediff("departure_date", "next_maintenance_date"))
        .filter(col("days_overdue") > 0)
    )


def find_double_bookings(trips: DataFrame) -> DataFrame:
    """Find trips that overlap another trip with the same vehicle or driver."""
    interval_cols = ("departure_datetime", "arrival_datetime")
    unpivot_expr = "stack(2, 'vehicle', vehicle_id, 'driver', driver_id) AS (resource, resource_id)"
    bookings = (
        trips.filter("arrival_datetime > departure_datetime")
        .selectExpr("trip_id", *interval_cols, unpivot_expr)
        .filter(col("resource_id").isNotNull())
    )
    return overlaps(
        bookings, ["resource", "resource_id"], "trip_id", *interval_cols
    ).select(
        "resource",
        "trip_id",
        "resource_id",
        col("overlaps").alias("overlapping_trips"),
        col("lowest_other").alias("first_other_trip_id"),
    )
