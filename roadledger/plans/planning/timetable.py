"""Trip and stop scheduling, load allocation, and delivery punctuality metrics."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, expr, when

from roadledger.functions.temporal import (
    add_seconds,
    interval,
    month_start,
    seconds_between,
    timestamp_literal,
)
from roadledger.operators.allocation import allocate
from roadledger.operators.ordered import group_size, position, scan

# Planning assumptions: time per stop when the arrival time is unknown, packaged fraction of a load,
# minimum package weight, and the delay ranges in minutes for on-time and late deliveries.
OPEN_TRIP_SLOT_SECONDS = 1800
PACKAGED_SHARE = Decimal("0.95")
MIN_PACKAGE_KG = Decimal("0.5")
ON_TIME_MINUTES = (-30, 30)
LATE_MINUTES = (60, 180)


def build_level_schedule(
    trips: DataFrame, routes: DataFrame, as_of: datetime, days: int = 730
) -> DataFrame:
    """Distribute departures evenly over the ``days`` before ``as_of``, preserving their order.

    A trip's planned status is 'completed' if its estimated arrival, based on the route duration, is before ``as_of``.
    """
    departed = trips.filter(col("departure_datetime").isNotNull()).select(
        "trip_id", "route_id", "departure_datetime"
    )
    numbered = scan(departed, [], ["departure_datetime", "trip_id"], number=position())
    offset = expr(
        f"CAST(slot AS decimal(20,0)) * {days * 86_400} div {max(departed.count(), 1)}"
    )
    hours = col("estimated_duration_hours")
    arrival = add_seconds("planned_departure", (hours * 3600).cast("bigint"))
    return (
        numbered.join(routes, "route_id", "left")
        .withColumn("slot", col("number") - 1)
        .withColumn(
            "planned_departure",
            add_seconds(timestamp_literal(as_of - timedelta(days=days)), offset),
        )
        .withColumn(
            "planned_arrival",
            when((hours > 0) & (arrival < timestamp_literal(as_of)), arrival),
        )
        .withColumn(
            "planned_status",
            when(col("planned_arrival").isNull(), "in_progress").otherwise("completed"),
        )
        .select(
            "trip_id", "slot", "planned_departure", "planned_arrival", "planned_status"
        )
    )


def due_time() -> Column:
    """Return the midpoint of slot ``stop_index`` in a trip split into ``stops`` equal slots, in whole seconds."""
    duration = seconds_between("departure_datetime", "arrival_datetime")
    half_slots = col("stop_index").cast("bigint") * 2 + 1
    slot_offset = call_function(
        "div",
        duration * half_slots.cast("decimal(18,0)"),
        col("stops").cast("bigint") * 2,
    )
    seconds = when(duration >= 0, slot_offset).otherwise(
        half_slots * (OPEN_TRIP_SLOT_SECONDS // 2)
    )
    return add_seconds("departure_datetime", seconds)


def build_stop_schedule(
    trips: DataFrame, deliveries: DataFrame, routes: DataFrame
) -> DataFrame:
    """Assign each delivery a due time, spacing a trip's stops evenly in ``delivery_id`` order."""
    stops = deliveries.select("delivery_id", "trip_id").filter(
        col("trip_id").isNotNull()
    )
    numbered = scan(
        stops, ["trip_id"], ["delivery_id"], number=position(), size=group_size()
    )
    return (
        numbered.withColumns(
            {
                "stop_index": (col("number") - 1).cast("int"),
                "stops": col("size").cast("int"),
            }
        )
        .join(
            trips.filter(col("departure_datetime").isNotNull()).join(
                routes, "route_id"
            ),
            "trip_id",
        )
        .select(
            "delivery_id",
            "trip_id",
            "stop_index",
            "stops",
            due_time().alias("due_datetime"),
            "destination_city",
        )
    )


def allocate_load(
    packages: DataFrame, trips: DataFrame, allocation_weight: Column
) -> DataFrame:
    """Allocate each trip's load to its packages by ``allocation_weight``, adding ``share`` and ``allocated_kg``."""
    loads = trips.filter(col("total_weight_kg") > 0).withColumn(
        "total", col("total_weight_kg") * PACKAGED_SHARE
    )
    allocated = allocate(
        packages, loads, ["trip_id"], allocation_weight, MIN_PACKAGE_KG
    )
    return allocated.withColumn(
        "allocated_kg", col("allocated").cast("decimal(10,2)")
    ).drop("allocated")


def allocate_by_declared_weight(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Allocate each trip's measured load to its packages in proportion to their declared weights."""
    allocated = allocate_load(deliveries, trips, col("package_weight_kg"))
    return allocated.select("delivery_id", "trip_id", "share", "allocated_kg")


def summarize_outcome_bands(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and signatures by scheduled month and punctuality band, with each band's monthly share."""
    delay = col("delivered_datetime") - col("scheduled_datetime")
    on_time_min, on_time_max, late_min, late_max = (
        interval(timedelta(minutes=minutes))
        for minutes in (*ON_TIME_MINUTES, *LATE_MINUTES)
    )
    band = (
        when(~col("delivery_status").eqNullSafe("delivered"), "undelivered")
        .when(delay.isNull(), "untimed")
        .when(delay < on_time_min, "early")
        .when(delay <= on_time_max, "on_time")
        .when(delay < late_min, "slightly_late")
        .when(delay <= late_max, "late")
        .otherwise("very_late")
    )
    return (
        deliveries.groupBy(
            month_start("scheduled_datetime").alias("month"), band.alias("band")
        )
        .agg(
            count("*").alias("deliveries"),
            count_if("recipient_signature").alias("signed"),
        )
        .withColumn(
            "share",
            col("deliveries") / F.sum("deliveries").over(Window.partitionBy("month")),
        )
    )
