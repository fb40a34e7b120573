"""Transform deliveries and trips into delivery facts. Amounts are exact decimals, rounded half-even."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from roadledger.functions.temporal import (
    date_key,
    epoch_seconds,
    seconds_between,
    time_key,
    timestamp_literal,
)
from roadledger.operators.joins import skew_join

# Pricing model. Fuel per package is estimated from its weight; prices are in the local currency.
BASE_LITERS = 10
LITERS_PER_KG = Decimal("0.05")
PRICE_PER_LITER = 5000
HANDLING_COST = 1500
BASE_FARE = 20_000
FARE_PER_KG = 500

# Weights at or above this limit are treated as data entry errors.
WEIGHT_LIMIT_KG = 10_000

TRACKING_PREFIX = "TRK-"


def has_valid_times() -> Column:
    """Check that arrival is not before departure. Null times fail, deferring unfinished trips to a later load."""
    return col("arrival_datetime") >= col("departure_datetime")


def has_valid_weight() -> Column:
    """Check that the package weight is in range. A valid delivery also needs a trip with valid times."""
    return (col("package_weight_kg") > 0) & (col("package_weight_kg") < WEIGHT_LIMIT_KG)


def add_trip_context(trips: DataFrame) -> DataFrame:
    """Add trip-level delivery attributes and rename trip columns to avoid collisions with delivery columns.

    Delivery time is the full trip duration. The date key comes from the arrival and the time key from the departure.
    """
    minutes = bround(seconds_between("departure_datetime", "arrival_datetime") / 60, 2)
    return trips.withColumnsRenamed(
        {"status": "trip_status", "fuel_consumed_liters": "trip_fuel_liters"}
    ).withColumns(
        {
            "delivery_time_minutes": minutes.cast("decimal(12,2)"),
            "date_key": date_key("arrival_datetime"),
            "scheduled_time_key": time_key("departure_datetime"),
        }
    )


def extract_deliveries(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Join deliveries to their trips, dropping those with no matching trip."""
    return deliveries.join(add_trip_context(trips), "trip_id")


def with_measures(deliveries: DataFrame) -> DataFrame:
    """Filter to valid weights and add delay, fuel and revenue. The full delivery time counts as delay."""
    weight = col("package_weight_kg")
    return deliveries.filter(has_valid_weight()).withColumns(
        {
            "delay_minutes": col("delivery_time_minutes"),
            "fuel_consumed_liters": bround(
                weight * LITERS_PER_KG + BASE_LITERS, 2
            ).cast("decimal(10,2)"),
            "revenue_per_delivery": (weight * FARE_PER_KG + BASE_FARE).cast(
                "decimal(10,2)"
            ),
        }
    )


def valid_deliveries(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the deliveries that pass the quality checks, with their trip columns and measures."""
    return with_measures(
        extract_deliveries(deliveries, trips.filter(has_valid_times()))
    )


def count_deliveries_per_trip(
    deliveries: DataFrame, trips: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return trips that have deliveries, with total (``deliveries_in_trip``) and valid (``deliveries``) counts.

    Trip-level metrics can be computed on this result, which has fewer rows and no skew on ``trip_id``.
    ``extra_aggs`` are additional aggregations over each trip's deliveries.
    """
    counts = deliveries.groupBy("trip_id").agg(
        count("*").alias("deliveries_in_trip"),
        count_if(has_valid_weight()).alias("deliveries"),
        *extra_aggs,
    )
    valid_count = when(col("_in_order"), col("deliveries")).otherwise(0)
    flagged_trips = add_trip_context(trips).withColumn("_in_order", has_valid_times())
    # Use a sort-merge join: both sides have one row per trip, so neither is worth broadcasting.
    return (
        flagged_trips.join(counts.hint("merge"), "trip_id")
        .withColumn("deliveries", valid_count)
        .drop("_in_order")
    )


def get_valid_trips(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Filter ``count_deliveries_per_trip`` to trips with at least one valid delivery."""
    return count_deliveries_per_trip(deliveries, trips).filter(col("deliveries") > 0)


def with_throughput(trips: DataFrame) -> DataFrame:
    """Add duration and deliveries per hour to ``count_deliveries_per_trip`` rows; the rate is null for zero hours."""
    hours = bround(col("delivery_time_minutes") / 60, 2).cast("decimal(12,2)")
    hourly_rate = bround(
        try_divide("deliveries_in_trip", "trip_duration_hours"), 2
    ).cast("decimal(14,2)")
    return trips.withColumn("trip_duration_hours", hours).withColumn(
        "deliveries_per_hour", hourly_rate
    )


def with_costs(deliveries: DataFrame) -> DataFrame:
    """Add cost and margin. Cost is prorated over all of a trip's deliveries, including invalid ones."""
    total_cost = (col("fuel_consumed_liters") * PRICE_PER_LITER + HANDLING_COST).cast(
        "decimal(12,2)"
    )
    prorated_cost = bround(total_cost / col("deliveries_in_trip"), 2).cast(
        "decimal(10,2)"
    )
    margin = (col("revenue_per_delivery") - col("cost_per_delivery")).cast(
        "decimal(12,2)"
    )
    return deliveries.withColumn("cost_per_delivery", prorated_cost).withColumn(
        "margin", margin
    )


def compute_delivery_costs(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Return valid deliveries with throughput, prorated cost and margin."""
    trip_metrics = with_throughput(get_valid_trips(deliveries, trips))
    return with_costs(with_measures(skew_join(deliveries, trip_metrics, "trip_id")))


def with_fact_identifiers(facts: DataFrame, run_time: datetime) -> DataFrame:
    """Add the fact key, warehouse tracking number and ETL batch metadata."""
    return facts.withColumns(
        {
            "delivery_key": col("delivery_id"),
            "tracking_number": concat(
                lit(TRACKING_PREFIX), col("delivery_id").cast("string")
            ),
            "etl_batch_id": lit(epoch_seconds(run_time)).cast("bigint"),
            "etl_timestamp": timestamp_literal(run_time),
        }
    )


def rejected_deliveries(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Return deliveries that have no matching trip or fail a quality check, with the first applicable reason."""
    trip_flags = trips.select(
        "trip_id", lit(True).alias("known"), has_valid_times().alias("in_order")
    )
    reason = (
        when(col("known").isNull(), "unknown_trip")
        .when(col("in_order").isNull(), "missing_time")
        .when(~col("in_order"), "negative_duration")
        .when(col("package_weight_kg").isNull(), "missing_weight")
        .when(~has_valid_weight(), "weight_out_of_range")
    )
    return (
        deliveries.join(trip_flags, "trip_id", "left")
        .select("delivery_id", "trip_id", "package_weight_kg", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
