"""Five integrity and consistency checks. Checks on the same table share a single scan.

``orphan_trips``: the vehicle ID is null or has no matching vehicle.
``orphan_deliveries``: the trip ID is null or has no matching trip.
``reversed_trips``: arrival is before departure.
``overloaded_trips``: the load exceeds the vehicle's capacity.
``missing_tracking``: the tracking number is null or empty.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from roadledger.functions.temporal import date_key
from roadledger.operators.keys import find_key_violations
from roadledger.plans.warehouse.calendars import generate_date_range

CHECKS = (
    "orphan_trips",
    "orphan_deliveries",
    "reversed_trips",
    "overloaded_trips",
    "missing_tracking",
)


def is_tracking_missing() -> Column:
    """Return whether the tracking number is null or empty. Whitespace-only values do not count as missing."""
    return col("tracking_number").isNull() | (col("tracking_number") == "")


def flag_trip_violations(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add a boolean column per trip check, true on failure, and ``excess_kg`` for overloaded trips."""
    vehicle_lookup = vehicles.select(
        "vehicle_id", "capacity_kg", lit(True).alias("_known")
    )
    excess = col("total_weight_kg") - col("capacity_kg")
    return trips.join(vehicle_lookup, "vehicle_id", "left").select(
        *trips.columns,
        col("_known").isNull().alias("orphan_trips"),
        (col("arrival_datetime") < col("departure_datetime")).alias("reversed_trips"),
        (excess > 0).alias("overloaded_trips"),
        when(excess > 0, excess).cast("decimal(12,2)").alias("excess_kg"),
    )


def flag_delivery_violations(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Add a boolean column per delivery check, true on failure."""
    return _flag_orphans(
        deliveries.withColumn("missing_tracking", is_tracking_missing()), trips
    )


def _flag_orphans(df: DataFrame, trips: DataFrame) -> DataFrame:
    trip_lookup = trips.select("trip_id", lit(False).alias("orphan_deliveries"))
    return df.join(trip_lookup, "trip_id", "left").fillna({"orphan_deliveries": True})


def find_violations(
    vehicles: DataFrame, trips: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per record and failed check, with the record's ID and its parent ID."""

    def explode_violations(
        flagged: DataFrame, id_column: str, parent_id_column: str, *extra_columns: str
    ) -> DataFrame:
        failed_checks = array(
            *(when(col(check), check) for check in CHECKS if check in flagged.columns)
        )
        return flagged.select(
            explode(failed_checks).alias("check_name"),
            col(id_column).alias("row_id"),
            col(parent_id_column).alias("parent_id"),
            *extra_columns,
        ).filter(col("check_name").isNotNull())

    trip_violations = explode_violations(
        flag_trip_violations(trips, vehicles), "trip_id", "vehicle_id", "excess_kg"
    )
    delivery_violations = explode_violations(
        flag_delivery_violations(deliveries, trips), "delivery_id", "trip_id"
    )
    excess = when(col("check_name") == "overloaded_trips", col("excess_kg"))
    return trip_violations.withColumn("excess_kg", excess).unionByName(
        delivery_violations, allowMissingColumns=True
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def count_violations(
    vehicles: DataFrame, trips: DataFrame, deliveries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row with a violation count per check and an ``all_passed`` flag.

    Any ``extra_aggs`` are computed over the ``deliveries`` counts per trip ID and included in the row.
    """
    flagged = flag_trip_violations(trips, vehicles)
    trip_summary = flagged.agg(
        *(count_if(check).alias(check) for check in CHECKS if check in flagged.columns)
    )
    counts_by_trip = deliveries.groupBy("trip_id").agg(
        count("*").alias("deliveries"),
        count_if(is_tracking_missing()).alias("missing_tracking"),
    )
    delivery_summary = _flag_orphans(counts_by_trip, trips).agg(
        F.sum(when(col("orphan_deliveries"), col("deliveries"))).alias(
            "orphan_deliveries"
        ),
        F.sum("missing_tracking").alias("missing_tracking"),
        *extra_aggs,
    )
    counts = combine_summaries(trip_summary, delivery_summary).fillna(0, list(CHECKS))
    return counts.withColumn("all_passed", greatest(*CHECKS) == 0)


def build_quality_report(
    vehicles: DataFrame, trips: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per check with its violation count, its pass/fail status and the overall status."""
    return (
        count_violations(vehicles, trips, deliveries)
        .unpivot("all_passed", list(CHECKS), "check_name", "violations")
        .select(
            "check_name",
            "violations",
            (col("violations") == 0).alias("passed"),
            "all_passed",
        )
    )


def audit_fact_keys(
    fact: DataFrame,
    vehicles: DataFrame,
    drivers: DataFrame,
    routes: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find duplicate delivery IDs and null or orphaned foreign keys in a fact table keyed by operational IDs."""
    parent_keys = {
        "vehicle_key": vehicles.select("vehicle_id"),
        "driver_key": drivers.select("driver_id"),
        "route_key": routes.select("route_id"),
        "date_key": generate_date_range(fact.sparkSession, start_date, end_date).select(
            date_key("full_date")
        ),
    }
    return find_key_violations(fact, "delivery_id", parent_keys).withColumnRenamed(
        "rows", "fact_rows"
    )
