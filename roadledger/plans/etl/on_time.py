"""On-time policies that compare trip duration with the median delivery time or a fixed threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from roadledger.operators.percentiles import exact_median
from roadledger.plans.etl.transform import get_valid_trips
from roadledger.sources.scratch import materialize

FIXED_LIMIT_MINUTES = {"six_hours": 360.0, "thirty_minutes": 30.0}
POLICIES = (*FIXED_LIMIT_MINUTES, "median")


def on_time_limit(
    durations: DataFrame, policy: str = "median", weight: str | None = None
) -> float | None:
    """Return the policy's threshold in minutes. ``weight`` names an optional column of valid delivery counts."""
    if policy not in POLICIES:
        raise ValueError(
            f"unknown on-time policy {policy!r}; choose from {', '.join(POLICIES)}"
        )
    return FIXED_LIMIT_MINUTES.get(policy) or exact_median(
        durations, "delivery_time_minutes", weight
    )


def is_on_time(limit: float | None) -> Column:
    """Check whether the delivery's trip took at most ``limit`` minutes."""
    return col("delivery_time_minutes").cast("double") <= lit(limit)


def flag_on_time(facts: DataFrame, limit: float | None) -> DataFrame:
    """Add the ``is_on_time`` flag and the threshold used to compute it."""
    return facts.withColumns(
        {
            "is_on_time": is_on_time(limit),
            "on_time_limit_minutes": lit(limit).cast("double"),
        }
    )


def count_on_time_by_policy(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the valid deliveries that are on time and delayed under each policy."""
    by_duration = get_valid_trips(deliveries, trips).groupBy("delivery_time_minutes")
    durations = materialize(
        by_duration.agg(F.sum("deliveries").alias("deliveries")), "durations"
    )

    def sum_deliveries_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("deliveries"))), lit(0))

    def summarize_policy(policy: str) -> Column:
        limit = on_time_limit(durations, policy, "deliveries")
        return struct(
            lit(policy).alias("policy"),
            lit(limit).cast("double").alias("threshold_minutes"),
            sum_deliveries_where(is_on_time(limit)).alias("on_time"),
            sum_deliveries_where(~is_on_time(limit)).alias("delayed"),
        )

    return durations.agg(
        array(*map(summarize_policy, POLICIES)).alias("splits")
    ).select(inline("splits"))
