"""Slowly changing dimensions: keep the latest record per key (SCD Type 1) or its full history (SCD Type 2)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

# Each key's first version is backdated to this date so that facts of any age match a version.
MIN_VALID_FROM = date(1900, 1, 1)


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle and the same
    code works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(struct(*order_by, *value_cols)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(*df.columns)


def upsert_latest(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Overwrite rows with newer updates, including null values, and insert new keys.

    The ``order_by`` columns stay in the table, so stale, duplicate and out-of-order updates do not affect the result.
    """
    return newest(current.unionByName(updates), keys, order_by)


def build_scd2_history(
    records: DataFrame, key: str, effective_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions with ``valid_from``, an exclusive ``valid_to`` and ``is_current``.

    A record starts a new version only if any of ``tracked_cols`` differs from the previous record. ``records`` has
    one row per key and effective date, so each window partition is bounded by the number of calendar days.
    """
    window = Window.partitionBy(key).orderBy(effective_col)
    record = struct(*tracked_cols)
    return (
        records.withColumn("_before", lag(record).over(window))
        .filter(~record.eqNullSafe(col("_before")))
        .select(
            key,
            when(col("_before").isNull(), MIN_VALID_FROM)
            .otherwise(col(effective_col))
            .alias("valid_from"),
            *tracked_cols,
            lead(effective_col).over(window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def detect_changes(
    before: DataFrame, after: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``after`` with their previous values in a ``before`` struct and an ``action`` column.

    The action is 'inserted', 'updated' or 'unchanged', based on a null-safe comparison.
    """
    previous = before.select(key, struct(*tracked_cols).alias("before"))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before").eqNullSafe(struct(*tracked_cols)), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, key, "left").withColumn("action", action)
