"""Exact, linearly interpolated percentiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    when,
)

from roadledger.operators.ordered import running_sum, scan
from roadledger.sources.scratch import materialize, materialize_with_count

# Spark's built-in percentile holds a group's distinct values in one aggregation buffer; this many take about 50 MB.
MAX_BUFFERED_VALUES = 500_000

# Relative (log-scale) bin width. The full range of doubles spans fewer than 150,000 bins.
BIN_WIDTH = 0.01


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    max_buffered_values: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Return one row per group with the ``count`` of non-null values and a double column for each named quantile.

    ``weight`` is an optional frequency column. ``df`` is read once to build a histogram of its values. If that has
    more than ``max_buffered_values`` entries, fall back to ``binned_percentiles`` instead of buffering them.
    """
    frequency = F.sum(weight) if weight else count("*")
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_count"))
    )
    histogram, distinct_count = materialize_with_count(value_counts, "histogram")
    if distinct_count > max_buffered_values:
        return binned_percentiles(histogram, keys, value_col, quantiles, "_count")
    percentiles = percentile(
        col(value_col).cast("double"), list(quantiles.values()), col("_count")
    )
    return histogram.groupBy(*keys).agg(
        F.sum("_count").alias("count"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def exact_median(
    df: DataFrame, value_col: str, weight: str | None = None
) -> float | None:
    """Return the median over the entire table, or None if there are no non-null values."""
    return exact_percentiles(df, [], value_col, {"median": 0.5}, weight).first()[
        "median"
    ]


def binned_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute the same result as ``exact_percentiles`` for a materialized table with high-cardinality values.

    The first pass counts values per bin to locate the bins containing each quantile. The second pass ranks only
    the values in those bins, which avoids sorting the entire table.
    """
    value = col(value_col).cast("double")
    binned = df.filter(value.isNotNull()).select(
        *keys,
        floor(signum(value) * log1p(F.abs(value)) / BIN_WIDTH).alias("_bin"),
        value.alias("_value"),
        (col(weight) if weight else lit(1)).alias("_count"),
    )
    bin_keys = [*keys, "_bin"]
    quantile_bins = materialize(
        _find_quantile_bins(quantiles, binned, keys), "bins"
    ).alias("wanted")
    join_condition = [
        col(f"binned.{key}").eqNullSafe(col(f"wanted.{key}")) for key in bin_keys
    ]
    candidates = (
        binned.alias("binned")
        .join(quantile_bins, join_condition)
        .select("wanted.*", "_value", "_count")
        .groupBy(*quantile_bins.columns, "_value")
        .agg(F.sum("_count").alias("_count"))
    )
    ranked = scan(
        materialize(candidates, "candidates"),
        bin_keys,
        ["_value"],
        _within=running_sum("_count"),
    )
    return ranked.groupBy(*keys).agg(
        F.max("_total").alias("count"),
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def _quantile_position(share: float) -> Column:
    """Return a quantile's 0-based fractional index among its group's ``_total`` values in ascending order."""
    return (col("_total") - 1) * share


def _find_quantile_bins(
    quantiles: Mapping[str, float], binned: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the bins whose values bracket a quantile, with preceding (``_before``) and group (``_total``) counts."""
    window = Window.partitionBy(*keys)
    bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("_through", F.sum("_size").over(window.orderBy("_bin")))
        .withColumns(
            {
                "_before": col("_through") - col("_size"),
                "_total": F.sum("_size").over(window),
            }
        )
    )
    positions = map(_quantile_position, quantiles.values())
    bin_conditions = (
        (col("_before") <= ceil(pos)) & (floor(pos) < col("_through"))
        for pos in positions
    )
    return bins.filter(reduce(or_, bin_conditions)).select(
        *keys, "_bin", "_before", "_total"
    )


def _interpolate_quantile(share: float) -> Column:
    pos = _quantile_position(share)
    cumulative_count = col("_before") + col("_within")
    lower = F.min(when(cumulative_count > floor(pos), col("_value")))
    upper = F.min(when(cumulative_count > ceil(pos), col("_value")))
    fraction = F.max(pos - floor(pos))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
