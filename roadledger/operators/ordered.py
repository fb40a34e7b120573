"""Ordered window functions for groups too large for one task.

``Window.partitionBy(key)`` sorts an entire group in a single task, and an unpartitioned window does the same
with the entire table. ``scan`` instead range-partitions large groups into slices, evaluates the window in each
slice, and adjusts the results using one summary row per slice. The range boundaries are sampled, but they only
affect load balancing: the result is exact for any boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from roadledger.functions import ColumnLike, column
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import materialize

# Use all shuffle partitions only if each would get at least this many rows.
ROWS_PER_TASK = 100_000
MIN_TASKS = 16

SLICES_PER_TASK = 2
SAMPLE_SIZE_PER_SLICE = 40


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged."""

    # Computes the partial result within the row's slice.
    within: Callable[[WindowSpec], Column]
    # Given the sort key, aggregates a slice into the summary that is propagated to other slices.
    summary: Callable[[Column], Column]
    # Computes a slice's carry-in value from those summaries and a window over the group's slices.
    carried: Callable[[Column, WindowSpec], Column]
    # Combines the partial result with the carry-in value, which may be null.
    merge: Callable[[Column, Column], Column]
    backward: bool = False


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def running_sum(value: ColumnLike) -> Scan:
    """Compute the cumulative sum up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=lambda _: F.sum(value),
        carried=lambda slice_sum, window: F.sum(slice_sum).over(
            _cumulative_frame(window, -1)
        ),
        merge=_null_safe_add,
    )


def position() -> Scan:
    """Compute the 1-based, 64-bit row number within the group."""
    return running_sum(lit(1))


def group_size() -> Scan:
    """Count the rows in the group."""

    def unbounded_frame(window: WindowSpec) -> WindowSpec:
        return _cumulative_frame(window, Window.unboundedFollowing)

    return Scan(
        within=lambda window: count("*").over(unbounded_frame(window)),
        summary=lambda _: count("*"),
        carried=lambda slice_size, window: F.sum(slice_size).over(
            unbounded_frame(window)
        )
        - slice_size,
        merge=_null_safe_add,
    )


def forward_fill(value: ColumnLike, inclusive: bool = True) -> Scan:
    """Take the last non-null value at or before the current row, or strictly before it if not ``inclusive``."""
    return _fill_scan(column(value), 0 if inclusive else -1, backward=False)


def backward_fill(value: ColumnLike) -> Scan:
    """Take the first non-null value at or after the current row."""
    return _fill_scan(column(value), 0, backward=True)


def _fill_scan(value: Column, offset: int, backward: bool) -> Scan:
    agg_func = min_by if backward else max_by
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, offset)
        ),
        summary=lambda sort_key: agg_func(value, when(value.isNotNull(), sort_key)),
        carried=lambda fill_value, window: last(fill_value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        merge=coalesce,
        backward=backward,
    )


def scan(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **outputs: Scan
) -> DataFrame:
    """Add window columns partitioned by ``keys`` (possibly empty) and sorted by ``order_by`` ascending, nulls first.

    ``order_by`` should be unique within a group: tied rows cannot be split across slices. ``rows`` is read
    several times, mostly just its key columns, so materialize it first if it is expensive to compute.
    """
    sort_key = struct(*order_by)
    row_count = rows.count()
    num_tasks = min(
        get_shuffle_partitions(rows.sparkSession),
        max(MIN_TASKS, row_count // ROWS_PER_TASK),
    )
    sample_fraction = min(
        1.0, SAMPLE_SIZE_PER_SLICE * SLICES_PER_TASK * num_tasks / max(row_count, 1)
    )
    sliced = _slice_large_groups(rows, keys, sort_key, sample_fraction)
    if sliced is None:
        return rows.withColumns(
            {
                name: op.within(_build_window(keys, order_by, op))
                for name, op in outputs.items()
            }
        )

    summaries = (
        sliced.filter(col("_group").isNotNull())
        .groupBy("_group", "_slice")
        .agg(*(op.summary(sort_key).alias(name) for name, op in outputs.items()))
    )
    carry_in = summaries.select(
        "_group",
        "_slice",
        *(
            op.carried(col(name), _build_window(["_group"], ["_slice"], op)).alias(
                f"_carried_{name}"
            )
            for name, op in outputs.items()
        ),
    )
    partial_results = _assign_slices_round_robin(sliced, keys, num_tasks).withColumns(
        {
            name: op.within(_build_window([*keys, "_slice", "_task"], order_by, op))
            for name, op in outputs.items()
        }
    )
    # Safe to broadcast: with one row per slice, its size scales with the shuffle partition count, not the data.
    return partial_results.join(
        broadcast(carry_in), ["_group", "_slice"], "left"
    ).select(
        *rows.columns,
        *(
            op.merge(col(name), col(f"_carried_{name}")).alias(name)
            for name, op in outputs.items()
        ),
    )


def _build_window(keys: Sequence[str], order_by: Sequence[str], op: Scan) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if op.backward else asc, order_by)
    )


def _assign_slices_round_robin(
    sliced: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Assign each group's slices to a ``_task`` round-robin. Hash partitioning would distribute them unevenly."""
    first_task = F.hash(*keys).cast("bigint") if keys else lit(0)
    task_id = pmod(first_task + col("_slice"), lit(num_tasks)).cast("int")
    return sliced.withColumn("_task", task_id).repartitionById(num_tasks, "_task")


def _slice_large_groups(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, fraction: float
) -> DataFrame | None:
    """Add ``_slice`` and, for rows in large groups, ``_group``, based on a sampled ``fraction`` of the rows.

    Return None if no group is large enough to split.
    """
    spark = rows.sparkSession
    sorted_sample = sort_array(collect_list("_sort_key"))
    sampled_bounds = (
        rows.select(*keys, sort_key.alias("_sort_key"))
        .sample(fraction, seed=0)
        .groupBy(*(col(key).alias(f"_cut_{key}") for key in keys))
        .agg(
            F.filter(
                sorted_sample, lambda _, index: (index + 1) % SAMPLE_SIZE_PER_SLICE == 0
            ).alias("_cuts")
        )
        .filter(size("_cuts") > 0)
        .withColumn("_group", monotonically_increasing_id())
    )
    # There are only a few boundaries per shuffle partition. Collecting them keeps slices stable across task retries.
    collected_bounds = sampled_bounds.toArrow()
    if not collected_bounds.num_rows:
        return None
    bounds = spark.createDataFrame(collected_bounds, sampled_bounds.schema)

    if keys:
        join_condition = [col(key).eqNullSafe(col(f"_cut_{key}")) for key in keys]
        sliced = rows.join(broadcast(bounds), join_condition, "left")
    else:
        global_bounds = bounds.select(struct("_group", "_cuts")).scalar()
        sliced = rows.withColumn("_only", global_bounds).select(
            *rows.columns, "_only.*"
        )

    # Binary search for the number of boundaries at or before the row.
    sliced = sliced.withColumn("_slice", lit(0))
    for bit in reversed(range(max(map(len, collected_bounds["_cuts"])).bit_length())):
        candidate = col("_slice") + (1 << bit)
        at_or_past_bound = try_element_at("_cuts", candidate) <= sort_key
        sliced = sliced.withColumn(
            "_slice", when(at_or_past_bound, candidate).otherwise(col("_slice"))
        )
    return sliced.select(*rows.columns, "_group", "_slice")


def with_rank(
    rows: DataFrame, order_by: Column, rank_col: str, **cumulative: str
) -> DataFrame:
    """Add a global rank by ascending ``order_by``; ties share a rank and leave gaps.

    Each keyword argument adds the cumulative sum of the given column over all rows ranked at or before the
    current row. ``rows`` is read twice.
    """
    scored = rows.withColumn("_score", struct(order_by.alias("value")))
    score_totals = scored.groupBy("_score").agg(
        count("*").alias("_ties"),
        *(F.sum(value_col).alias(f"_{name}") for name, value_col in cumulative.items()),
    )
    running_sums = {name: running_sum(f"_{name}") for name in cumulative}
    ranks = scan(
        materialize(score_totals, "ties"),
        [],
        ["_score"],
        _through=running_sum("_ties"),
        **running_sums,
    )
    ranks = ranks.select(
        "_score", (col("_through") - col("_ties") + 1).alias(rank_col), *cumulative
    )
    return scored.join(ranks, "_score").drop("_score")
