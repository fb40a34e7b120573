"""Interval queries that avoid self-joins.

Interval endpoints are first numbered per key. As in a segment tree, a range of these positions decomposes into a few
aligned power-of-two blocks, and a position lies in one block per level. Ranges are matched to positions by
aggregating per block, so ``n`` mutually overlapping intervals produce ``n log n`` rows rather than ``n * n``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from roadledger.operators.joins import as_of_join, skew_join
from roadledger.operators.ordered import position, running_sum, scan, backward_fill
from roadledger.operators.versions import newest
from roadledger.sources.scratch import materialize, materialize_with_count

# Up to this many intervals per key, a join and filter is cheaper than sorting the rows for an as-of join.
SMALL_INTERVAL_THRESHOLD = 100

_BLOCK_KEYS = ["_level", "_block"]

# No block in the half-open range [_from, _to) is longer than 2 ** _TOP_LEVEL.
_TOP_LEVEL = "length(bin(_to - _from)) - 1"


def _range_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each range into a minimal set of aligned blocks, one row per block."""
    levels = ranges.filter("_from < _to").withColumn(
        "_level", expr(f"explode(sequence(0, {_TOP_LEVEL}))")
    )
    first = expr("shiftright(_from - 1, _level) + 1")
    last = expr("shiftright(_to, _level) - 1")
    # Blocks inside the range merge pairwise into the next level, except an odd first block and an even last block.
    unpaired = array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    return (
        levels.filter(first <= last)
        .withColumn("_block", explode(unpaired))
        .filter("_block IS NOT NULL")
    )


def _position_blocks(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per block containing ``_position``, up to the highest level the key's ranges can use."""
    max_levels = (
        ranges.filter("_from < _to")
        .groupBy(*keys)
        .agg(expr(f"max({_TOP_LEVEL}) AS _height"))
    )
    return (
        skew_join(points, max_levels, keys)
        .withColumn("_level", expr("explode(sequence(0, _height))"))
        .withColumn("_block", expr("shiftright(_position, _level)"))
    )


def _explode_endpoints(
    intervals: DataFrame, keep_cols: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Explode each interval into two rows, with the endpoint in ``_at`` and ``_opens`` true for the start."""
    endpoints = [
        struct(at.alias("_at"), lit(is_start).alias("_opens"))
        for at, is_start in ((start, True), (end, False))
    ]
    return intervals.select(*keep_cols, inline(array(*endpoints)))


def _at_start(name: str) -> Column:
    return F.max(when(col("_opens"), col(name)))


def _at_end(name: str) -> Column:
    return F.max(when(~col("_opens"), col(name)))


def overlaps(
    intervals: DataFrame, keys: Sequence[str], row_id: str, start: str, end: str
) -> DataFrame:
    """Find overlapping intervals per key, with the count in ``overlaps`` and the lowest other id in ``lowest_other``.

    Keys must be non-null and intervals must have ``start < end``. Adjacent intervals do not overlap.
    """
    running_counts = scan(
        _explode_endpoints(intervals, [*keys, row_id], col(start), col(end)),
        keys,
        ["_at", "_opens", row_id],
        _opened=running_sum(col("_opens").cast("int")),
        _closed=running_sum((~col("_opens")).cast("int")),
    )
    # With intervals ranked by start, the later ones that overlap a given interval have positions in [_from, _to).
    ranked = running_counts.groupBy(*keys, row_id).agg(
        _at_start("_opened").alias("_position"),
        (_at_start("_opened") + 1).alias("_from"),
        (_at_end("_opened") + 1).alias("_to"),
        (_at_end("_opened") - _at_start("_closed") - 1).alias("overlaps"),
    )
    overlapping = materialize(ranked.filter("overlaps > 0"), "overlapping")

    keep_cols = [*keys, *_BLOCK_KEYS, row_id, "overlaps"]
    covering = _range_blocks(overlapping).select(*keep_cols, lit(True).alias("_covers"))
    covered = _position_blocks(overlapping, overlapping, keys).select(
        *keep_cols, lit(False).alias("_covers")
    )
    blocks = covering.unionByName(covered)
    min_other_ids = blocks.groupBy(
        *keys, *_BLOCK_KEYS, (~col("_covers")).alias("_covers")
    ).agg(F.min(row_id).alias("lowest_other"))
    return (
        skew_join(blocks, min_other_ids, [*keys, *_BLOCK_KEYS, "_covers"])
        .groupBy(*keys, row_id, "overlaps")
        .agg(F.min("lowest_other").alias("lowest_other"))
    )


def enclosing_interval_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    row_id: str,
    start: str,
    end: str,
    interval_id: str,
    few_intervals: int = SMALL_INTERVAL_THRESHOLD,
) -> DataFrame:
    """Inner-join each row to the interval with the same key and ``start <= at <= end``. Rows are deduplicated.

    If several intervals match, the latest start is chosen, then the greatest id. Keys with at most ``few_intervals``
    intervals use a join and filter. For hot keys, the active interval is precomputed for each segment between
    endpoints and matched with an as-of join.
    """
    keys = list(keys)
    interval_cols = [start, interval_id, end]
    valid_intervals = intervals.dropna(subset=keys).filter(col(start) <= col(end))
    valid_intervals = materialize(
        valid_intervals.select(*keys, *interval_cols), "intervals"
    )
    hot_keys = (
        valid_intervals.groupBy(keys)
        .count()
        .filter(col("count") > few_intervals)
        .select(keys)
    )
    hot_keys, hot_key_count = materialize_with_count(hot_keys, "crowded-keys")

    cold_intervals = (
        skew_join(valid_intervals, hot_keys, keys, "left_anti")
        if hot_key_count
        else valid_intervals
    )
    enclosing = skew_join(df, cold_intervals, keys).filter(
        col(at).between(col(start), col(end))
    )
    matches = newest(enclosing, [row_id], [start, interval_id]).select(
        *df.columns, *interval_cols
    )
    if not hot_key_count:
        return matches

    hot_intervals = skew_join(valid_intervals, hot_keys, keys, "left_semi")
    segments = materialize(
        _active_interval_timeline(hot_intervals, keys, *interval_cols), "stretches"
    )
    hot_rows = materialize(
        skew_join(df, hot_keys, keys, "left_semi").distinct(), "crowded-rows"
    )
    hot_matches = as_of_join(hot_rows, segments, keys, at, "_at", row_id).filter(
        col(interval_id).isNotNull()
    )
    return matches.unionByName(hot_matches)


def _active_interval_timeline(
    intervals: DataFrame, keys: Sequence[str], start: str, interval_id: str, end: str
) -> DataFrame:
    """Return the most recently started active interval, if any, for each key and endpoint timestamp ``_at``."""
    interval_cols = [start, interval_id, end]
    exclusive_end = col(end) + expr("INTERVAL '0.000001' SECOND")
    endpoints = _explode_endpoints(
        intervals, [*keys, *interval_cols], col(start), exclusive_end
    )
    endpoints = materialize(
        scan(endpoints, keys, ["_at", "_opens", interval_id], _position=position()),
        "interval-ends",
    )

    ranges = endpoints.groupBy(*keys, *interval_cols).agg(
        _at_start("_position").alias("_from"), _at_end("_position").alias("_to")
    )
    latest_per_block = (
        _range_blocks(ranges)
        .groupBy(*keys, *_BLOCK_KEYS)
        .agg(F.max(struct(*interval_cols)).alias("_winner"))
    )
    points = _position_blocks(endpoints.select(*keys, "_at", "_position"), ranges, keys)
    # When several endpoints share a timestamp, keep the state after the last one.
    return (
        skew_join(points, latest_per_block, [*keys, *_BLOCK_KEYS], "left")
        .groupBy(*keys, "_at")
        .agg(F.max(struct("_position", "_winner"))["_winner"].alias("_winner"))
        .select(*keys, "_at", "_winner.*")
    )


def count_following_events(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_id: str,
    at: str,
    duration: Column,
) -> DataFrame:
    """For each anchor row, count the events with the same key in the inclusive window ``[at, at + duration]``.

    Returns the anchor's keys, id and timestamp, with the event count in ``followers`` and the earliest event time in
    ``first_follower``. The count is the difference of a running count at the window's endpoints, avoiding a range join.
    """
    endpoints = _explode_endpoints(
        anchors, [*keys, row_id], col(at), col(at) + duration
    )
    event_times = events.select(*keys, row_id, col(at).alias("_at"))
    is_event = col("_opens").isNull()
    timeline = endpoints.unionByName(event_times, allowMissingColumns=True).withColumn(
        "_turn", when(col("_opens"), 0).when(is_event, 1).otherwise(2)
    )
    running_counts = scan(
        timeline,
        keys,
        ["_at", "_turn", row_id],
        _passed=running_sum(is_event.cast("int")),
        _next=backward_fill(when(is_event, col("_at"))),
    )
    event_count = _at_end("_passed") - _at_start("_passed")
    return (
        running_counts.filter(~is_event)
        .groupBy(*keys, row_id)
        .agg(
            _at_start("_at").alias(at),
            event_count.alias("followers"),
            when(event_count > 0, _at_start("_next")).alias("first_follower"),
        )
    )
