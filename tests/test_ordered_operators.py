"""Compare ordered-group operators with brute-force implementations on data skewed toward one hot key."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from roadledger.functions.temporal import interval
from roadledger.operators import ordered
from roadledger.operators.intervals import (
    count_following_events,
    enclosing_interval_join,
    overlaps,
)
from roadledger.operators.joins import as_of_join
from roadledger.operators.percentiles import (
    binned_percentiles,
    exact_median,
    exact_percentiles,
)
from roadledger.operators.sessions import sessionize
from tests.support import at, sorted_tuples, tuples


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def minute(offset: int):
    return at("2026-06-01") + timedelta(minutes=offset)


def random_skewed_key(rng: random.Random) -> int:
    return rng.choice([1, 1, rng.randrange(2, 40)])


def test_scans_match_brute_force_per_group(frame, rng):
    rows = [
        (
            rng.choice([None, random_skewed_key(rng), random_skewed_key(rng)]),
            rng.choice([None, *range(5)]),
            n,
            n if n % 97 == 0 else None,
        )
        for n in range(2000)
    ]
    result = ordered.scan(
        frame("key int, step int, id int, value int", rows),
        ["key"],
        ["step", "id"],
        position=ordered.position(),
        size=ordered.group_size(),
        total=ordered.running_sum("value"),
        latest=ordered.forward_fill("value"),
        before=ordered.forward_fill("value", inclusive=False),
        upcoming=ordered.backward_fill("value"),
    )

    groups, expected = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: (-1 if row[1] is None else row[1], row[2])):
        groups[row[0]].append(row)
    for group in groups.values():
        non_null = [
            (index, row[3]) for index, row in enumerate(group) if row[3] is not None
        ]
        for index, row in enumerate(group):
            prefix = [value for position, value in non_null if position <= index]
            preceding = [value for position, value in non_null if position < index]
            suffix = [value for position, value in non_null if position >= index]
            total = sum(prefix) if prefix else None
            expected[row[2]] = (
                index + 1,
                len(group),
                total,
                [None, *prefix][-1],
                [None, *preceding][-1],
                [*suffix, None][0],
            )
    assert sorted_tuples(result.drop("key", "step", "value")) == [
        (n, *expected[n]) for n in range(2000)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_splits_hot_key_across_partitions(spark, configure, keys):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id"))
    )
    numbered_df = ordered.scan(df, keys, ["id"], position=ordered.position())
    partition_counts = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("position") > 0)
    )
    assert max(row_count for _, row_count in tuples(partition_counts)) < 60_000 / 6


def test_ties_share_rank_and_leave_gaps(frame, rng):
    scores = [rng.choice([50, rng.randrange(300)]) for _ in range(600)]
    ranked_df = ordered.with_rank(
        frame("id int, score int", enumerate(scores)),
        -col("score"),
        "rank",
        so_far="score",
    )
    assert sorted_tuples(ranked_df) == [
        (
            n,
            score,
            1 + sum(other > score for other in scores),
            sum(other for other in scores if other >= score),
        )
        for n, score in enumerate(scores)
    ]


@pytest.mark.parametrize("buffered_values", [10_000, 0], ids=["buffered", "binned"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_percentiles_are_exact(frame, rng, keys, buffered_values):
    rows = [
        (
            rng.choice([None, random_skewed_key(rng)]),
            rng.randrange(-400, 400) / 4,
            rng.randint(1, 5),
        )
        for _ in range(900)
    ]
    df = frame("key int, value double, times bigint", [*rows, (1, None, 9)])
    result = exact_percentiles(
        df,
        keys,
        "value",
        {"low": 0.0, "half": 0.5, "tail": 0.9},
        "times",
        buffered_values,
    )

    groups = defaultdict(list)
    for key, value, frequency in rows:
        groups[(key,) if keys else ()] += [value] * frequency
    assert {row[:-4]: row[-4:] for row in tuples(result)} == {
        group: pytest.approx((len(values), *np.quantile(values, [0, 0.5, 0.9])))
        for group, values in groups.items()
    }


def test_percentiles_within_dense_bin_and_between_distant_bins(frame):
    rows = [(1, 1000 + n / 1024) for n in range(2000)] + [
        (2, value) for value in (-1e300, -3.0, 7e9, float("inf"))
    ]
    result = binned_percentiles(
        frame("key int, value double", rows),
        ["key"],
        "value",
        {"half": 0.5, "top": 1.0},
    )
    assert sorted_tuples(result) == [
        (1, 2000, 1000 + 999.5 / 1024, 1000 + 1999 / 1024),
        (2, 4, 3.5e9 - 1.5, np.inf),
    ]


def test_median_interpolates_and_is_none_without_values(frame):
    assert exact_median(
        frame("value decimal(5,2)", [(1.01,), (1.02,)]), "value"
    ) == pytest.approx(1.015)
    assert exact_median(frame("value int", [(None,)]), "value") is None


def test_as_of_join_matches_latest_version_at_or_before_row_time(frame, rng):
    versions = {
        (random_skewed_key(rng), rng.randrange(50)): rng.choice([None, n])
        for n in range(120)
    }
    rows = [
        (
            n,
            rng.choice([None, *[random_skewed_key(rng)] * 9]),
            rng.choice([None, *range(50)]),
        )
        for n in range(900)
    ]
    joined_df = as_of_join(
        frame("id int, key int, day int", rows),
        frame(
            "key int, since int, label int",
            [(*key, label) for key, label in versions.items()]
            + [(None, 0, 1), (1, None, 1)],
        ),
        ["key"],
        "day",
        "since",
        "id",
    )

    def get_label_as_of(key, day):
        start_days = [
            start
            for version_key, start in versions
            if version_key == key and day is not None and start <= day
        ]
        return versions[key, max(start_days)] if start_days else None

    assert sorted_tuples(joined_df) == [
        (n, key, day, get_label_as_of(key, day)) for n, key, day in rows
    ]


def random_intervals(rng: random.Random, durations: list[int]) -> list[tuple]:
    starts = [rng.randrange(300) for _ in range(300)]
    ids = rng.sample(range(-500, 500), len(starts))
    return [
        (
            n,
            random_skewed_key(rng),
            minute(start),
            minute(start + rng.choice(durations)),
        )
        for n, start in zip(ids, starts)
    ]


def test_overlaps_match_pairwise_comparison(frame, rng):
    rows = random_intervals(rng, [1, 1, 1, 2, 5, 30, 250])
    result = overlaps(
        frame("id int, key int, a timestamp_ntz, b timestamp_ntz", rows),
        ["key"],
        "id",
        "a",
        "b",
    )
    overlapping_ids = {
        (key, n): [
            m
            for m, other_key, c, d in rows
            if other_key == key and m != n and a < d and c < b
        ]
        for n, key, a, b in rows
    }
    assert sorted_tuples(result) == sorted(
        (*row, len(ids), min(ids)) for row, ids in overlapping_ids.items() if ids
    )


@pytest.mark.parametrize(
    "few_intervals", [0, 3, 1000], ids=["timeline", "mixed", "tried"]
)
def test_event_joins_enclosing_interval_with_latest_start(frame, rng, few_intervals):
    intervals = random_intervals(rng, [-1, 0, 1, 1, 2, 3, 40])
    events = [
        (n, random_skewed_key(rng), minute(rng.randrange(-5, 360))) for n in range(900)
    ]
    joined_df = enclosing_interval_join(
        frame("id int, key int, moment timestamp_ntz", events + events[:50]),
        frame(
            "span int, key int, a timestamp_ntz, b timestamp_ntz",
            [*intervals, (900, 1, minute(0), None)],
        ),
        ["key"],
        at="moment",
        row_id="id",
        start="a",
        end="b",
        interval_id="span",
        few_intervals=few_intervals,
    )
    enclosing = {
        n: [
            (a, span)
            for span, span_key, a, b in intervals
            if span_key == key and a <= t <= b
        ]
        for n, key, t in events
    }
    assert sorted_tuples(joined_df.select("id", "span")) == [
        (n, max(matches)[1]) for n, matches in enclosing.items() if matches
    ]


def test_following_events_are_counted_with_inclusive_bounds(frame, rng):
    anchor_events, following_events = (
        [(n, random_skewed_key(rng), minute(rng.randrange(400))) for n in range(300)]
        for _ in range(2)
    )
    input_dfs = (
        frame("id int, key int, moment timestamp_ntz", rows)
        for rows in (anchor_events, following_events)
    )
    result = count_following_events(
        *input_dfs, ["key"], "id", "moment", interval(timedelta(minutes=10))
    )

    expected = []
    for n, key, start in anchor_events:
        matches = [
            t
            for _, event_key, t in following_events
            if event_key == key and start <= t <= start + timedelta(minutes=10)
        ]
        expected.append((key, n, start, len(matches), min(matches, default=None)))
    assert sorted_tuples(result) == sorted(expected)


def test_session_ends_only_when_gap_is_exceeded(frame):
    gap = timedelta(minutes=10)
    epsilon = timedelta(microseconds=1)
    times = list(
        accumulate(
            [gap, 0 * gap, gap, gap + epsilon, 5 * gap, epsilon],
            initial=at("1969-12-31 23:47"),
        )
    )
    events = frame(
        "key int, moment timestamp_ntz",
        [(1, timestamp) for timestamp in times] + [(2, times[4])],
    )
    assert sorted_tuples(
        sessionize(events, ["key"], "moment", gap, {"events": (F.sum, lit(1))})
    ) == [
        (1, times[0], times[3], 4),
        (1, times[4], times[4], 1),
        (1, times[5], times[6], 2),
        (2, times[4], times[4], 1),
    ]
