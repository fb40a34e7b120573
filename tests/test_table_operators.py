import math
import random
from datetime import date
from decimal import Decimal
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    spark_partition_id,
)

from roadledger.functions.draws import KeyedRandom
from roadledger.operators.allocation import (
    ROWS_PER_BLOCK,
    allocate,
    assign_parent,
    repeat_rows,
)
from roadledger.operators.conform import conform
from roadledger.operators.effects import ridge_effects
from roadledger.operators.graph import connected_components, shortest_paths
from roadledger.operators.keys import SurrogateKeys, find_key_violations
from roadledger.operators.nearest import SiteIndex
from roadledger.operators.reconcile import compare
from roadledger.operators.versions import (
    MIN_VALID_FROM,
    upsert_latest,
    build_scd2_history,
)
from roadledger.sources.schemas import POINT_TYPE
from roadledger.sources.store import Store
from tests.support import sorted_tuples, tuples


def test_connected_components_finds_chain_star_and_pair(frame):
    chain = random.Random(1).sample(range(1000), 150)
    star = range(2000, 2300)
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    components_df = (
        connected_components(frame("a bigint, b bigint", edges))
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in tuples(components_df)) == [
        [-2, -1],
        sorted(chain),
        list(star),
    ]


def test_shortest_paths_match_floyd_warshall(frame):
    rng, nodes = random.Random(2), range(20)
    edges = [(a, a + 1, 1) for a in range(17)] + [
        (rng.choice(nodes), rng.choice(nodes), rng.randint(2, 9)) for _ in range(20)
    ]
    min_costs = {}
    for a, b, length in edges:
        min_costs[a, b] = min(min_costs.get((a, b), (length, 1)), (length, 1))
    for via, a, b in product(nodes, repeat=3):
        if (a, via) in min_costs and (via, b) in min_costs:
            candidate = tuple(map(sum, zip(min_costs[a, via], min_costs[via, b])))
            min_costs[a, b] = min(min_costs.get((a, b), candidate), candidate)

    paths_df = shortest_paths(frame("source int, target int, length bigint", edges))
    assert sorted_tuples(paths_df) == sorted(
        (a, b, *cost) for (a, b), cost in min_costs.items() if a != b
    )


def test_effects_match_dense_ridge_regression(frame):
    rng = np.random.default_rng(3)
    combinations = [
        levels
        for levels in product(range(12), range(3), range(2))
        if rng.random() < 0.5
    ]
    counts = rng.integers(1, 40, len(combinations))
    means = rng.normal(size=len(combinations))
    design = np.zeros((len(combinations), 17))
    np.put_along_axis(design, np.array(combinations) + [0, 12, 15], 1, axis=1)
    expected = np.linalg.solve(
        (design.T * counts) @ design + 5 * np.eye(17), design.T @ (counts * means)
    )

    rows = [
        (entity, road, "añ"[kind], int(n), n * y)
        for (entity, road, kind), n, y in zip(combinations, counts, means)
    ]
    cells_df = frame("who int, road int, kind string, rows bigint, total double", rows)
    effects_df = ridge_effects(cells_df, "who", ["road", "kind"], 5.0)
    assert [effect for _, _, effect in sorted_tuples(effects_df)] == pytest.approx(
        expected[:12], abs=1e-9
    )


def test_nearest_site_matches_brute_force(frame):
    rng = random.Random(4)

    def random_point() -> tuple[float, float]:
        return rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3)

    sites = {1: [random_point() for _ in range(60)], 2: [random_point()]}
    points = [(n, rng.choice([1, 1, 2]), random_point()) for n in range(500)]
    index = SiteIndex(
        frame(f"key int, sites array<{POINT_TYPE}>", sites.items()),
        "key",
        "sites",
        near_km=5,
    )
    points_df = frame(f"id int, key int, place {POINT_TYPE}", points)

    expected = {
        n: 111 * min(math.dist(location, site) for site in sites[key])
        for n, key, location in points
    }
    assert dict(
        tuples(index.distances(points_df, "place", ["id"], "km"))
    ) == pytest.approx(expected)
    expected_far = {n: km for n, km in expected.items() if km > 5}
    assert dict(
        tuples(index.distances_if_far(points_df, "place", ["id"], "km"))
    ) == pytest.approx(expected_far)


def test_conform_rejects_invalid_rows_and_lists_all_failed_columns(frame):
    df = frame(
        "id string, code string, minutes decimal(12,2), extra int",
        [
            ("1", "ñ😀x", 12.6),
            ("2", None, None),
            (None, "abc ", 1),
            ("four", "", 9_999_999_999),
        ],
    )
    target_schema = (
        "id int not null, code varchar(3), minutes int, origin string, note string"
    )
    valid_df, rejected_df = conform(df, target_schema, {"origin": lit("app")})
    assert sorted_tuples(valid_df) == [
        (1, "ñ😀x", 13, "app", None),
        (2, None, None, "app", None),
    ]
    assert sorted_tuples(rejected_df.select("id", "failed_columns")) == [
        (None, "id,code"),
        ("four", "id,minutes"),
    ]


def test_upsert_applies_newer_nulls_and_ignores_stale_updates(frame):
    schema = "id int, colour string, serial int"
    current_df = frame(schema, [(1, "red", None), (2, "red", 5)])
    updates_df = frame(schema, [(1, None, 1), (2, "blue", 4), (3, "new", 2)] * 2)
    merged_df = upsert_latest(current_df, updates_df, ["id"], ["serial"])
    assert sorted_tuples(merged_df) == [(1, None, 1), (2, "red", 5), (3, "new", 2)]


def test_scd2_creates_version_only_on_change(frame):
    records = [
        (1, f"2026-01-0{day}", status)
        for day, status in enumerate([None, None, "on", "on", None], start=1)
    ]
    history_df = build_scd2_history(
        frame("id int, day date, status string", records), "id", "day", ["status"]
    )
    assert sorted_tuples(history_df) == [
        (1, MIN_VALID_FROM, None, date(2026, 1, 3), False),
        (1, date(2026, 1, 3), "on", date(2026, 1, 5), False),
        (1, date(2026, 1, 5), None, None, True),
    ]


def test_surrogate_keys_are_unique_on_hash_collision(spark, frame, tmp_path):
    members_df = frame("name string", [("a",), ("b",), ("c",), ("dd",)])
    batch = Store(spark, str(tmp_path)).begin()
    keys = SurrogateKeys(["name"], hashed=F.length("name").cast("bigint")).store(
        batch, "members", members_df, "key"
    )
    key_by_name = dict(tuples(batch.read("members")))
    assert len(set(key_by_name.values())) == 4 and (
        key_by_name["a"],
        key_by_name["dd"],
    ) == (1, 2)
    assert (
        tuples(keys.add_to(frame("name string", [("c",), ("c",)]), "key"))
        == [("c", key_by_name["c"])] * 2
    )


@pytest.mark.parametrize("overwrite", [False, True])
def test_merge_preserves_existing_surrogate_keys_on_hash_collision(
    spark, frame, tmp_path, overwrite
):
    keys = SurrogateKeys(["name"], hashed=F.length("name").cast("bigint"))
    batch = Store(spark, str(tmp_path)).begin()

    def merge_members(note: str, *names: str) -> dict[str, tuple]:
        members_df = frame("name string, note string", [(name, note) for name in names])
        keys.merge(batch, "members", members_df, "key", overwrite=overwrite)
        return {name: (note, key) for name, note, key in tuples(batch.read("members"))}

    before = merge_members("old", "b", "c")
    after = merge_members("new", "a", "c")
    assert after["b"] == before["b"] == ("old", 1) and after["c"] == (
        "new" if overwrite else "old",
        before["c"][1],
    )
    assert len({key for _, key in after.values()}) == 3


def test_key_audit_finds_each_violation_type(frame):
    fact_df = frame(
        "id int, parent int", [(1, 10), (1, 11), (None, 12), (2, None), (3, 12)]
    )
    assert sorted_tuples(
        find_key_violations(
            fact_df, "id", {"parent": frame("key int", [(10,), (11,), (11,)])}
        )
    ) == [
        ("id", "duplicate", 1, 2),
        ("id", "null", None, 1),
        ("parent", "ambiguous", 11, 1),
        ("parent", "dangling", 12, 2),
        ("parent", "null", None, 1),
    ]


@pytest.mark.parametrize(
    "copy, differing",
    [
        ([("y", ""), ("x", None), ("x", None)], 0),
        ([("y", ""), ("x", None)], 1),
        ([("y", ""), ("x", None), (None, "x")], 2),
        ([("y", None), ("x", None), ("x", None)], 2),
    ],
)
def test_compare_detects_duplicate_and_null_mismatches_but_ignores_order(
    frame, copy, differing
):
    original_df = frame("a string, b string", [("x", None), ("x", None), ("y", "")])
    assert compare(original_df, frame("a string, b string", copy), F.max("a")) == (
        3,
        len(copy),
        differing,
        ("y",),
    )


def test_large_repeat_count_is_spread_across_partitions(frame):
    count = 12 * ROWS_PER_BLOCK + 1
    repeated_df = repeat_rows(
        frame("id int, times bigint", [(1, count), (2, 1), (3, 0), (4, None)]),
        "id",
        "times",
        "n",
    )
    stats_df = repeated_df.withColumn("task", spark_partition_id()).groupBy("id")
    stats_df = stats_df.agg(
        F.count("*"),
        count_distinct("n"),
        F.min("n"),
        F.max("n"),
        count_distinct("task") > 3,
    )
    assert sorted_tuples(stats_df) == [
        (1, count, count, 1, count, True),
        (2, 1, 1, 1, 1, False),
    ]


def test_parents_are_sampled_uniformly_with_sparse_ids(spark, frame):
    parents_df = frame("parent bigint", [(n**9,) for n in range(100)])
    counts = dict(
        tuples(
            assign_parent(
                spark.range(40_000), parents_df, "parent", KeyedRandom(1, "id")
            )
            .groupBy("parent")
            .count()
        )
    )
    assert counts.keys() == {n**9 for n in range(100)} and all(
        300 < count < 500 for count in counts.values()
    )
    assert tuples(
        assign_parent(
            spark.range(1), parents_df.filter("false"), "parent", KeyedRandom(1, "id")
        )
    ) == [(0, None)]


def test_allocation_applies_minimum_and_splits_evenly_without_weights(frame):
    weights_df = frame(
        "id int, lot int, claim decimal(10,2)",
        [(1, 1, 9), (2, 1, 1), (3, 1, -4), (4, 2, 0), (5, 2, None), (6, 3, 1)],
    )
    totals_df = frame("lot int, total decimal(10,2)", [(1, 0.95), (2, 1.25)])
    result_df = allocate(
        weights_df, totals_df, ["lot"], col("claim"), Decimal("0.5")
    ).select("id", "share", "allocated")
    assert [(share, str(amount)) for _, share, amount in sorted_tuples(result_df)] == [
        (0.9, "0.86"),
        (0.1, "0.50"),
        (0.0, "0.50"),
        (0.5, "0.62"),
        (0.5, "0.62"),
    ]
