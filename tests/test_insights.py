"""Tests for the insight queries that have no reference SQL."""

import re
from collections import defaultdict

import pytest

from roadledger.plans.insights import queries
from tests.support import run_sql, sorted_tuples, tuples


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_identity_groups_match_union_find_reference(spark, source):
    def normalize(text: str | None) -> str:
        return re.sub(" +", " ", (text or "").strip(" ")).lower()

    parents = {}

    def find_root(node: tuple) -> tuple:
        while node in parents:
            node = parents[node]
        return node

    rows = tuples(
        run_sql(
            source,
            "SELECT delivery_id, customer_name, delivery_address FROM deliveries",
        )
    )
    rows = [row for row in rows if normalize(row[1])]
    for _, name, address in rows:
        name_root = find_root(("name", normalize(name)))
        address_root = find_root(("address", normalize(address)))
        if normalize(address) and name_root != address_root:
            parents[address_root] = name_root
    groups = defaultdict(list)
    for delivery_id, name, _ in rows:
        groups[find_root(("name", normalize(name)))].append((delivery_id, name))

    expected = []
    for members in groups.values():
        names = {name for _, name in members}
        expected += [
            (name, min(members)[0], len(names), len(members)) for name in names
        ]
    assert sorted_tuples(queries.customer_identity_groups(spark, source)) == sorted(
        expected
    )


def test_approx_distinct_customers_is_close_to_exact_count(spark, source):
    exact = run_sql(
        source,
        """SELECT destination_city, coalesce(month, 'all'), count(*), count(DISTINCT customer_name)
        FROM (SELECT *, strftime(departure_datetime, '%Y-%m') AS month FROM trips JOIN routes USING (route_id))
        JOIN deliveries USING (trip_id)
        WHERE customer_name <> '' AND month IS NOT NULL AND destination_city IS NOT NULL
        GROUP BY destination_city, ROLLUP (month)""",
    )
    estimates = sorted_tuples(queries.approx_distinct_customers(spark, source))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1))
        for row in sorted_tuples(exact)
    ]


def test_approx_distinct_customers_deduplicates_across_months_at_high_cardinality(
    spark, source_of
):
    source = source_of(
        routes=[(1, None, None, "Alba")],
        trips=[(0, None, None, 1, "2026-05-01"), (1, None, None, 1, "2026-06-01")],
        deliveries=[
            (n, n // 30_000, None, f"Firm {n % 40_000}") for n in range(60_000)
        ],
    )
    estimates = [
        row[3]
        for row in sorted_tuples(queries.approx_distinct_customers(spark, source))
    ]
    assert estimates == pytest.approx([30_000, 30_000, 40_000], rel=0.03)
