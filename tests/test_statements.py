"""Compare each query with its reference SQL on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadledger import catalog
from roadledger.statements import statement, statement_names
from tests.support import assert_matches_sql

QUERIES = catalog.queries()

# Queries whose reference SQL omits some hashed or randomly generated columns.
PARTIAL_SQL_CASES = {
    "dim_customer_build": ("customer_profiles", ["customer_key"]),
    "driver_scd2_merge": ("driver_versions", ["driver_key"]),
    "fact_driver_version_lookup": ("deliveries_with_license", ["driver_key"]),
    "maintenance_plan": (
        "planned_service_dates",
        ["maintenance_type", "expected_cost", "next_date"],
    ),
}
SQL_CASES = {
    name: (name, []) for name in QUERIES if name in statement_names()
} | PARTIAL_SQL_CASES


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one source, run concurrently as each leaves most cores idle."""
    source = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        statement_name, excluded_cols = SQL_CASES[name]
        assert_matches_sql(
            QUERIES[name](spark, source).drop(*excluded_cols),
            source,
            statement(statement_name),
        )

    selected = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case["name"]: pool.submit(compare, case["name"])
        for case in selected
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_queries_without_reference_sql_accept_empty_tables(spark, empty):
    query_names = sorted(QUERIES.keys() - SQL_CASES.keys())
    with ThreadPoolExecutor(max_workers=5) as pool:
        counts = dict(
            zip(
                query_names,
                pool.map(lambda name: QUERIES[name](spark, empty).count(), query_names),
            )
        )
    assert counts == dict.fromkeys(query_names, 0) | {
        "operational_reports_run": 12,
        "operational_column_profile": 50,
    }
