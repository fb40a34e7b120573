import json
from datetime import date

from roadledger.defaults import RUN_TIME
from roadledger.plans.quality import checks, queries, summary
from roadledger.sources.tables import read_operational_tables, read_tables
from tests.support import sorted_tuples, tuples

BOUNDARY_VALUE_TABLES = {
    "vehicles": [{"vehicle_id": 1, "capacity_kg": 100}],
    "trips": [(1, 1, None, None, "2026-06-01", "2026-06-01", None, 100), (2, 1)],
    "deliveries": [(1, 1, " "), (2, 1, "T"), (3, 2, "T")],
}


def test_boundary_values_pass_quality_checks(spark, source_of):
    report = queries.data_quality_report(spark, source_of(**BOUNDARY_VALUE_TABLES))
    assert tuples(report) == [(check, 0, True, True) for check in checks.CHECKS]


def test_summary_is_written_as_json(spark, source_of, tmp_path):
    summary.write_summary(
        spark, source_of(**BOUNDARY_VALUE_TABLES), str(tmp_path), RUN_TIME
    )
    [document] = [
        json.loads(path.read_text())
        for path in (tmp_path / summary.SUMMARY_TABLE).glob("*/*.json")
    ]
    expected = {
        "trips_rows": 2,
        "drivers_rows": 0,
        "total_records": 6,
        "avg_deliveries": 1.5,
        "validations_passed": True,
    }
    assert expected.items() < document.items() and document["summary_time"].startswith(
        "2026-07-01T02:00"
    )


def test_fact_audit_checks_each_foreign_key_against_its_parent_table(
    spark, frame, source_of
):
    parent_dfs = read_tables(
        spark,
        source_of(vehicles=[(1,)], drivers=[(2,)], routes=[(3,)]),
        "vehicles",
        "drivers",
        "routes",
    )
    fact_df = frame(
        "delivery_id bigint, vehicle_key bigint, driver_key bigint, route_key bigint, date_key int",
        [(1, 1, 2, 3, 20260131), (2, 2, None, 3, 20260201), (2, 2, None, 3, 20260201)],
    )
    assert sorted_tuples(
        checks.audit_fact_keys(
            fact_df, *parent_dfs, date(2026, 1, 1), date(2026, 1, 31)
        )
    ) == [
        ("date_key", "dangling", 20260201, 2),
        ("delivery_id", "duplicate", 2, 2),
        ("driver_key", "null", None, 2),
        ("vehicle_key", "dangling", 2, 2),
    ]


def test_duplicates_must_match_on_all_non_key_columns(spark, source_of):
    # Hashing skips nulls, so vehicles 4 and 5 have the same hash even though they differ.
    vehicles = [
        (3, "AAA100", "Van"),
        (1, "AAA100", "Van"),
        (2, "AAA100", "Van"),
        (4, "Van"),
        (5, None, "Van"),
    ]
    trips = [
        (1, 1, 1, 1, "2026-06-01 00:00:00.000001"),
        (2, 1, 1, 1, "2026-06-01 00:00:00.000002"),
        (3,),
        (4,),
    ]
    assert sorted_tuples(
        queries.duplicate_records(spark, source_of(vehicles=vehicles, trips=trips))
    ) == [
        ("trips", 4, 3, 2),
        ("vehicles", 2, 1, 3),
        ("vehicles", 3, 1, 3),
    ]


def test_column_profile_matches_python_reference(spark, awkward, awkward_tables):
    expected = []
    for table, df in read_operational_tables(spark, awkward).items():
        for (column, dtype), values in zip(df.dtypes, zip(*awkward_tables[table])):
            non_null = [value for value in values if value is not None]
            blank_count = (
                sum(not text.strip(" ") for text in non_null)
                if dtype == "string"
                else None
            )
            max_length = max(map(len, non_null)) if dtype == "string" else None
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    blank_count,
                    max_length,
                )
            )
    assert sorted_tuples(queries.operational_column_profile(spark, awkward)) == sorted(
        expected
    )
