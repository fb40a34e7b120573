from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from roadledger.functions.temporal import epoch_seconds
from roadledger.operators import membership
from roadledger.plans.etl import nightly, queries, staging
from roadledger.plans.etl.on_time import on_time_limit
from roadledger.plans.etl.transform import (
    compute_delivery_costs,
    rejected_deliveries,
    valid_deliveries,
)
from roadledger.plans.warehouse import model
from roadledger.sources.store import Batch, Store
from roadledger.sources.tables import read_tables
from tests.support import add_file, at, count_plan_node_rows, sorted_tuples, tuples

MONDAY = at("2026-06-08 02:00")
TUESDAY = at("2026-06-09 02:00")


def trip(trip_id: int, minutes: int) -> tuple:
    return (
        trip_id,
        10 + trip_id,
        None,
        7,
        "2026-06-01 08:00",
        f"2026-06-01 08:{minutes:02d}",
    )


def delivery(
    delivery_id: int, trip_id: int, weight: float = 10, status: str = "delivered"
) -> dict:
    return {
        "delivery_id": delivery_id,
        "trip_id": trip_id,
        "package_weight_kg": weight,
        "delivery_status": status,
    }


@pytest.fixture
def source(source_of) -> str:
    deliveries = [
        delivery(1, 1),
        delivery(2, 2),
        delivery(3, 3),
        delivery(4, 4, status="s" * 21),
        delivery(5, 1, 0),
        delivery(6, 99),
    ]
    return source_of(
        trips=[trip(n, 10 * n) for n in (1, 2, 3, 4)], deliveries=deliveries
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


def test_cost_allocation_includes_filtered_out_deliveries(spark, source_of):
    overnight_trip = (1, 1, 1, 1, "2024-01-31 23:05", "2024-02-01 01:05")
    source = source_of(
        trips=[overnight_trip], deliveries=[delivery(1, 1, 10), delivery(2, 1, 0)]
    )
    [row] = compute_delivery_costs(
        *read_tables(spark, source, "deliveries", "trips")
    ).collect()
    assert (row.date_key, row.scheduled_time_key, row.delay_minutes) == (
        20240201,
        2305,
        120,
    )
    assert (
        row.deliveries_in_trip,
        row.deliveries_per_hour,
        row.fuel_consumed_liters,
    ) == (2, 1, Decimal("10.5"))
    assert (row.cost_per_delivery, row.revenue_per_delivery, row.margin) == (
        27_000,
        25_000,
        -2_000,
    )


def test_every_delivery_is_either_valid_or_rejected(spark, awkward):
    deliveries, trips = read_tables(spark, awkward, "deliveries", "trips")
    valid_df, rejected_df = (
        filter_fn(deliveries, trips).select("delivery_id")
        for filter_fn in (valid_deliveries, rejected_deliveries)
    )
    assert sorted_tuples(valid_df.union(rejected_df)) == sorted_tuples(
        deliveries.select("delivery_id")
    )


def test_load_writes_facts_dimensions_and_totals_idempotently(spark, source, store):
    report = nightly.run_nightly_load(spark, source, store.root, MONDAY)
    assert report == nightly.LoadReport(epoch_seconds(MONDAY), 5, 4, 3, 1, 2, 2)
    assert sorted_tuples(
        store.read(model.FACT_TABLE).select("delivery_id", "is_on_time")
    ) == [(1, True), (2, True), (3, False)]
    assert tuples(
        store.read(nightly.LOAD_ERRORS_TABLE).select("delivery_id", "failed_columns")
    ) == [(4, "delivery_status")]
    row_counts = {
        "dim_vehicle": 4,
        "dim_driver": 0,
        "dim_route": 1,
        "dim_customer": 1,
        "dim_date": 365,
        model.CONTROL_TABLE: 1,
    }
    assert {table: store.read(table).count() for table in row_counts} == row_counts

    assert nightly.run_nightly_load(spark, source, store.root, MONDAY) == report
    assert store.version() == 0


def test_failed_load_commits_nothing_and_can_be_retried(
    spark, source, store, monkeypatch
):
    nightly.run_nightly_load(spark, source, store.root, MONDAY)
    add_file(source, "trips", [trip(5, 50)])
    add_file(source, "deliveries", [delivery(7, 5)])

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(nightly, "append_control_totals", raise_connection_error)
        nightly.run_nightly_load(spark, source, store.root, TUESDAY)
    assert (
        store.read(model.FACT_TABLE).count(),
        store.read("dim_vehicle").count(),
    ) == (3, 4)

    assert (
        nightly.run_nightly_load(spark, source, store.root, TUESDAY).records_loaded == 1
    )
    facts = store.read(model.FACT_TABLE).select(
        "delivery_id", "on_time_limit_minutes", "is_on_time"
    )
    assert sorted_tuples(facts) == [
        (1, 25, True),
        (2, 25, True),
        (3, 25, False),
        (7, 30, False),
    ]
    assert sorted_tuples(
        store.read(model.CONTROL_TABLE).select("total_deliveries", "total_revenue")
    ) == [(3, 75_000), (4, 100_000)]
    assert store.read("dim_vehicle").count() == 5


def test_facts_can_be_appended_without_deduplication_under_fixed_limit(
    spark, source, store
):
    options = nightly.LoadOptions(policy="thirty_minutes", skip_stored=False)
    for run_time in (MONDAY, TUESDAY):
        report = nightly.run_nightly_load(spark, source, store.root, run_time, options)
    assert (
        report.records_on_time,
        report.records_delayed,
        store.read(model.FACT_TABLE).count(),
    ) == (3, 1, 6)


def test_arrived_since_limits_load_to_recent_trips(spark, source, store):
    nightly.run_nightly_load(spark, source, store.root, MONDAY)
    add_file(source, "deliveries", [delivery(7, 1), delivery(8, 3)])
    recent_options = nightly.LoadOptions(arrived_since=at("2026-06-01 08:30"))
    report = nightly.run_nightly_load(
        spark, source, store.root, TUESDAY, recent_options
    )
    assert report == nightly.LoadReport(epoch_seconds(TUESDAY), 3, 3, 1, 1, 2, 1)
    assert sorted_tuples(store.read(model.FACT_TABLE).select("delivery_id")) == [
        (1,),
        (2,),
        (3,),
        (8,),
    ]

    wednesday = at("2026-06-10 02:00")
    no_match_options = nightly.LoadOptions(arrived_since=TUESDAY)
    assert (
        nightly.run_nightly_load(
            spark, source, store.root, wednesday, no_match_options
        ).records_extracted
        == 0
    )
    assert store.read(nightly.LOAD_ERRORS_TABLE).isEmpty()


@pytest.mark.parametrize(
    "last, errors",
    [(delivery(2, 1), 0), (delivery(None, 1), 1), (delivery(2, 1, status="é" * 21), 1)],
)
def test_source_is_scanned_for_schema_violations_only_if_any_exist(
    spark, source_of, store, monkeypatch, last, errors
):
    input_files, original_append = {}, Batch.append

    def spy_append(batch, table, df, **options):
        input_files[table] = df.inputFiles()
        return original_append(batch, table, df, **options)

    monkeypatch.setattr(Batch, "append", spy_append)
    source = source_of(
        trips=[trip(1, 10)], deliveries=[delivery(1, 1, status="é" * 20), last]
    )
    report = nightly.run_nightly_load(spark, source, store.root, MONDAY)
    assert (report.records_loaded, report.errors) == (2 - errors, errors)
    assert (
        store.read(nightly.LOAD_ERRORS_TABLE).count()
        == errors
        == bool(input_files[nightly.LOAD_ERRORS_TABLE])
    )


def test_incremental_load_shuffles_few_existing_deliveries_and_trips(
    spark, source_of, store, configure, monkeypatch
):
    source = source_of(
        trips=[trip(n, 10) for n in range(1020)],
        deliveries=[delivery(n, n) for n in range(1000)],
    )
    nightly.run_nightly_load(spark, source, store.root, MONDAY)
    add_file(source, "deliveries", [delivery(n, n) for n in range(1000, 1020)])
    shuffle_counts = {}
    original_save = DataFrameWriter.save

    def spy_save(writer: DataFrameWriter, path: str) -> None:
        original_save(writer, path)
        for table in ("pending", model.FACT_TABLE):
            if f"/{table}" in path:
                shuffle_counts[table] = count_plan_node_rows(
                    writer._df, "Exchange hashpartitioning", "shuffleRecordsWritten"
                )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    assert (
        nightly.run_nightly_load(spark, source, store.root, TUESDAY).records_loaded
        == 20
    )
    assert (
        20 <= shuffle_counts["pending"] < 200
        and 20 <= shuffle_counts[model.FACT_TABLE] < 200
    )


@pytest.mark.parametrize("most_words", [1, membership.MOST_WORDS])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    frame, monkeypatch, most_words
):
    monkeypatch.setattr(membership, "MOST_WORDS", most_words)
    ids = [None, 0, 2**63 - 1, -(2**63), *(n * 7**18 for n in range(-500, 500))]
    df = frame("place int, id bigint", enumerate(ids * 2))
    for known_ids in ([], ids[::2], ids[1::2], ids):
        known_df = frame("id bigint", [(key,) for key in known_ids])
        expected = df.join(known_df, "id", "left_anti").select(df.columns)
        assert sorted_tuples(
            membership.anti_join_known(df, known_df, "id")
        ) == sorted_tuples(expected)


def test_unknown_policy_raises_value_error(spark):
    with pytest.raises(ValueError, match="six_hours"):
        on_time_limit(spark.range(1), "lenient")


def test_staging_deduplicates_payloads_and_quarantines_malformed_json(
    spark, source_of, store
):
    # The truncated payload is synthetic test data.
    events = [
        (1, MONDAY, MONDAY, "eta", '{"deep": {"list": [1, "ñ"]}}'),
        (2, MONDAY, MONDAY, None, '{"cut'),
    ]
    source = source_of(app_events=events * 2)
    staging.stage_payloads(spark, source, store.root, MONDAY)
    add_file(source, "app_events", [*events, (3, MONDAY, MONDAY, "eta", "null")])
    loaded = staging.stage_payloads(spark, source, store.root, TUESDAY)

    staged_df = loaded.read(model.STAGING_TABLE).selectExpr(
        "event_id", "to_json(raw_data)", "load_timestamp"
    )
    assert sorted_tuples(staged_df) == [
        (1, '{"deep":{"list":[1,"ñ"]}}', MONDAY),
        (3, "null", TUESDAY),
    ]
    assert tuples(loaded.read(staging.UNREADABLE_TABLE)) == [(2, '{"cut', MONDAY)]


def test_staging_skips_events_received_before_cutoff(spark, source_of, store):
    source = source_of(
        app_events=[(1, MONDAY, MONDAY, "eta", "1"), (2, MONDAY, TUESDAY, "eta", "2")]
    )
    loaded = staging.stage_payloads(
        spark, source, store.root, TUESDAY, received_since=TUESDAY
    )
    assert tuples(loaded.read(model.STAGING_TABLE).select("event_id")) == [(2,)]


def test_conformed_load_applies_defaults_and_preserves_rejected_records(
    spark, source_of, store
):
    source = source_of(
        vehicles=[(1, "AAA100"), (2, "P" * 21)], deliveries=[delivery(1, 1)]
    )
    loaded = staging.load_conformed(spark, source, store.root, MONDAY)
    assert tuples(
        loaded.read("dim_vehicle").select("vehicle_key", "is_current", "age_months")
    ) == [(1, True, None)]
    assert tuples(
        loaded.read(model.STAGING_DELIVERIES_TABLE).select(
            "load_timestamp", "is_damaged"
        )
    ) == [(MONDAY, None)]
    [(table, row_id, failed_columns, record)] = tuples(
        loaded.read(staging.REJECTS_TABLE)
    )
    assert (table, row_id, failed_columns) == (
        "vehicles",
        2,
        "license_plate",
    ) and "P" * 21 in record


def test_on_time_policies_use_rounded_minutes_and_delivery_level_median(
    spark, source_of
):
    end_times = "08:30:00.3", "08:30:00.9", "14:00", "14:01"
    trips = [
        (n, None, None, None, "2026-06-01 08:00", f"2026-06-01 {end}")
        for n, end in enumerate(end_times)
    ]
    source = source_of(
        trips=trips,
        deliveries=[
            delivery(n, trip_id) for n, trip_id in enumerate([0, 1, 2, 3, 3, 3])
        ],
    )
    assert sorted_tuples(queries.compare_on_time_policies(spark, source)) == [
        ("median", 360.5, 3, 3),
        ("six_hours", 360, 3, 3),
        ("thirty_minutes", 30, 1, 5),
    ]
