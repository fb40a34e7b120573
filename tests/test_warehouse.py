from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, count_if

from roadledger.defaults import RUN_TIME
from roadledger.operators.versions import MIN_VALID_FROM
from roadledger.plans.etl import nightly
from roadledger.plans.warehouse import (
    calendars,
    changes,
    model,
    queries,
    refresh,
    star,
    views,
)
from roadledger.sources.store import Store
from roadledger.sources.tables import read_table, read_tables, write_table
from roadledger.statements import statement
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    make_numbered_rows,
    sorted_tuples,
    tuples,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    return star.build_star(
        spark, awkward, str(tmp_path_factory.mktemp("star")), RUN_TIME
    )


@pytest.mark.parametrize(
    "view, stated_as",
    [
        (views.SALES_VIEW, "sales_deliveries_view"),
        (views.OPERATIONS_VIEW, "operations_deliveries_view"),
    ],
)
def test_role_views_match_reference_sql(spark, awkward, built, view, stated_as):
    views.register_warehouse_views(built)
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {view}"), awkward, statement(stated_as)
    )


def test_star_rebuild_is_idempotent(spark, awkward, built):
    rebuilt = star.build_star(
        spark, awkward, built.store.root, RUN_TIME + timedelta(hours=1)
    )
    for table in {model.FACT_TABLE, *model.FOREIGN_KEYS.values()}:
        before_df, after_df = (
            snapshot.read(table).drop("etl_batch_id", "etl_timestamp")
            for snapshot in (built, rebuilt)
        )
        assert sorted_tuples(before_df) == sorted_tuples(after_df)
    assert (
        star.build_star(spark, awkward, built.store.root, RUN_TIME).version
        == rebuilt.version
    )


def test_nightly_load_adds_no_rows_after_full_build(spark, awkward, built):
    assert (
        nightly.run_nightly_load(
            spark, awkward, built.store.root, RUN_TIME + timedelta(hours=1)
        ).records_loaded
        == 0
    )
    assert built.store.snapshot().count("dim_customer") == built.count("dim_customer")


def test_star_with_orphaned_foreign_keys_is_not_committed(
    spark, awkward, store, monkeypatch
):
    single_date_df = calendars.generate_date_range(
        spark, date(2026, 3, 8), date(2026, 3, 8)
    )
    monkeypatch.setattr(calendars, "days_of_trip_years", lambda trips: single_date_df)
    with pytest.raises(star.KeyIntegrityError, match="date_key"):
        star.build_star(spark, awkward, store.root, RUN_TIME)
    assert store.version() == -1


def test_customer_keys_are_stable_when_rows_are_added(
    spark, awkward, awkward_tables, source_of
):
    subset_source = source_of(deliveries=awkward_tables["deliveries"][:100:-3])
    subset_keys, all_keys = (
        dict(
            tuples(
                queries.dim_customer_build(spark, source).select(
                    "customer_name", "customer_key"
                )
            )
        )
        for source in (subset_source, awkward)
    )
    assert subset_keys.items() < all_keys.items() and len(
        set(all_keys.values()) - {None}
    ) == len(all_keys)


def test_calendar_parameters(spark):
    dates_df = calendars.generate_date_range(
        spark, date(2025, 4, 18), date(2026, 4, 18)
    )
    dim_date_df = calendars.dim_date(
        dates_df,
        {date(2025, 4, 18): "Good Friday", (7, 20): "Independence"},
        fiscal_start_month=1,
    )
    assert sorted_tuples(
        dim_date_df.filter("is_holiday").select("date_key", "holiday_name")
    ) == [
        (20250418, "Good Friday"),
        (20250720, "Independence"),
    ]
    assert dim_date_df.filter(
        "fiscal_year != year OR fiscal_quarter != quarter"
    ).isEmpty()
    assert calendars.dim_date(dates_df, {}).filter("is_holiday").isEmpty()

    dim_time_df = calendars.dim_time(
        spark, shifts={"day": 7, "night": 19}, business_hours=range(9, 10)
    )
    assert sorted_tuples(
        dim_time_df.groupBy("shift").agg(count("*"), count_if("is_business_hour"))
    ) == [
        ("day", 720, 60),
        ("night", 720, 0),
    ]


def make_status_update(
    update_id: int, received_at: str, effective_date: str, status: str
) -> dict:
    return {
        "update_id": update_id,
        "received_at": received_at,
        "effective_date": effective_date,
        "driver_id": 1,
        "driver": {"status": status},
    }


def test_backdated_change_turns_noop_update_into_new_version(spark, source_of, store):
    source = source_of(
        drivers=[{"driver_id": 1, "status": "active"}],
        fleet_updates=[make_status_update(1, "2026-03-01", "2026-03-01", "active")],
        trips=[
            (n, None, 1, None, day, day)
            for n, day in enumerate(["1850-01-01", "2026-02-01", "2026-03-01"])
        ],
        deliveries=[
            {"delivery_id": n, "trip_id": n, "package_weight_kg": 1} for n in range(3)
        ],
    )
    assert (
        changes.merge_fleet_updates(spark, source, store.root, at("2026-04-01")).count(
            changes.DRIVER_HISTORY_TABLE
        )
        == 1
    )

    add_file(
        source,
        "fleet_updates",
        [make_status_update(2, "2026-04-02", "2026-02-01", "inactive")],
    )
    merged_snapshot = changes.merge_fleet_updates(
        spark, source, store.root, RUN_TIME, received_since=at("2026-04-01")
    )
    history_df = merged_snapshot.read(changes.DRIVER_HISTORY_TABLE)
    assert sorted_tuples(history_df.select("valid_from", "valid_to", "status")) == [
        (MIN_VALID_FROM, date(2026, 2, 1), "active"),
        (date(2026, 2, 1), date(2026, 3, 1), "inactive"),
        (date(2026, 3, 1), None, "active"),
    ]

    star_snapshot = star.build_star(spark, source, store.root, RUN_TIME)
    facts_df = star_snapshot.read(model.FACT_TABLE).join(
        star_snapshot.read("dim_driver"), "driver_key"
    )
    assert sorted_tuples(facts_df.select("delivery_id", "status")) == [
        (0, "active"),
        (1, "inactive"),
        (2, "active"),
    ]


def test_nightly_load_uses_existing_scd2_driver_versions(spark, source_of, store):
    source = source_of(
        drivers=[{"driver_id": 1, "status": "active"}],
        fleet_updates=[make_status_update(1, "2026-03-01", "2026-03-01", "inactive")],
    )
    changes.merge_fleet_updates(spark, source, store.root, RUN_TIME)
    star.build_star(spark, source, store.root, RUN_TIME)

    driver_dates = [(1, "2026-02-28"), (1, "2026-03-01"), (2, "2026-03-01")]
    add_file(
        source,
        "trips",
        [
            (n, None, driver_id, None, day, day)
            for n, (driver_id, day) in enumerate(driver_dates)
        ],
    )
    add_file(
        source,
        "deliveries",
        [{"delivery_id": n, "trip_id": n, "package_weight_kg": 1} for n in range(3)],
    )
    nightly.run_nightly_load(spark, source, store.root, RUN_TIME + timedelta(days=1))
    facts_df = store.read(model.FACT_TABLE).join(store.read("dim_driver"), "driver_key")
    assert sorted_tuples(facts_df.select("delivery_id", "status")) == [
        (0, "active"),
        (1, "inactive"),
        (2, "Activo"),
    ]
    assert store.snapshot().count("dim_driver") == 3


def test_dim_vehicle_reflects_merged_updates(spark, source_of, store):
    update = (1, "2026-06-01", "2026-06-01", 5, {"license_plate": "NEW200"})
    source = source_of(vehicles=[(5, "OLD100")], fleet_updates=[update])
    changes.merge_fleet_updates(spark, source, store.root, RUN_TIME)
    snapshot = star.build_star(spark, source, store.root, RUN_TIME)
    assert tuples(
        snapshot.read("dim_vehicle").select("vehicle_key", "license_plate")
    ) == [(5, "NEW200")]


def test_merges_are_idempotent_and_order_independent(spark, awkward, store):
    vehicles_df, drivers_df, updates_df = read_tables(
        spark, awkward, "vehicles", "drivers", "fleet_updates"
    )
    for predicate in ("update_id > 0", "update_id <= 0", "update_id > 0"):
        with store.begin() as batch:
            changes.insert_new_vehicles(batch, vehicles_df)
            changes.insert_new_drivers(batch, drivers_df)
            changes.merge_vehicles(batch, updates_df.filter(predicate))
            changes.merge_drivers(batch, updates_df.filter(predicate))

    history_rows = sorted_tuples(store.read(changes.DRIVER_HISTORY_TABLE))
    assert history_rows == sorted_tuples(changes.driver_history(drivers_df, updates_df))
    assert len({key for _, _, key, *_ in history_rows} - {None}) == len(history_rows)
    diff_df = changes.diff_vehicles(
        vehicles_df, store.read(changes.VEHICLE_MASTER_TABLE)
    )
    diff_df = diff_df.select(
        "vehicle_id", "vehicle_key", *changes.VEHICLE_ATTRIBUTES, "action"
    )
    assert_matches_sql(diff_df, awkward, statement("vehicle_scd1_merge"))


def test_driver_key_uniquely_identifies_driver_version(spark, awkward):
    driver_columns = ("driver_id", "status", "license_number", "license_expiry")
    versions = tuples(
        queries.fact_driver_version_lookup(spark, awkward)
        .select("driver_key", *driver_columns)
        .distinct()
    )
    keys = [key for key, *_ in versions if key is not None]
    assert len(keys) == len(set(keys)) > 12
    assert all(
        attributes == [None, None, None]
        for key, _, *attributes in versions
        if key is None
    )


def add_delivery(
    source: str, record_id: int, day: str, customer_name: str, member: int = 1
) -> None:
    add_file(
        source,
        "trips",
        [(record_id, member, member, 1, f"{day} 08:05", f"{day} 09:00")],
    )
    add_file(
        source, "deliveries", [(record_id, record_id, None, customer_name, None, 1)]
    )


def get_rows_visible_to_roles(
    spark, prefix: str = ""
) -> tuple[list[tuple], list[tuple]]:
    sales_df = spark.sql(
        f"SELECT customer_name, customer_type, year(full_date) FROM {prefix}{views.SALES_VIEW}"
    )
    operations_df = spark.sql(
        f"SELECT customer_name, license_plate, driver_name FROM {prefix}{views.OPERATIONS_VIEW}"
    )
    return sorted_tuples(sales_df), sorted_tuples(operations_df)


@pytest.fixture
def carrier(source_of) -> str:
    source = source_of(
        vehicles=[(1, "AAA100")],
        drivers=[(1, None, "Ana")],
        routes=[(1, "R1")],
        customer_types=[("Ministry", "Gobierno"), ("Shop", "Empresa")],
    )
    add_delivery(source, 1, "2026-06-01", "Bo")
    return source


def test_role_views_remain_correct_after_nightly_load(spark, carrier, store):
    star.build_star(spark, carrier, store.root, RUN_TIME)
    add_delivery(carrier, 2, "2026-07-01", "Ministry")
    add_delivery(carrier, 3, "2027-01-01", "Shop")
    nightly.run_nightly_load(spark, carrier, store.root, at("2027-01-02"))
    views.register_warehouse_views(store.snapshot())
    assert get_rows_visible_to_roles(spark) == (
        [("Bo", "Individual", 2026), ("Shop", "Empresa", 2027)],
        [(name, "AAA100", "Ana") for name in ("Bo", "Ministry", "Shop")],
    )
    assert tuples(
        store.read(model.FACT_TABLE).filter("delivery_id > 1").select("customer_key")
    ) == [(1,), (1,)]


def test_sales_view_excludes_named_customers_without_customer_types_table(
    spark, carrier, store, tmp_path
):
    add_delivery(carrier, 2, "2026-06-02", None)
    for table in ("trips", "deliveries"):
        write_table(read_table(spark, carrier, table), str(tmp_path / "bare"), table)
    nightly.run_nightly_load(spark, str(tmp_path / "bare"), store.root, RUN_TIME)
    views.register_warehouse_views(store.snapshot())
    assert get_rows_visible_to_roles(spark) == (
        [("Consumidor Final", "Individual", 2026)],
        [("Bo", None, None), ("Consumidor Final", None, None)],
    )


@pytest.mark.parametrize("merged_again", [True, False])
def test_star_includes_vehicles_and_drivers_added_after_merge(
    spark, carrier, store, merged_again
):
    initial_history_df = changes.merge_fleet_updates(
        spark, carrier, store.root, at("2026-06-02")
    ).read(changes.DRIVER_HISTORY_TABLE)
    add_file(carrier, "vehicles", [(2, "BBB200")])
    add_file(carrier, "drivers", [(2, None, "Cy")])
    add_delivery(carrier, 2, "2026-06-03", "Shop", member=2)
    if merged_again:
        changes.merge_fleet_updates(spark, carrier, store.root, at("2026-06-04"))
    snapshot = star.build_star(spark, carrier, store.root, RUN_TIME)
    facts_df = star.join_facts_to_dimensions(
        snapshot, vehicle_key=["vehicle_id"], driver_key=["driver_id"]
    )
    assert sorted_tuples(facts_df.select("vehicle_id", "driver_id")) == [(1, 1), (2, 2)]
    assert tuples(facts_df.filter("driver_id = 1").select("driver_key")) == tuples(
        initial_history_df.select("driver_key")
    )


def test_refresh_rewrites_only_folders_with_stale_foreign_keys(spark, carrier, store):
    def run_refresh(day: str) -> tuple[list[tuple], list[int]]:
        snapshot = refresh.refresh_star(spark, carrier, store.root, at(day))
        facts_df = star.join_facts_to_dimensions(
            snapshot, vehicle_key=["license_plate"], driver_key=["status"]
        )
        result_df = facts_df.selectExpr(
            "delivery_id", "day(etl_timestamp)", "license_plate", "status"
        )
        return sorted_tuples(result_df), [
            part.version for part in snapshot.parts(model.FACT_TABLE)
        ]

    add_delivery(carrier, 2, "2026-06-02", "Ministry", member=2)
    add_file(
        carrier,
        "vehicles",
        [
            {
                "vehicle_id": 2,
                "license_plate": "BBB200",
                "acquisition_date": "2026-06-03",
            }
        ],
    )
    assert run_refresh("2026-06-02") == ([(1, 2, "AAA100", None)], [0])
    assert run_refresh("2026-06-03") == (
        [(1, 2, "AAA100", None), (2, 3, None, None)],
        [0, 1],
    )
    assert run_refresh("2026-06-04") == (
        [(1, 2, "AAA100", None), (2, 3, "BBB200", None)],
        [0, 2],
    )

    add_file(
        carrier,
        "fleet_updates",
        [make_status_update(1, "2026-06-04", "2026-06-01", "inactive")],
    )
    assert (
        run_refresh("2026-06-05")
        == run_refresh("2026-06-05")
        == (
            [(1, 2, "AAA100", "inactive"), (2, 3, "BBB200", None)],
            [2, 3],
        )
    )
    assert sorted_tuples(store.read(model.CONTROL_TABLE).select("records_loaded")) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
    views.register_warehouse_views(store.snapshot())
    assert get_rows_visible_to_roles(spark)[0] == [("Bo", "Individual", 2026)]


def test_refresh_avoids_per_row_regex_and_prunes_unused_columns(
    spark, carrier, tmp_path, monkeypatch
):
    written_dfs = {}
    original_save = DataFrameWriter.save

    def spy_save(writer: DataFrameWriter, path: str) -> None:
        written_dfs[Path(path).name.rpartition("-")[0]] = writer._df
        original_save(writer, path)

    warehouse_path = str(tmp_path / "almacén central")
    first_snapshot = refresh.refresh_star(
        spark, carrier, warehouse_path, at("2026-06-02")
    )
    add_file(
        carrier,
        "fleet_updates",
        [make_status_update(1, "2026-06-02", "2026-06-01", "inactive")],
    )
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    second_snapshot = refresh.refresh_star(
        spark, carrier, warehouse_path, at("2026-06-03")
    )

    assert tuples(
        star.join_facts_to_dimensions(second_snapshot, driver_key=["status"]).select(
            "status"
        )
    ) == [("inactive",)]
    assert tuples(written_dfs["stored-trips"].select("folder")) == [
        (first_snapshot.parts(model.FACT_TABLE)[0].folder,)
    ]
    assert (
        "regexp"
        not in written_dfs["stored-trips"]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert not {"delivery_address", "tracking_number", "scheduled_datetime"} & set(
        written_dfs["pending"].columns
    )


def test_published_views_track_committed_loads_and_restore_from_ddl_script(
    spark, carrier, store
):
    views.publish(star.build_star(spark, carrier, store.root, RUN_TIME), "lasting")
    add_delivery(carrier, 2, "2027-01-01", "Shop")
    nightly.run_nightly_load(spark, carrier, store.root, at("2027-01-02"))
    add_delivery(carrier, 3, "2027-01-02", "Abandoned")
    nightly.stage_load(store.begin(), carrier, at("2027-01-03"), nightly.LoadOptions())

    expected = [("Bo", "Individual", 2026), ("Shop", "Empresa", 2027)]
    assert get_rows_visible_to_roles(spark.newSession(), "lasting.")[0] == expected
    script_path = Path(views.publish(store.snapshot(), "lasting"))
    assert sorted(script_path.parent.glob("*.sql"))[1:] == [script_path]

    spark.sql("DROP SCHEMA lasting CASCADE")
    analyst_session = spark.newSession()
    for ddl in script_path.read_text().split(";\n")[:-1]:
        analyst_session.sql(ddl)
    assert get_rows_visible_to_roles(analyst_session, "lasting.")[0] == expected


def test_driver_performance_category_thresholds_are_inclusive(spark, source_of):
    # Drivers 1, 2, 3 and 9 each have an on-time trip, a late trip and five deliveries (3, 2, 1 and 5 on time).
    trip_rows = (
        (driver_id, "2026-06-01", f"2026-06-01 {arrival}")
        for driver_id in (1, 2, 3, 9)
        for arrival in ("01:00", "09:00")
    )
    trip_ids = [
        2 * driver_index + 1 + (stop >= on_time_count)
        for driver_index, on_time_count in enumerate((3, 2, 1, 5))
        for stop in range(5)
    ]
    driver_rows = (
        (" Ana", "Paz", "2026-06-01"),
        (None, "Paz", "2026-06-02"),
        (None, None, "2026-07-02"),
        ("Bo", None, None),
    )
    source = source_of(
        drivers=make_numbered_rows(
            "driver_id first_name last_name hire_date", *driver_rows
        ),
        trips=make_numbered_rows(
            "trip_id driver_id departure_datetime arrival_datetime", *trip_rows
        ),
        deliveries=make_numbered_rows(
            "delivery_id trip_id package_weight_kg",
            *((trip_id, 1) for trip_id in trip_ids),
        ),
    )
    columns = (
        "driver_id",
        "full_name",
        "experience_months",
        "on_time_share",
        "performance_category",
    )
    assert sorted_tuples(queries.dim_driver_build(spark, source).select(*columns)) == [
        (1, " Ana Paz", 1, 0.6, "Alto"),
        (2, "Paz", 0, 0.4, "Medio"),
        (3, "", -1, 0.2, "Bajo"),
        (4, "Bo", None, None, None),
    ]


def test_route_classification_thresholds_are_inclusive(spark, source_of):
    route_rows = [("A", "A", 299.99, 0), ("A", "a", 300, 4.62), (None, None, 650, 10)]
    route_rows += [("A", "B", 700, 0), ("A", "B", None, 1)]
    columns = (
        "route_id origin_city destination_city distance_km estimated_duration_hours"
    )
    dim_route_df = queries.dim_route_build(
        spark, source_of(routes=make_numbered_rows(columns, *route_rows))
    )
    assert [row[-2:] for row in sorted_tuples(dim_route_df)] == [
        ("Fácil", "Urbana"),
        ("Medio", "Rural"),
        ("Medio", "Interurbana"),
        ("Difícil", None),
        (None, None),
    ]
