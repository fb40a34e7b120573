"""Test report queries against hand-calculated results, and test the publishing job."""

from datetime import date
from decimal import Decimal

from roadledger.defaults import TODAY
from roadledger.plans.reports import publish, queries
from roadledger.statements import statement
from tests.support import make_numbered_rows, run_sql, sorted_tuples, tuples


def test_expiring_licenses_cutoff_includes_day_sixty(spark, source_of):
    expiries = ["2026-08-31", "2026-08-30", "2026-06-30", None]
    source = source_of(
        drivers=[
            {"driver_id": n, "license_expiry": day} for n, day in enumerate(expiries)
        ]
    )
    assert tuples(queries.expiring_licenses(spark, source).select("driver_id")) == [
        (2,),
        (1,),
    ]


def test_legacy_and_corrected_maintenance_cost(spark, source_of):
    source = source_of(
        vehicles=[(1,), (2,)],
        routes=[{"route_id": 1, "distance_km": 50}],
        trips=[
            {"trip_id": n, "vehicle_id": 1, "route_id": 1, "total_weight_kg": kg}
            for n, kg in enumerate([10, 10, 20])
        ],
        maintenance=[
            {"maintenance_id": n, "vehicle_id": n // 2 + 1, "cost": cost}
            for n, cost in enumerate([100, 200, 100])
        ],
    )
    assert tuples(queries.maintenance_cost_per_km(spark, source)) == [
        (2, None, 100, 0, None),
        (1, None, 900, 30, 18),
    ]
    corrected_df = queries.maintenance_cost_per_km_corrected(spark, source)
    assert tuples(corrected_df) == [
        (2, None, 100, 0, 0, None),
        (1, None, 300, 40, 150, 2),
    ]


def test_legacy_and_corrected_efficiency_rank(spark, source_of):
    trips = [
        (n, None, n, 1, None, None, liters, None, "completed")
        for n, liters in enumerate([20, 10, 0, 10])
    ]
    source = source_of(
        drivers=[(n,) for n in range(5)],
        routes=[{"route_id": 1, "distance_km": 50}],
        trips=trips,
    )

    def collect_ranks(query) -> dict[int, int]:
        return dict(tuples(query(spark, source).select("driver_id", "efficiency_rank")))

    assert collect_ranks(queries.driver_efficiency_rank) == {0: 1, 1: 1, 2: 4, 3: 1}
    assert collect_ranks(queries.driver_efficiency_rank_corrected) == {0: 3, 1: 1, 3: 1}


def test_late_december_is_grouped_with_week_one_unless_iso_years_are_used(
    spark, source_of
):
    source = source_of(
        trips=[
            {"trip_id": n, "departure_datetime": day}
            for n, day in enumerate(["2024-01-02", "2024-12-30"])
        ]
    )
    assert tuples(queries.weekly_trip_trend(spark, source)) == [
        (2024, 1, 2, None, None)
    ]
    assert tuples(queries.weekly_trip_trend_iso(spark, source)) == [
        (2024, 1, 1, None, 1, None),
        (2025, 1, 1, 1, None, 0),
    ]


def test_rerun_overwrites_only_reports_for_same_date(
    spark, awkward, source_of, tmp_path
):
    output = str(tmp_path)
    single_van_source = source_of(vehicles=[(1, None, "Van")])
    other_day = date(2026, 6, 30)
    for source, day in (
        (single_van_source, other_day),
        (single_van_source, TODAY),
        (awkward, TODAY),
    ):
        publish.publish_reports(spark, source, output, day)

    assert tuples(
        publish.get_report_store(spark, output, other_day).read("fleet_composition")
    ) == [("Van", 1)]
    snapshot = publish.get_report_store(spark, output, TODAY).snapshot()
    assert len(snapshot.tables) == 12
    for report in snapshot.tables:
        expected = run_sql(awkward, statement(report))
        assert sorted_tuples(snapshot.read(report)) == sorted_tuples(expected)
        assert snapshot.count(report) == expected.num_rows


def test_workload_counts_exact_statuses_and_keeps_idle_drivers(spark, source_of):
    source = source_of(
        drivers=make_numbered_rows(
            "driver_id status", ["active"], ["active"], ["Active"], ["active"]
        ),
        trips=make_numbered_rows(
            "trip_id driver_id status",
            *[(2, "completed")] * 2,
            (1, "completed "),
            (3, "completed"),
        ),
    )
    assert [
        (row[0], row[-1]) for row in tuples(queries.driver_workload(spark, source))
    ] == [(2, 2), (1, 0), (4, 0)]


def test_deliveries_per_trip_filters_from_year_start_and_rounds_half_up(
    spark, source_of
):
    departures = [
        *[(1, "2026-01-01")] * 9,
        (1, "2025-12-31 23:59:59"),
        (2, "2027-01-01"),
        (3, None),
    ]
    source = source_of(
        drivers=[(1,), (2,), (3,)],
        trips=make_numbered_rows("trip_id driver_id departure_datetime", *departures),
        deliveries=list(enumerate([1, *range(1, 9), 10, 10, 11, 11, 12])),
    )
    averages = queries.deliveries_per_trip_by_driver(spark, source).select(
        "driver_id", "avg_deliveries"
    )
    assert tuples(averages) == [(2, 2), (1, Decimal("1.13"))]


def test_trip_with_null_fuel_counts_toward_total_distance(spark, source_of):
    source = source_of(
        routes=make_numbered_rows("route_id distance_km", [100], [0], [100], [100]),
        trips=make_numbered_rows(
            "trip_id route_id fuel_consumed_liters",
            (1, 20.01),
            (1, None),
            (2, 5),
            (3, None),
        ),
    )
    result = queries.route_fuel_per_km(spark, source).select(
        "route_id", "liters_per_km", "trips"
    )
    assert tuples(result) == [(2, None, 1), (3, None, 1), (1, Decimal("0.1001"), 2)]


WEEKEND_TRIPS = make_numbered_rows(
    "trip_id departure_datetime", ["2026-06-07 23:59:59"], ["2026-06-08"], [None]
)


def test_undelivered_counts_non_null_statuses_other_than_delivered(spark, source_of):
    statuses = (
        (1, "Delivered"),
        (1, "failed"),
        (1, None),
        (2, "delivered"),
        (2, ""),
        (3, "pending"),
        (9, "failed"),
    )
    source = source_of(
        trips=WEEKEND_TRIPS,
        deliveries=make_numbered_rows("delivery_id trip_id delivery_status", *statuses),
    )
    result = queries.undelivered_by_weekday(spark, source)
    assert tuples(result) == [(1, "Monday", 1), (7, "Sunday", 2), (None, None, 1)]


def test_exactly_thirty_minutes_is_not_late(spark, source_of):
    delivery_times = (
        (1, "12:30:00.000001"),
        (1, "12:30"),
        (1, None),
        (2, "09:00"),
        (3, "18:00"),
    )
    rows = (
        (trip_id, "2026-06-09 12:00", time and f"2026-06-09 {time}")
        for trip_id, time in delivery_times
    )
    deliveries = make_numbered_rows(
        "delivery_id trip_id scheduled_datetime delivered_datetime", *rows
    )
    result = queries.late_by_weekday(
        spark, source_of(trips=WEEKEND_TRIPS, deliveries=deliveries)
    )
    assert tuples(result) == [(1, "Monday", 1, 0, 0), (7, "Sunday", 2, 1, 0.5)]


def test_heatmap_rolls_over_from_sunday_to_monday_at_midnight(spark, source_of):
    rows = [
        (time, "delivered")
        for time in ("2026-06-07 23:59:59", "2026-06-08", "2026-06-15 00:59", None)
    ]
    deliveries = make_numbered_rows(
        "delivery_id delivered_datetime delivery_status",
        *rows,
        ("2026-06-09 05:00", "Delivered"),
    )
    assert tuples(
        queries.delivery_heatmap(spark, source_of(deliveries=deliveries))
    ) == [
        (0, 2, 0, 0, 0, 0, 0, 0),
        (23, 0, 0, 0, 0, 0, 0, 1),
    ]
