"""Boundary-case tests for the insight queries, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from roadledger.plans.insights import queries
from tests.support import make_numbered_rows, sorted_tuples

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


def test_margin_rollup_groups_by_arrival_month_and_allocates_cost_to_invalid_deliveries(
    spark, source_of
):
    trip_rows = (1, "2026-05-31 23:00", "2026-06-01"), (
        9,
        "2026-05-31",
        "2026-05-31 23:59",
    )
    source = source_of(
        routes=make_numbered_rows("route_id destination_city", ["Alba"]),
        trips=make_numbered_rows(
            "trip_id route_id departure_datetime arrival_datetime", *trip_rows
        ),
        deliveries=make_numbered_rows(
            "delivery_id trip_id package_weight_kg", (1, 10), (1, 10_000), (2, 0.1)
        ),
    )
    june_metrics = (1, 25_000, 27_000, -2000)
    may_metrics = (1, 20_050, 51_500, -31_450)
    assert sorted_tuples(queries.revenue_margin_rollup(spark, source)) == [
        ("city", None, None, *may_metrics),
        ("city", None, "Alba", *june_metrics),
        ("month", MAY, None, *may_metrics),
        ("month", JUNE, None, *june_metrics),
        ("month_city", MAY, None, *may_metrics),
        ("month_city", JUNE, "Alba", *june_metrics),
        ("total", None, None, 2, 45_050, 78_500, -33_450),
    ]


def test_fleet_cost_uses_age_in_full_years_without_double_counting(spark, source_of):
    source = source_of(
        vehicles=make_numbered_rows(
            "vehicle_id acquisition_date",
            ["2025-07-01"],
            ["2025-07-02"],
            ["2026-07-02"],
        ),
        routes=make_numbered_rows("route_id distance_km toll_cost", (100, 300)),
        trips=make_numbered_rows(
            "trip_id vehicle_id route_id fuel_consumed_liters",
            (1, 1, 1),
            (1, 1, None),
            (1, 9, 1),
        ),
        maintenance=make_numbered_rows(
            "maintenance_id vehicle_id cost", (1, 500), (1, -100), (2, 70)
        ),
    )
    assert [
        row[1:] for row in sorted_tuples(queries.fleet_cost_by_age(spark, source))
    ] == [
        (None, 1, 0, 0, 0, 0, None),
        (0, 1, 0, 0, 0, 70, None),
        (1, 1, 200, 10_000, 600, 400, 55),
    ]


def test_duration_equal_to_estimate_is_not_an_overrun(spark, source_of):
    arrivals = (
        (1, "08:00"),
        (1, "08:30"),
        (1, "09:00"),
        (1, "10:00"),
        (1, "10:30"),
        (2, "08:10"),
    )
    trip_rows = (
        (route_id, "2026-06-01 08:00", f"2026-06-01 {arrival_time}")
        for route_id, arrival_time in arrivals
    )
    source = source_of(
        routes=make_numbered_rows("route_id estimated_duration_hours", [1], [0]),
        trips=make_numbered_rows(
            "trip_id route_id departure_datetime arrival_datetime", *trip_rows
        ),
    )
    assert sorted_tuples(queries.route_duration_vs_estimate(spark, source)) == [
        (1, 4, 90, 90, pytest.approx(141), 60, 2, 37.5),
        (2, 1, 10, 10, 10, None, None, None),
    ]


def test_scorecard_rolling_window_uses_calendar_months_not_rows(spark, source_of):
    trip_rows = (
        (1, 1, f"2026-{day}", fuel, "completed")
        for day, fuel in [("03-31", 10), ("05-01", 0), ("06-01", 30)]
    )
    outcomes = (
        (1, "13:00", True),
        (2, "12:30", None),
        (3, "12:31", True),
        (3, "12:00", True),
        (3, "12:00", False),
    )
    delivery_rows = (
        (trip_id, "2026-06-02 12:00", f"2026-06-02 {time}", signed)
        for trip_id, time, signed in outcomes
    )
    source = source_of(
        drivers=[(1,)],
        routes=make_numbered_rows("route_id distance_km", [100]),
        trips=make_numbered_rows(
            "trip_id driver_id route_id departure_datetime fuel_consumed_liters status",
            *trip_rows,
        ),
        deliveries=make_numbered_rows(
            "delivery_id trip_id scheduled_datetime delivered_datetime recipient_signature",
            *delivery_rows,
        ),
    )
    assert [
        row[1:]
        for row in sorted_tuples(queries.driver_monthly_scorecard(spark, source))
    ] == [
        (date(2026, 3, 1), 1, 0.1, 1, 1, 1, 1),
        (MAY, 1, None, 1, 0, 0, 0.5),
        (JUNE, 1, 0.3, 3, 1, 2, 0.25),
    ]


def test_fuel_outlier_requires_five_peers_and_over_150_percent_of_median(
    spark, source_of
):
    rows = [(1, 1, liters) for liters in (10, 10, 10, 15, 15.01)] + [
        (1, 2, liters) for liters in (0, 10, 10, 10, 99)
    ]
    trips = make_numbered_rows(
        "trip_id vehicle_id route_id fuel_consumed_liters", *rows
    )
    outliers_df = queries.fuel_outlier_trips(
        spark, source_of(vehicles=[(1, None, "Van")], trips=trips)
    )
    assert sorted_tuples(outliers_df) == [
        (5, 1, None, 1, Decimal("15.01"), 5, 10, pytest.approx(5.01))
    ]


def test_overdue_check_uses_latest_service_as_of_departure(spark, source_of):
    services = (
        (1, "2026-01-01", "2026-01-05"),
        (1, "2026-01-01", "2026-05-31"),
        (1, "2026-06-10", None),
    )
    departures = "2025-12-31", "2026-05-31 23:59", "2026-06-01", "2026-06-10"
    source = source_of(
        maintenance=make_numbered_rows(
            "maintenance_id vehicle_id maintenance_date next_maintenance_date",
            *services,
        ),
        trips=make_numbered_rows(
            "trip_id vehicle_id departure_datetime",
            *((1, departure) for departure in departures),
        ),
    )
    assert sorted_tuples(queries.trips_past_service_due(spark, source)) == [
        (3, 1, JUNE, 2, date(2026, 5, 31), 1)
    ]


def test_cohorts_count_distinct_customers_per_calendar_month(spark, source_of):
    activity = (
        ("Ana", "05-31"),
        ("Ana", "06-01"),
        ("Ana", "06-02"),
        ("ana", "05-01"),
        ("Bo", "06-30"),
        ("", "05-01"),
    )
    delivered = ((name, f"2026-{day}", "delivered") for name, day in activity)
    failed = "Bo", "2026-01-01", "failed"
    deliveries = make_numbered_rows(
        "delivery_id customer_name delivered_datetime delivery_status",
        *delivered,
        failed,
    )
    source = source_of(deliveries=deliveries, customer_types=[("Bo", None)])
    assert sorted_tuples(queries.customer_retention_cohorts(spark, source)) == [
        (None, JUNE, 0, 1, 1, 1),
        ("Individual", MAY, 0, 2, 2, 1),
        ("Individual", MAY, 1, 1, 2, 0.5),
    ]


def test_customers_with_equal_revenue_share_rank_and_cumulative_share(spark, source_of):
    orders = ("Ana", 10), ("Ana", 10), ("Bo", 60), (None, 110), ("Cy", 10), ("Cy", 0)
    deliveries = make_numbered_rows(
        "delivery_id trip_id customer_name package_weight_kg",
        *((1, *order) for order in orders),
    )
    source = source_of(
        trips=[(1, None, None, None, "2026-06-01", "2026-06-01")], deliveries=deliveries
    )
    assert sorted_tuples(queries.customer_revenue_ranking(spark, source)) == [
        ("Ana", 2, 50_000, 2, 0.875),
        ("Bo", 1, 50_000, 2, 0.875),
        ("Consumidor Final", 1, 75_000, 1, 0.375),
        ("Cy", 1, 25_000, 4, 1),
    ]
