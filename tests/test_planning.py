import math
from collections import Counter
from datetime import timedelta

import pytest

from roadledger.defaults import TODAY
from roadledger.plans.planning import queries
from roadledger.plans.planning.assignments import HOURLY_WEIGHTS
from tests.support import at, make_numbered_rows, sorted_tuples, tuples


def assert_count_close(count: int, expected: float) -> None:
    assert abs(count - expected) <= 4.5 * math.sqrt(expected)


def test_dispatch_hours_follow_hourly_weights(spark, source_of):
    statuses = ["pending"] * 11_600 + ["Pending", None]
    source = source_of(
        deliveries=[
            {"delivery_id": n, "delivery_status": status}
            for n, status in enumerate(statuses)
        ]
    )
    hour_counts = Counter(
        hour for _, _, hour in tuples(queries.dispatch_hour_assignment(spark, source))
    )
    assert (
        sum(HOURLY_WEIGHTS) == 116
        and hour_counts.total() == 11_600
        and len(hour_counts) == 24
    )
    for hour, weight in enumerate(HOURLY_WEIGHTS):
        assert_count_close(hour_counts[hour], 100 * weight)


def test_inspection_dates_are_uniform_over_ninety_days(spark, source_of):
    source = source_of(vehicles=[(n << 40,) for n in range(9000)])
    day_counts = Counter(
        day for _, _, day in tuples(queries.inspection_date_assignment(spark, source))
    )
    assert day_counts.keys() == {TODAY + timedelta(days=offset) for offset in range(90)}
    for count in day_counts.values():
        assert_count_close(count, 100)


def test_standby_crews_are_active_and_sampled_independently(spark, source_of):
    statuses = ["active", "Active", "active", None]
    source = source_of(
        trips=[
            {"trip_id": n, "status": "in_progress" if n else "completed"}
            for n in range(2001)
        ],
        vehicles=[
            {"vehicle_id": n, "status": status} for n, status in enumerate(statuses)
        ],
        drivers=[
            {"driver_id": n, "status": status} for n, status in enumerate(statuses)
        ],
    )
    crew_counts = Counter(
        row[2:] for row in tuples(queries.standby_crew_assignment(spark, source))
    )
    assert (
        crew_counts.keys() == {(0, 0), (0, 2), (2, 0), (2, 2)}
        and crew_counts.total() == 2000
    )
    for count in crew_counts.values():
        assert_count_close(count, 500)


@pytest.mark.parametrize(
    "query",
    [
        queries.dispatch_hour_assignment,
        queries.standby_crew_assignment,
        queries.maintenance_plan,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, awkward, awkward_tables, source_of, configure, query
):
    expected = sorted_tuples(query(spark, awkward))
    configure({"spark.sql.shuffle.partitions": "3"})
    reversed_source = source_of(
        **{name: rows[::-1] for name, rows in awkward_tables.items()}
    )
    assert expected and sorted_tuples(query(spark, reversed_source)) == expected


def test_maintenance_is_spread_over_usage_period_and_priced_by_type(spark, source_of):
    departures = (
        [(1, "2026-04-01")]
        + [(1, "2026-01-01")] * 44
        + [(2, "2026-01-01"), (2, "2026-04-01"), (3, None)]
    )
    history = [
        (1, 9, "2025-01-01", "Oil", None, 100, "2025-01-31"),
        (2, 9, "2025-01-01", "Oil", None, 0.01, "2025-02-01"),
    ]
    source = source_of(
        vehicles=[(1,), (2,), (3,), (4,)],
        trips=[
            (n, vehicle, None, None, day) for n, (vehicle, day) in enumerate(departures)
        ],
        maintenance=[*history, (3, 9, None, "Oil"), (4, 9, None, None, None, 7)],
    )
    plan = sorted_tuples(queries.maintenance_plan(spark, source))
    assert [(vehicle, str(day)) for vehicle, _, _, day, *_ in plan] == [
        (1, "2026-01-31"),
        (1, "2026-03-02"),
        (2, "2026-02-15"),
    ]
    assert {
        (service_type, cost, (due - day).days)
        for _, _, _, day, service_type, cost, due in plan
    } == {("Oil", 50.005, 30)}


def test_daily_peak_includes_overnight_trips_and_excludes_arrival_instant(
    spark, source_of
):
    intervals = [
        ("01 22:00", "02 03:00"),
        ("01 23:00", "02 04:00"),
        ("02 04:00", "02 05:00"),
        ("02 23:00", "03 00:00"),
    ]
    trips = [
        (n, None, None, None, *(f"2026-06-{day_time}" for day_time in bounds))
        for n, bounds in enumerate(intervals)
    ]
    assert [
        row[1:]
        for row in sorted_tuples(
            queries.daily_fleet_peaks(spark, source_of(trips=trips))
        )
    ] == [
        (2, 2, at("2026-06-01 23:00")),
        (2, 2, at("2026-06-02 00:00")),
    ]


def test_daily_peak_counts_multi_day_and_in_progress_trips_but_not_abandoned_trips(
    spark, source_of
):
    intervals = [
        ("06-01 09:00", "06-04 09:00", "completed"),
        ("06-02 09:00", "06-02 10:00", "cancelled"),
        ("06-28 23:59", None, "in_progress"),
        ("06-29 00:00", None, "IN_PROGRESS"),
        ("06-30 18:00", None, "in_progress"),
        ("06-30 19:00", None, "completed"),
    ]
    trips = [
        (
            n,
            None,
            None,
            None,
            f"2026-{start}",
            end and f"2026-{end}",
            None,
            None,
            status,
        )
        for n, (start, end, status) in enumerate(intervals)
    ]
    peaks = sorted_tuples(queries.daily_fleet_peaks(spark, source_of(trips=trips)))
    assert [(day.day, departures, peak) for day, departures, peak, _ in peaks] == [
        (1, 1, 1),
        (2, 0, 1),
        (3, 0, 1),
        (4, 0, 1),
        (29, 1, 1),
        (30, 1, 2),
    ]


def test_outcome_bands_classify_boundary_values(spark, source_of):
    due = at("2026-06-30 23:00")
    epsilon = timedelta(microseconds=1)
    delays = [
        timedelta(minutes=m) + sign * epsilon
        for m, sign in [(-30, -1), (30, 1), (60, -1), (180, 1)]
    ]
    delays += [timedelta(minutes=m) for m in (-30, 30, 60, 180)]
    rows = [(due, due + delay, "delivered", True) for delay in delays]
    columns = "delivery_id scheduled_datetime delivered_datetime delivery_status recipient_signature"
    source = source_of(
        deliveries=make_numbered_rows(
            columns, *rows, (None, due, "delivered", None), (None, due, None, False)
        )
    )
    assert [
        row[1:] for row in sorted_tuples(queries.delivery_outcome_bands(spark, source))
    ] == [
        ("undelivered", 1, 0, 0.5),
        ("untimed", 1, 0, 0.5),
        ("early", 1, 1, 0.125),
        ("late", 2, 2, 0.25),
        ("on_time", 2, 2, 0.25),
        ("slightly_late", 2, 2, 0.25),
        ("very_late", 1, 1, 0.125),
    ]


def test_reissued_plates_skip_those_in_use(spark, source_of):
    source = source_of(
        vehicles=list(enumerate(["AAA101", None, "AAA101", "", "aaa100", "AAA103"], 1))
    )
    assert sorted_tuples(queries.license_plate_reissue(spark, source)) == [
        (2, "missing", None, "AAA100"),
        (3, "duplicate", "AAA101", "AAA102"),
        (4, "missing", "", "AAA104"),
    ]
