"""Test telemetry queries against hand-calculated results."""

import json
import math

from roadledger.plans.telemetry import queries
from roadledger.statements import statement
from tests.support import assert_matches_sql, at, make_numbered_rows, sorted_tuples

NOON = at("2026-06-01 12:00")


def ping(
    event_id: int,
    location,
    route: int | None = 1,
    speed: float | None = None,
    vehicle: int = 1,
) -> tuple:
    return event_id, NOON, NOON, vehicle, None, route, location, (3.0, 4.0), speed


def test_ping_eta_estimates(spark, source_of):
    pings = [
        ping(n, (0.0, 0.0), speed=speed)
        for n, speed in enumerate([None, 0.0, math.nan, 1e-9, math.inf])
    ]
    pings += [
        ping(5, (0.0, None)),
        ping(6, (None, None)),
        ping(7, (0.0, 0.0), vehicle=0),
    ]
    assert [
        row[2:]
        for row in sorted_tuples(
            queries.ping_eta_estimates(spark, source_of(gps_pings=pings * 2))
        )
    ] == [
        ("ok", 555, at("2026-06-01 21:15"), 555),
        *[("ok", 555, None, None)] * 3,
        ("ok", 555, NOON, 0),
        ("error", None, None, None),
        *[("invalid", None, None, None)] * 2,
    ]


def test_deviation_threshold_uses_unrounded_waypoint_distance(spark, source_of):
    source = source_of(
        routes_waypoints=[
            (1, [(0.0, 0.0), (1.0, 0.0)]),
            (2, []),
            (3, [(0.0, 0.0), None]),
        ],
        gps_pings=[
            ping(1, (0.04504, 0.0)),
            ping(2, (0.04505, 0.0)),
            ping(3, (0.5, 0.0)),
            ping(4, (0.5, None), route=2),
            ping(5, (0.0, 0.0), route=3),
            ping(6, (0.0, 0.0), route=4),
            ping(7, (0.0, 0.0), route=None),
        ],
    )
    assert [
        row[3:] for row in sorted_tuples(queries.route_deviation_check(spark, source))
    ] == [
        ("ok", 5.0, False),
        ("ok", 5.0, True),
        ("ok", 55.5, True),
        ("ok", math.inf, True),
        ("error", None, None),
        ("not_found", None, None),
        ("invalid", None, None),
    ]


def make_vehicle_pings(vehicle: int, *positions: tuple[str, float]) -> list[tuple]:
    """Build a vehicle's pings from (time, latitude) pairs, with the destination at latitude 3."""
    return [
        (
            vehicle * 100 + index,
            f"2026-06-01 {time}",
            NOON,
            vehicle,
            None,
            1,
            (lat, 4.0),
            (3.0, 4.0),
        )
        for index, (time, lat) in enumerate(positions)
    ]


def test_reports_only_plausible_arrivals_for_active_trips(spark, source_of):
    def make_trip(
        trip_id: int,
        vehicle: int,
        departure: str = "2026-06-01 08:00",
        status: str = "in_progress",
    ) -> tuple:
        return trip_id, vehicle, None, 1, departure, None, None, None, status

    arrival_track = ("09:00", 2.0), ("11:58", 3.05), ("12:00", 3.04), ("12:02", 3.0)
    cases = {
        "an older open trip, and a cancelled one that left later": (
            [
                make_trip(10, 1, "2026-05-20"),
                make_trip(1, 1),
                make_trip(11, 1, "2026-06-01 08:30", "cancelled"),
            ],
            make_vehicle_pings(1, *arrival_track),
        ),
        "closed": (
            [(2, 2, None, 1, "2026-06-01 08:00", "2026-06-01 12:05")],
            make_vehicle_pings(2, *arrival_track),
        ),
        "cancelled": (
            [make_trip(3, 3, status="Cancelled ")],
            make_vehicle_pings(3, *arrival_track),
        ),
        "stale": (
            [make_trip(4, 4, "2024-08-01")],
            make_vehicle_pings(4, *arrival_track),
        ),
        "never leaves": (
            [make_trip(5, 5)],
            make_vehicle_pings(5, ("08:02", 3.01), ("12:00", 3.0)),
        ),
        "starts near and returns": (
            [make_trip(6, 6)],
            make_vehicle_pings(6, ("08:02", 3.01), *arrival_track),
        ),
        "too fast, then just in time": (
            [make_trip(7, 7)],
            make_vehicle_pings(7, ("08:02", 2.0), ("09:59", 3.0), ("10:00", 3.0)),
        ),
    }
    trips, pings = (sum(rows, []) for rows in zip(*cases.values()))
    source = source_of(
        trips=trips,
        gps_pings=pings,
        routes=[{"route_id": 1, "estimated_duration_hours": 4}],
    )
    result_df = queries.unclosed_trip_arrivals(spark, source)
    assert sorted_tuples(result_df) == [
        (1, 1, 1, NOON),
        (6, 6, 1, NOON),
        (7, 7, 1, at("2026-06-01 10:00")),
    ]
    assert_matches_sql(result_df, source, statement("unclosed_trip_arrivals"))


def test_detour_includes_only_legs_with_both_endpoints_off_route(spark, source_of):
    positions = (
        ("08:00", 1.0),
        ("08:10", 1.5),
        ("08:40", 2.5),
        ("09:00", 3.0),
        ("09:01", 7.0),
    )
    source = source_of(
        trips=[(1, 1, 5, 1, "2026-06-01 08:00", "2026-06-01 09:00", 30)],
        routes=[{"route_id": 1, "estimated_duration_hours": 0.75}],
        routes_waypoints=[(1, [(1.0, 4.0), (3.0, 4.0)])],
        gps_pings=make_vehicle_pings(1, *positions) * 2,
    )
    assert sorted_tuples(queries.trip_detour_audit(spark, source)) == [
        (1, 5, 4, 2, 222, 111, 30, 15, 15)
    ]


def test_app_deviation_responses(spark, source_of):
    def make_app_event(event_id: int, **overrides) -> tuple:
        payload = {
            "vehicle_id": 1,
            "route_id": 1,
            "current_location": {"lat": 1, "lon": 0},
        } | overrides
        return event_id, NOON, NOON, "deviation", json.dumps(payload)

    events = [
        make_app_event(1),
        make_app_event(2, current_location={"lat": 0.04504, "lon": 0}),
        make_app_event(3, vehicle_id="1"),
    ]
    events += [
        make_app_event(4, vehicle_id=0),
        make_app_event(5, route_id="1"),
        make_app_event(6, current_location={"lat": 1}),
        make_app_event(7, route_id=9),
    ]
    source = source_of(app_events=events * 2, routes_waypoints=[(1, [(0.0, 0.0)])])
    result_df = queries.app_deviation_responses(spark, source).drop(
        "driver_id", "route_id", "is_deviated"
    )
    assert sorted_tuples(result_df) == [
        (1, 1, "ok", 111, True, 5),
        (2, 1, "ok", 5, False, 5),
        (3, None, "ok", 111, True, 5),
        (4, 0, "invalid", None, False, None),
        (5, 1, "error", None, False, None),
        (6, 1, "error", None, False, None),
        (7, 1, "not_found", None, False, None),
    ]


def test_status_reconciliation_respects_retention_window_and_reports_first_mismatch(
    spark, source_of
):
    base_row = "2026-03-23", "T", "delivered", NOON
    columns = "delivery_id scheduled_datetime tracking_number delivery_status delivered_datetime"
    deliveries = make_numbered_rows(
        columns,
        *[base_row] * 4,
        ("2026-03-22 23:59:59", *base_row[1:]),
        ("2026-06-01", None, None, None),
    )
    statuses = [
        (1, "t", "Delivered", None),
        (2, "t", "delivered", None),
        (3, "t", "delivered", NOON),
        (6,),
        (7,),
    ]
    result_df = queries.status_store_reconciliation(
        spark, source_of(deliveries=deliveries, deliveries_status=statuses)
    )
    assert [row[:2] for row in sorted_tuples(result_df)] == [
        (1, "status_differs"),
        (2, "time_differs"),
        (3, "tracking_differs"),
        (4, "missing_in_store"),
        (7, "unknown_delivery"),
    ]


def test_feed_health_counts_duplicate_late_event_once_by_event_date(spark, source_of):
    pings = [
        (1, NOON, "2026-06-01 12:10"),
        *[(2, "2026-06-01 23:59", "2026-06-02 00:09:30")] * 3,
    ]
    result_df = queries.event_feed_health(
        spark, source_of(gps_pings=pings, app_events=[(1, NOON, NOON)])
    )
    assert sorted_tuples(result_df) == [
        ("app_events", NOON.date(), 1, 0, 0, 0),
        ("gps_pings", NOON.date(), 2, 2, 1, 10.5),
    ]
