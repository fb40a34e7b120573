"""Generator for a small edge-case dataset. All names, addresses and payloads are synthetic.

Values are sampled from short lists of business-rule boundary values, so ties, duplicates and exact limits are
common. IDs span the full 64-bit range, every column has nulls, and the first value of each ID list is a hot key.
"""

import json
import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

NAMES = (
    "Ana Ñu",
    " ana  ñu ",
    "ANA ÑU",
    "Ana N\u0303u",
    "Consumidor Final",
    "",
    " ",
    "x" * 200,
    "😀" * 201,
    "Bo",
    "Cy",
)
EDGE_CASE_TEXTS = (
    'a,"b"\\',
    "line\r\nbreak\n",
    "\r",
    "\ttab ",
    "%N",
    "%0A",
    "\\N",
    "null",
    '""',
    '"',
    "#",
    "\0",
    "\ufeffx",
)
CITIES = ("Alba", "alba", "Ñora", "Zeta", "～", "😀", "Bruma", "Cima", "")
DAYS = (
    date(2024, 2, 29),
    date(2024, 7, 31),
    date(2024, 12, 30),
    date(2025, 7, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 3, 8),
    date(2026, 3, 23),
    date(2026, 5, 1),
    date(2026, 5, 15),
    date(2026, 6, 15),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 7, 2),
    date(2026, 8, 30),
    date(2026, 8, 31),
    date(2027, 1, 1),
)
PING_DAY = datetime(2026, 3, 8)
ONE_MICROSECOND = timedelta(microseconds=1)


class EdgeCaseSource:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.vehicle_ids, self.driver_ids, self.route_ids = (
            self.ids(10),
            self.ids(12),
            self.ids(24),
        )
        self.trip_ids, self.delivery_ids = self.ids(240), self.ids(900)

    def ids(self, count: int) -> list[int]:
        return [
            7,
            LARGEST,
            SMALLEST,
            0,
            -1,
            *(self.random.randint(SMALLEST, LARGEST) for _ in range(count - 5)),
        ]

    def one(self, *values):
        """Return a random choice from ``values``, or occasionally None."""
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def link(self, parent_ids: list[int]) -> int | None:
        return (
            parent_ids[0] if self.random.random() < 0.35 else self.one(*parent_ids, 404)
        )

    def moment(self) -> datetime:
        day = (
            PING_DAY
            if self.random.random() < 0.3
            else datetime.fromordinal(self.random.choice(DAYS).toordinal())
        )
        return (
            day
            + timedelta(minutes=self.random.choice((0, 0, 10, 120, 125, 750)))
            + self.jitter()
        )

    def jitter(self) -> timedelta:
        return self.random.choice((0, 0, 0, 1, -1)) * ONE_MICROSECOND

    def after(self, start: datetime | None, *minutes: float) -> datetime | None:
        return self.one(
            *(
                (start or PING_DAY) + timedelta(minutes=offset) + self.jitter()
                for offset in minutes
            )
        )

    def point(self, edge_case_rate: float = 0.1) -> tuple | None:
        if self.random.random() < edge_case_rate:
            return self.one(
                (None, None),
                (4.0, None),
                (NAN, -74.0),
                (4.0, -INF),
                (0.0, 0.0),
                (89.0, 179.0),
                None,
            )
        return round(4 + self.random.random() / 3, 6), round(
            -74 + self.random.random() / 3, 6
        )

    def vehicle(self) -> tuple:
        return (
            self.one("AAA100", "AAA102", "", "P" * 20, "P" * 21),
            self.one("Van", "Van", "van ", "T" * 51),
            self.one(0, 100, 5000),
            self.one("diesel", "d" * 21),
            self.one(*DAYS),
            self.one("active", "active", "Active", "maintenance"),
        )

    def driver(self) -> tuple:
        if self.random.random() < 0.5:
            return "E1", "Ana", None, "L1", DAYS[8], "", DAYS[0], "active"
        identity = (
            self.one("E1", "E" * 21),
            self.one(*NAMES),
            self.one(*NAMES),
            self.one("L1", "L" * 51),
        )
        return (
            *identity,
            self.one(*DAYS),
            self.one("", "5" * 21),
            self.one(*DAYS),
            self.one("active", "inactive"),
        )

    def route(self) -> tuple:
        distance = self.one(0, -5, 0.01, 65, 130, 195, 299.99, 300, 700, 99_999_999.99)
        hours = self.one(0, -1, 0.5, 1, 2, 999.99)
        return (
            self.one("R1", "R" * 21),
            self.one(*CITIES),
            self.one(*CITIES),
            distance,
            hours,
            self.one(0, 11_400),
        )

    def trip(self) -> tuple:
        departure = self.one(self.moment())
        return (
            *(
                self.link(ids)
                for ids in (self.vehicle_ids, self.driver_ids, self.route_ids)
            ),
            departure,
            self.after(
                departure,
                -5,
                0,
                0.005,
                0.015,
                0.3,
                0.9,
                10,
                30,
                115,
                120,
                360,
                360.005,
                3000,
            ),
            self.one(0, -3, 0.01, 8, 10.01, 10.02, 12, 15.03, 40, 99_999_999.99),
            self.one(0, -1, 1, 100, 100.01, 5000, 99_999_999.99),
            self.one(
                "completed",
                "completed",
                "completed",
                "Completed",
                "in_progress",
                "cancelled",
            ),
        )

    def delivery(self) -> tuple:
        scheduled_time = self.one(self.moment())
        return (
            self.link(self.trip_ids),
            self.one("", " ", "T1", "t1", "T" * 51, f"T{self.random.randrange(400)}"),
            self.one(
                *NAMES,
                *EDGE_CASE_TEXTS[:3],
                *(f"Firm {self.random.randrange(150)}" for _ in range(9)),
            ),
            self.one(
                *EDGE_CASE_TEXTS,
                "",
                " ",
                "🚚" * 5000,
                *(f"Lane  {self.random.randrange(900)}" for _ in range(150)),
            ),
            self.one(
                0, -1, 0.01, 0.1, 0.3, 0.5, 10, 12.7, 9999.99, 10_000, 99_999_999.99
            ),
            scheduled_time,
            self.after(scheduled_time, -31, -30, 0, 30, 45, 60, 180, 500),
            self.one(
                *["delivered"] * 5,
                "Delivered",
                "delivered ",
                "",
                "pending",
                "é" * 20,
                "s" * 21,
            ),
            self.one(True, False),
        )

    def service(self) -> tuple:
        details = (
            self.one("Oil", "oil", ""),
            self.one(*EDGE_CASE_TEXTS),
            self.one(0, -50.5, 0.05, 100, 99_999_999.99),
        )
        return (
            self.link(self.vehicle_ids),
            self.one(*DAYS),
            *details,
            self.one(*DAYS),
            self.one(*NAMES),
        )

    def update(self) -> tuple:
        effective_date = self.one(*DAYS[4:12], date(1900, 1, 1), date(1899, 5, 5))
        vehicle = self.link(self.vehicle_ids), self.one(
            self.vehicle(), self.vehicle(), (None,) * 6
        )
        driver = self.link(self.driver_ids), self.one(
            self.driver(), self.driver(), (None,) * 8
        )
        return self.moment(), effective_date, *vehicle, *driver

    def ping(self) -> tuple:
        event_time = (
            PING_DAY + timedelta(minutes=5 * self.random.randrange(60)) + self.jitter()
        )
        ids = (
            self.link(self.vehicle_ids),
            self.link(self.driver_ids),
            self.link(self.route_ids[:12]),
        )
        speed = self.one(0.0, -0.0, -4.0, 1e-9, NAN, INF, 45.5, 60.0, 61.3, 80.7)
        return (
            event_time,
            event_time + timedelta(days=self.random.randrange(3)),
            *ids,
            self.point(),
            self.point(),
            speed,
        )

    def payload(self) -> str | None:
        def make_invalid_value():
            return self.one(0, 0.0, False, True, "", "7", [], {}, [7], 7.5, 2**63)

        def make_location():
            return dict(
                zip(("lat", "lon"), self.point(0)[: self.random.choice((1, 2, 2, 2))])
            )

        fields = {
            "delivery_id": self.link(self.delivery_ids[:20]),
            "vehicle_id": self.link(self.vehicle_ids),
            "route_id": self.link(self.route_ids),
            "status": self.one("delivered", "delivered", "failed", " "),
            "tracking_number": self.one("T1", "", ' "ñ" '),
            "delivered_datetime": self.one(
                "2026-03-08T02:30:00",
                "2026-02-30T08:30:00",
                "2026-06-01 08:30:00",
                "soon",
            ),
            "current_location": make_location(),
            "destination": make_location(),
            "current_speed_kmh": self.one(50, 72.5),
            "device": {"app": self.one("4.6", 4.6)},
        }
        fuzzed_fields = {
            name: make_invalid_value() if self.random.random() < 0.12 else value
            for name, value in fields.items()
        }
        text = json.dumps(
            {
                name: value
                for name, value in fuzzed_fields.items()
                if self.random.random() < 0.93
            }
        )
        return self.one(
            *[text] * 24,
            f" {text}\n",
            text[:-1],
            f"{text} x",
            text + text,
            f"[{text}]",
            "",
            "null",
            "7",
            "{}",
        )

    def call(self) -> tuple:
        event_time = (
            PING_DAY + timedelta(minutes=5 * self.random.randrange(40)) + self.jitter()
        )
        return (
            event_time,
            event_time,
            self.one("mark", "mark", "verify", "verify", "eta", "deviation", "MARK"),
            self.payload(),
        )

    def tables(self) -> dict[str, list[tuple]]:
        def make_rows(ids, row_factory) -> list[tuple]:
            return [(row_id, *row_factory()) for row_id in ids]

        def duplicate_and_shuffle(events: list[tuple]) -> list[tuple]:
            with_duplicates = (
                events
                + self.random.sample(events, len(events) // 5)
                + events[:1] * (len(events) // 3)
            )
            return self.random.sample(with_duplicates, len(with_duplicates))

        deliveries = make_rows(self.delivery_ids, self.delivery)
        status_rows = [
            (row[0], self.one(row[2]), self.one(row[8]), self.one(row[7]))
            for row in deliveries[::2]
        ]
        waypoints = [[self.point(0) for _ in range(9)] for _ in range(6)]
        waypoints += [
            None,
            [],
            [self.point(0), None],
            [self.point(0), (NAN, 1.0)],
            [(4.1, None)],
        ]
        return {
            "vehicles": make_rows(self.vehicle_ids, self.vehicle),
            "drivers": make_rows(self.driver_ids, self.driver),
            "routes": make_rows(self.route_ids, self.route),
            "trips": make_rows(self.trip_ids, self.trip),
            "deliveries": deliveries,
            "maintenance": make_rows(self.ids(60), self.service),
            "customer_types": [
                (name, self.one("Gobierno", "gobierno", "Empresa", None))
                for name in NAMES
            ],
            "fleet_updates": duplicate_and_shuffle(
                make_rows(self.ids(150), self.update)
            ),
            "deliveries_status": [*status_rows, (404, "T9", "in_transit", None)],
            "routes_waypoints": list(zip(self.route_ids, waypoints)),
            "gps_pings": duplicate_and_shuffle(make_rows(self.ids(900), self.ping)),
            "app_events": duplicate_and_shuffle(make_rows(self.ids(700), self.call)),
        }
