import math
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import isnotnull, lit

from roadledger.functions import payloads, temporal
from roadledger.functions.draws import KeyedRandom
from roadledger.functions.geo import (
    has_gps_fix,
    is_blank_point,
    is_finite_point,
    planar_km,
)
from roadledger.functions.numeric import bucketize, rounded_ratio
from roadledger.functions.text import PLATE_CAPACITY, plate_code, serial_code
from roadledger.sources.schemas import POINT_TYPE
from tests.support import at, sorted_tuples, tuples


def test_rounded_ratio_rounds_half_up_without_double_rounding(frame):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (2, 3),
        ("4999999999999.99", 10**15),
        (10**24 + 1, "0.07"),
    ]
    df = frame("a decimal(28,2), b decimal(20,2)", [*pairs, (1, 0), (None, 1)])
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for a, b in pairs
        ]
    assert [value for value, in tuples(df.select(rounded_ratio("a", "b", 2)))] == [
        *expected,
        None,
        None,
    ]


def test_bucketize_lower_bounds_are_inclusive(frame):
    df = frame("value int", [(24,), (25,), (35,), (None,)])
    labels_df = df.select(bucketize("value", {"high": 35, "middle": 25}, below="low"))
    assert tuples(labels_df) == [("low",), ("middle",), ("high",), (None,)]


def test_whole_months_respect_month_ends_and_can_be_negative(frame):
    df = frame(
        "start date",
        [
            ("2026-01-31",),
            ("2026-01-28",),
            ("2026-02-01",),
            ("2026-03-01",),
            ("2024-02-29",),
        ],
    )
    months_df = df.select(temporal.whole_months_between("start", date(2026, 2, 28)))
    assert tuples(months_df) == [(1,), (1,), (0,), (-1,), (24,)]


def test_time_arithmetic_ignores_session_time_zone(frame, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_df = frame("start timestamp_ntz", [("2026-03-08 02:30",)])
    end = temporal.timestamp_literal(at("2026-03-08 03:15:00.000006"))
    result_df = dst_gap_df.select(
        temporal.minutes_between("start", end),
        temporal.time_key("start"),
        temporal.add_seconds("start", lit(60)),
    )
    assert tuples(result_df) == [(45.0000001, 230, at("2026-03-08 02:31"))]


def test_shift_datetime_clamps_on_overflow():
    assert temporal.shift_datetime(at("9999-12-31 23:59"), timedelta(hours=1)) == at(
        "9999-12-31 23:59:59.999999"
    )
    assert temporal.shift_datetime(at("0001-01-01 00:01"), -timedelta(hours=1)) == at(
        "0001-01-01"
    )


def test_point_predicates_and_planar_distance(frame):
    points = [
        (3.0, 4.0),
        (0.0, 0.0),
        (1.0, None),
        (math.nan, 1.0),
        (1.0, -math.inf),
        (None, None),
        None,
    ]
    df = frame(
        f"p {POINT_TYPE}, origin {POINT_TYPE}",
        [(point, (0.0, 0.0)) for point in points],
    )
    assert tuples(
        df.select(is_blank_point("p"), is_finite_point("p"), has_gps_fix("p"))
    ) == [
        (False, True, True),
        (False, True, False),
        *[(False, False, False)] * 3,
        *[(True, False, False)] * 2,
    ]
    assert df.select(planar_km("p", "origin")).first()[0] == 555


def test_json_parsing_requires_single_well_formed_value(frame):
    # The malformed payloads are synthetic test data.
    valid = ['{"a": 1}', " [1, 2]\n", "null", '"x"', "0", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "1,2",
        "1]",
        "1,0]",
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        "01",
    ]
    parsed_df = payloads.with_parsed_json(
        frame("text string", [(text,) for text in valid + invalid]), "text", "body"
    )
    assert dict(tuples(parsed_df.select("text", isnotnull("body")))) == {
        text: text in valid for text in valid + invalid
    }


@pytest.mark.parametrize(
    "reader, expected",
    [
        (
            payloads.as_integer,
            {
                "7": 7,
                str(-(2**63)): -(2**63),
                '1, "v": 2': 2,
                str(2**63): None,
                "7.0": None,
                '"7"': None,
            },
        ),
        (
            payloads.as_number,
            {"7": 7.0, "4.69094": 4.69094, "1e2": 100.0, '"7"': None, "true": None},
        ),
        (
            payloads.as_text,
            {'" \\u00f1 "': " ñ ", '""': "", "7": None, "null": None, '["a"]': None},
        ),
        (
            payloads.as_timestamp,
            {'"2026-06-01T08:30:00"': at("2026-06-01 08:30")}
            | dict.fromkeys(
                [
                    '"2026-02-30T08:30:00"',
                    '"2026-06-01T24:00:00"',
                    '"2026-06-01"',
                    '"2026-06-01T08:30:00\\n"',
                ]
            ),
        ),
        (
            payloads.is_blank,
            dict.fromkeys(
                ["null", "false", "0", "-0.00", "0e5", '""', "[ ]", "{ }"], True
            )
            | dict.fromkeys(
                ["true", "-1", "0.1", '"0"', '"null"', '" "', "[0]", '{"a": null}'],
                False,
            ),
        ),
    ],
)
def test_payload_fields_are_strictly_typed(frame, reader, expected):
    df = frame(
        "value string, text string",
        [(value, f'{{"V": 5, "v": {value}}}') for value in expected],
    )
    result_df = payloads.with_parsed_json(df, "text", "body").select(
        "value", reader(payloads.field("body", "v"))
    )
    assert dict(tuples(result_df)) == expected


def test_codes_are_padded_unique_and_never_truncated(frame):
    serials_df = frame(
        "n bigint", [(0,), (899,), (900,), (PLATE_CAPACITY - 1,), (PLATE_CAPACITY,)]
    )
    assert tuples(serials_df.select(serial_code("EMP", "n", 4), plate_code("n"))) == [
        ("EMP0000", "AAA100"),
        ("EMP0899", "AAA999"),
        ("EMP0900", "AAB100"),
        ("EMP15818399", "ZZZ999"),
        ("EMP15818400", "AAA100-1"),
    ]


def test_keyed_random_samples_are_independent_and_match_distributions(spark):
    num_rows, rng = 40_000, KeyedRandom(1, "id")
    samples_df = spark.range(num_rows).select(
        rng.weighted("class", {"van": 3, "never": 0, "bike": 1}),
        rng.day("due", date(2026, 1, 30), date(2026, 2, 2)),
        rng.uniform("load", 0.4, 0.9),
        rng.exponential("weight"),
    )
    classes, days, loads, weights = zip(*tuples(samples_df))
    joint_counts = Counter(zip(classes, days))
    assert len(joint_counts) == 8
    for (vehicle_class, _), count in joint_counts.items():
        expected = num_rows * {"van": 0.75, "bike": 0.25}[vehicle_class] / 4
        assert abs(count - expected) < 4 * math.sqrt(expected)
    assert 0.4 <= min(loads) < 0.401 and 0.899 < max(loads) < 0.9
    assert sum(weights) / num_rows == pytest.approx(1, abs=0.02)


def test_keyed_random_depends_only_on_seed_and_key(spark):
    def draw_samples(seed: int, size: int, partitions: int) -> list[tuple]:
        return sorted_tuples(
            spark.range(size)
            .repartition(partitions)
            .select("id", KeyedRandom(seed, "id").uniform("x"))
        )

    assert (
        draw_samples(1, 50, 1) == draw_samples(1, 80, 7)[:50] != draw_samples(2, 50, 1)
    )


def test_weighted_sampling_rejects_all_zero_weights(spark):
    with pytest.raises(ValueError):
        KeyedRandom(1, "id").weighted("class", {"van": 0})
