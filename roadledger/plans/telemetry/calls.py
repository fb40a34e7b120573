"""Validate the mobile app's JSON requests and build their responses."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    is_variant_null,
    lit,
    nullif,
    struct,
    when,
)

from roadledger.functions.geo import is_blank_point
from roadledger.functions.payloads import (
    as_integer,
    as_number,
    as_text,
    as_timestamp,
    field,
    is_blank,
    object_fields,
    with_parsed_json,
)
from roadledger.functions.temporal import interval, timestamp_literal
from roadledger.operators.intervals import count_following_events
from roadledger.operators.joins import skew_join
from roadledger.plans.telemetry.deviation import THRESHOLD_KM, check_deviation
from roadledger.plans.telemetry.eta import (
    is_id_present,
    is_usable_position,
    with_estimate,
)

# Required payload fields for each kind of request.
REQUIRED_FIELDS = {
    "verify": ("delivery_id",),
    "eta": ("vehicle_id", "current_location", "destination"),
    "deviation": ("vehicle_id", "current_location", "route_id"),
}

VERIFY_WINDOW = timedelta(minutes=10)
STATUS_HORIZON = timedelta(days=100)


def parse_calls(events: DataFrame, *kinds: str) -> DataFrame:
    """Filter events to the given kinds and parse their JSON payload into ``body``."""
    return with_parsed_json(events.filter(col("kind").isin(*kinds)), "payload", "body")


def _payload_field(path: str) -> Column:
    return field("body", path)


def _payload_point(name: str) -> Column:
    return struct(
        *(
            as_number(_payload_field(f"{name}.{axis}")).alias(axis)
            for axis in ("lat", "lon")
        )
    ).alias(name)


def _missing_fields(kind: str) -> Column:
    return concat_ws(
        ",",
        *(when(is_blank(_payload_field(name)), name) for name in REQUIRED_FIELDS[kind]),
    )


def validate_calls(events: DataFrame) -> DataFrame:
    """Report the missing fields and outcome of each request whose kind has required fields."""
    missing_fields = coalesce(
        *(when(col("kind") == kind, _missing_fields(kind)) for kind in REQUIRED_FIELDS)
    )
    is_object = object_fields("body").isNotNull()
    return (
        parse_calls(events, *REQUIRED_FIELDS)
        .select(
            "event_id",
            "kind",
            is_object.alias("is_object"),
            missing_fields.alias("missing_fields"),
        )
        .withColumn(
            "outcome", when(col("missing_fields") == "", "ok").otherwise("invalid")
        )
    )


def extract_verify_requests(events: DataFrame) -> DataFrame:
    """Extract verify requests with their delivery id. Any tracking number in the payload is ignored."""
    return parse_calls(events, "verify").select(
        "event_id",
        "event_time",
        "received_at",
        is_blank(_payload_field("delivery_id")).alias("_blank"),
        nullif(as_integer(_payload_field("delivery_id")), lit(0)).alias("delivery_id"),
    )


def verify_deliveries(requests: DataFrame, deliveries_status: DataFrame) -> DataFrame:
    """Look up each request from ``extract_verify_requests`` in the status store. Reads ``requests`` twice.

    A semi join first filters the store to the requested ids. When there are few, Spark avoids shuffling the store.
    """
    requested_statuses = deliveries_status.join(
        requests.select("delivery_id"), "delivery_id", "left_semi"
    )
    outcome = (
        when(col("_blank"), "invalid")
        .when(col("delivery_id").isNull(), "error")
        .when(col("_stored"), "ok")
        .otherwise("not_found")
    )
    return skew_join(
        requests,
        requested_statuses.withColumn("_stored", lit(True)),
        "delivery_id",
        "left",
    ).select(
        "event_id",
        "event_time",
        "received_at",
        outcome.alias("outcome"),
        "delivery_id",
        "tracking_number",
        "status",
        "delivered_datetime",
        col("status").eqNullSafe("delivered").alias("is_completed"),
    )


def extract_eta_requests(events: DataFrame) -> DataFrame:
    """Parse ETA requests into ping columns and add their validation ``outcome``."""
    speed = _payload_field("current_speed_kmh")
    requests = parse_calls(events, "eta").select(
        "event_id",
        "event_time",
        as_integer(_payload_field("vehicle_id")).alias("vehicle_id"),
        _payload_point("current_location"),
        _payload_point("destination"),
        as_number(speed).alias("current_speed_kmh"),
        (_missing_fields("eta") != "").alias("_incomplete"),
        (speed.isNull() | is_variant_null(speed) | as_number(speed).isNotNull()).alias(
            "_speed_readable"
        ),
    )
    outcome = (
        when(col("_incomplete"), "invalid")
        .when(is_usable_position() & col("_speed_readable"), "ok")
        .otherwise("error")
    )
    return requests.withColumn("outcome", outcome).drop(
        "_incomplete", "_speed_readable"
    )


def build_eta_responses(events: DataFrame) -> DataFrame:
    """Return the remaining distance and estimated arrival for each ETA request."""
    return with_estimate(extract_eta_requests(events), col("outcome") == "ok").select(
        "event_id",
        "vehicle_id",
        "outcome",
        "distance_remaining_km",
        "eta",
        "estimated_minutes",
    )


def extract_deviation_requests(events: DataFrame) -> DataFrame:
    """Parse deviation requests into ping columns. ``refusal`` holds the outcome of those that fail validation.

    A vehicle id that is present but unparseable is accepted, since an unidentified vehicle can still be off route.
    """
    requests = parse_calls(events, "deviation").select(
        "event_id",
        "event_time",
        "received_at",
        *(
            as_integer(_payload_field(name)).alias(name)
            for name in ("vehicle_id", "driver_id", "route_id")
        ),
        _payload_point("current_location"),
        (_missing_fields("deviation") != "").alias("_incomplete"),
    )
    is_malformed = ~is_id_present("route_id") | is_blank_point("current_location")
    refusal = when(col("_incomplete"), "invalid").when(is_malformed, "error")
    return requests.withColumn("refusal", refusal).drop("_incomplete")


def build_deviation_responses(
    events: DataFrame, routes_waypoints: DataFrame
) -> DataFrame:
    """Return one response per deviation request, with the distance from the route and whether it raises an alert."""
    id_columns = "vehicle_id", "driver_id", "route_id"
    checked = check_deviation(
        extract_deviation_requests(events),
        routes_waypoints,
        *id_columns,
        refusal=col("refusal"),
    )
    threshold = when(col("outcome") == "ok", THRESHOLD_KM)
    return checked.withColumns(
        {"alert_sent": col("is_deviated").eqNullSafe(True), "threshold_km": threshold}
    )


def _extract_delivery_calls(events: DataFrame, *kinds: str) -> DataFrame:
    calls = parse_calls(events, *kinds).withColumn(
        "delivery_id", as_integer(_payload_field("delivery_id"))
    )
    return calls.filter(col("delivery_id") != 0).withColumn(
        "status", as_text(_payload_field("status"))
    )


def extract_status_updates(events: DataFrame) -> DataFrame:
    """Convert couriers' valid 'mark' events to status store rows, with the source event's id and time."""
    return (
        _extract_delivery_calls(events, "mark")
        .filter(col("status") != "")
        .select(
            "delivery_id",
            as_text(_payload_field("tracking_number")).alias("tracking_number"),
            "status",
            as_timestamp(_payload_field("delivered_datetime")).alias(
                "delivered_datetime"
            ),
            col("event_id").alias("last_event_id"),
            col("event_time").alias("last_event_time"),
        )
    )


def marks_and_requests(events: DataFrame) -> DataFrame:
    """Return 'delivered' status updates and verify requests, with ``is_mark`` true for the updates."""
    is_mark = col("kind") == "mark"
    calls = _extract_delivery_calls(events, "mark", "verify").filter(
        ~is_mark | (col("status") == "delivered")
    )
    return calls.select(
        "event_id", "event_time", "received_at", "delivery_id", is_mark.alias("is_mark")
    )


def match_updates_to_verify_calls(
    calls: DataFrame, window_duration: timedelta = VERIFY_WINDOW
) -> DataFrame:
    """Count the verify requests in the window after each update. Expects deduplicated ``marks_and_requests`` rows."""
    updates = calls.filter("is_mark")
    requests = calls.filter("NOT is_mark")
    return count_following_events(
        updates,
        requests,
        ["delivery_id"],
        "event_id",
        "event_time",
        interval(window_duration),
    ).select(
        "event_id",
        "delivery_id",
        col("event_time").alias("mark_time"),
        col("followers").alias("requests"),
        col("first_follower").alias("first_request_time"),
    )


def find_status_mismatches(
    deliveries: DataFrame,
    deliveries_status: DataFrame,
    as_of: date,
    horizon: timedelta = STATUS_HORIZON,
) -> DataFrame:
    """Return mismatches between ``deliveries`` and the status store, which covers deliveries due within ``horizon``."""
    compare_columns = ("delivered_datetime", "tracking_number")
    source = deliveries.select(
        "delivery_id",
        struct("delivery_status", "scheduled_datetime", *compare_columns).alias("own"),
    )
    stored = deliveries_status.select(
        "delivery_id", struct("status", *compare_columns).alias("stored")
    )
    is_within_horizon = col("own.scheduled_datetime") >= timestamp_literal(
        as_of - horizon
    )
    mismatch_type = (
        when(col("own").isNull(), "unknown_delivery")
        .when(col("stored").isNull(), when(is_within_horizon, "missing_in_store"))
        .when(
            expr("own.delivery_status IS DISTINCT FROM stored.status"), "status_differs"
        )
        .when(
            expr("own.delivered_datetime IS DISTINCT FROM stored.delivered_datetime"),
            "time_differs",
        )
        .when(
            expr("own.tracking_number IS DISTINCT FROM stored.tracking_number"),
            "tracking_differs",
        )
    )
    return (
        source.join(stored, "delivery_id", "full")
        .withColumn("problem", mismatch_type)
        .filter(col("problem").isNotNull())
        .select(
            "delivery_id",
            "problem",
            "own.delivery_status",
            col("stored.status").alias("store_status"),
        )
    )
