"""Arithmetic on timezone-naive timestamps, independent of the session and system time zones."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    dayofmonth,
    expr,
    get,
    hour,
    lit,
    minute,
    month,
    trunc,
    weekday,
    year,
)

from roadledger.functions import ColumnLike, column


def epoch_seconds(moment: datetime) -> int:
    """Convert a naive datetime, interpreted as UTC, to epoch seconds. Date-based jobs use this as their batch id."""
    return int(moment.replace(tzinfo=timezone.utc).timestamp())


def shift_datetime(moment: datetime, delta: timedelta) -> datetime:
    """Return ``moment + delta``, clamped between ``datetime.min`` and ``datetime.max``."""
    return moment + max(datetime.min - moment, min(delta, datetime.max - moment))


def timestamp_literal(moment: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def is_within(
    moment: ColumnLike, since: datetime | None = None, before: datetime | None = None
) -> Column:
    """Check whether ``moment`` is in ``[since, before)``. With no bounds, all values match, including null."""
    condition = lit(True)
    if since is not None:
        condition &= column(moment) >= timestamp_literal(since)
    if before is not None:
        condition &= column(moment) < timestamp_literal(before)
    return condition


def interval(duration: timedelta) -> Column:
    """Build an interval literal with microsecond precision."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed seconds, truncated to an integer."""
    return (column(end) - column(start)).cast("bigint")


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed minutes as an unrounded double."""
    microseconds = call_function(
        "div", column(end) - column(start), interval(timedelta(microseconds=1))
    )
    return microseconds / 60_000_000


def add_seconds(moment: ColumnLike, seconds: Column) -> Column:
    return column(moment) + seconds * expr("INTERVAL '1' SECOND")


def whole_months_between(start: ColumnLike, end: date) -> Column:
    """Return the largest ``n``, possibly negative, such that ``start`` plus ``n`` months is on or before ``end``."""
    months = (end.year - year(start)) * 12 + (end.month - month(start))
    return months - (add_months(start, months) > lit(end)).cast("int")


def date_key(moment: ColumnLike) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return year(moment) * 10_000 + month(moment) * 100 + dayofmonth(moment)


def time_key(moment: ColumnLike) -> Column:
    """Return the time of day as an integer key in HHmm format."""
    return hour(moment) * 100 + minute(moment)


def month_start(moment: ColumnLike) -> Column:
    return trunc(column(moment).cast("date"), "month")


def month_number(moment: ColumnLike) -> Column:
    """Return a sequential month index for use in differences and window ranges."""
    return year(moment) * 12 + month(moment)


def iso_weekday(moment: ColumnLike) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(moment) + 1


WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(iso_day: ColumnLike) -> Column:
    return get(lit(list(WEEKDAYS)), column(iso_day) - 1)
