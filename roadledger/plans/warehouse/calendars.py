"""The date and time-of-day dimensions."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    sequence,
    try_element_at,
    weekofyear,
    when,
    year,
)

from roadledger.functions.numeric import bucketize
from roadledger.functions.temporal import date_key, iso_weekday, time_key, weekday_name
from roadledger.session import run_concurrently
from roadledger.sources.store import Batch

# Annual holidays keyed by (month, day).
HOLIDAYS = {(1, 1): "New Year", (5, 1): "Labour Day", (12, 25): "Christmas"}
FISCAL_START_MONTH = 7

# Start hour of each day period and shift.
DAY_PERIODS = {"Madrugada": 0, "Mañana": 6, "Tarde": 12, "Noche": 18}
SHIFTS = {"Turno 1": 6, "Turno 2": 14, "Turno 3": 22}
BUSINESS_HOURS = range(8, 18)


def generate_date_range(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Generate one ``full_date`` row per day from ``first`` to ``last``, inclusive."""
    offsets = spark.range((last - first).days + 1)
    return offsets.select(
        date_add(lit(first), col("id").cast("int")).alias("full_date")
    )


def days_of_trip_years(trips: DataFrame) -> DataFrame:
    """Generate one ``full_date`` row per day from the first through the last year with a trip departure or arrival."""
    time_columns = ("departure_datetime", "arrival_datetime")
    start_date = make_date(year(F.min(least(*time_columns))), lit(1), lit(1))
    end_date = make_date(year(F.max(greatest(*time_columns))), lit(12), lit(31))
    return (
        trips.agg(
            start_date.alias("first"), datediff(end_date, start_date).alias("span")
        )
        .withColumn("offset", explode(sequence(lit(0), "span")))
        .select(date_add("first", "offset").alias("full_date"))
    )


def dim_date(
    days: DataFrame,
    holidays: Mapping[tuple[int, int] | date, str] = HOLIDAYS,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Build the date dimension with the calendar attributes of each ``full_date``.

    Fixed annual holidays are keyed by (month, day) and movable holidays by date. A fiscal year is named after
    the calendar year in which it ends.
    """
    day = col("full_date")
    holiday = _holiday_name(day, holidays)
    months_into_fiscal_year = pmod(month(day) - fiscal_start_month, lit(12))
    ends_next_year = lit(fiscal_start_month > 1) & (month(day) >= fiscal_start_month)
    return days.select(
        date_key(day).alias("date_key"),
        day,
        iso_weekday(day).alias("day_of_week"),
        weekday_name(iso_weekday(day)).alias("day_name"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month_num"),
        date_format(day, "MMMM").alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        (iso_weekday(day) >= 6).alias("is_weekend"),
        holiday.isNotNull().alias("is_holiday"),
        holiday.alias("holiday_name"),
        (floor(months_into_fiscal_year / 3) + 1).cast("int").alias("fiscal_quarter"),
        (year(day) + ends_next_year.cast("int")).alias("fiscal_year"),
    )


def _holiday_name(
    day: Column, holidays: Mapping[tuple[int, int] | date, str]
) -> Column:
    def to_lookup_key(holiday: tuple[int, int] | date) -> int:
        return (
            int(f"{holiday:%Y%m%d}")
            if isinstance(holiday, date)
            else holiday[0] * 100 + holiday[1]
        )

    entries = chain.from_iterable(
        (lit(to_lookup_key(holiday)), lit(name)) for holiday, name in holidays.items()
    )
    names = create_map(*entries).cast("map<int, string>")
    return coalesce(
        try_element_at(names, date_key(day)),
        try_element_at(names, date_key(day) % 10_000),
    )


def dim_time(
    spark: SparkSession,
    day_periods: Mapping[str, int] = DAY_PERIODS,
    shifts: Mapping[str, int] = SHIFTS,
    business_hours: range = BUSINESS_HOURS,
) -> DataFrame:
    """Build the time dimension with one row per minute of the day. The last period and shift wrap past midnight."""
    hour, minute = col("hour"), col("minute")
    am_pm = when(hour < 12, "AM").otherwise("PM")

    def bucketize_hour(start_hours: Mapping[str, int]) -> Column:
        return bucketize(hour, start_hours, below=max(start_hours, key=start_hours.get))

    minutes = spark.range(0, 24 * 60, numPartitions=1).selectExpr(
        "int(id div 60) hour", "int(id % 60) minute"
    )
    return minutes.select(
        (hour * 100 + minute).alias("time_key"),
        hour,
        minute,
        lit(0).alias("second"),
        bucketize_hour(day_periods).alias("time_of_day"),
        format_string("%02d:%02d", hour, minute).alias("hour_24"),
        format_string("%02d:%02d %s", (hour + 11) % 12 + 1, minute, am_pm).alias(
            "hour_12"
        ),
        am_pm.alias("am_pm"),
        hour.isin(*business_hours).alias("is_business_hour"),
        bucketize_hour(shifts).alias("shift"),
    )


def extend_calendars(batch: Batch, trips: DataFrame) -> None:
    """Insert missing ``dim_date`` rows for the years the trips span, and populate ``dim_time`` if it is empty."""
    loads = {
        "dates": partial(
            batch.insert_new,
            "dim_date",
            dim_date(days_of_trip_years(trips)),
            "date_key",
        )
    }
    if not batch.count("dim_time"):
        loads["minutes"] = partial(batch.append, "dim_time", dim_time(batch.spark))
    run_concurrently(batch.spark, loads)


def count_departures_by_minute(minutes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the time dimension with the number of trips that depart in each minute."""
    counts = trips.groupBy(time_key("departure_datetime").alias("time_key")).agg(
        count("*").alias("departures")
    )
    return minutes.join(counts, "time_key", "left").fillna({"departures": 0})
