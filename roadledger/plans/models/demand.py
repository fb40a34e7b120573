"""Forecast daily departures per city.

Each prediction is the product of the fleet's weekly level on that day, the city's share of fleet trips and the
weekday's share of a week. Pooling across cities avoids overfitting to noise in low-volume cities. Days and weeks
are indexed from the forecast start, so historical offsets are negative.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    when,
)

from roadledger.sources.scratch import materialize

RECENT_WEEKS = 8
WEEKS_PER_YEAR = 52

# Weeks more than this factor above or below the rolling median (e.g. after a shutdown or bulk data entry) are
# excluded from training. Year-over-year growth is clamped to the same factor.
OUTLIER_FACTOR = 2.0

# Recent trip count at which a city's recent and long-run shares are weighted equally.
MIN_CREDIBLE_TRIPS = 500


def forecast_departures(
    trips: DataFrame, routes: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Forecast departures per origin city for ``days`` days from ``start``, training only on earlier dates.

    For comparison, include actual counts and a seasonal naive baseline: the same weekday in the week before ``start``.
    """
    day = col("day")
    weekday = pmod("day", lit(7))
    daily_counts = materialize(
        trips.join(routes, "route_id")
        .filter("origin_city IS NOT NULL AND departure_datetime IS NOT NULL")
        .groupBy("origin_city", datediff("departure_datetime", lit(start)).alias("day"))
        .agg(count("*").alias("trips")),
        "daily-departures",
    )
    history = daily_counts.filter(day < 0).withColumn("week", floor(day / 7))

    # Small enough to collect to the driver: only seven counts per week.
    by_weekday = array(*(_sum_trips_where(weekday == offset) for offset in range(7)))
    counts_by_week = dict(history.groupBy("week").agg(by_weekday).collect())
    typical_weeks = _select_typical_weeks(
        {week: sum(counts) for week, counts in counts_by_week.items()}
    )
    total = max(sum(typical_weeks.values()), 1)
    weekday_shares = [
        sum(counts_by_week[week][offset] for week in typical_weeks) / total
        for offset in range(7)
    ]

    last_week = array(*(_sum_trips_where(day == offset - 7) for offset in range(7)))
    return (
        history.groupBy("origin_city")
        .agg(
            _estimate_city_share(typical_weeks).alias("share"),
            last_week.alias("last_week"),
        )
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(daily_counts.filter(day >= 0), ["origin_city", "day"], "left")
        .select(
            "origin_city",
            date_add(lit(start), day).alias("forecast_date"),
            coalesce("trips", lit(0)).alias("actual_trips"),
            get("last_week", weekday).alias("baseline_trips"),
            (
                _forecast_weekly_level(typical_weeks)
                * col("share")
                * get(lit(weekday_shares), weekday)
            ).alias("predicted_trips"),
        )
    )


def _sum_trips_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("trips"))), lit(0))


def _select_typical_weeks(totals: Mapping[int, int]) -> dict[int, int]:
    """Return the fleet's weekly trip totals with outliers removed, oldest first."""

    def is_typical(week: int) -> bool:
        rolling_median = median(
            totals[neighbour]
            for neighbour in range(week - 4, week + 5)
            if neighbour in totals
        )
        return 1 / OUTLIER_FACTOR <= totals[week] / rolling_median <= OUTLIER_FACTOR

    return {week: totals[week] for week in sorted(totals) if is_typical(week)}


def _select_recent_weeks(typical_weeks: Mapping[int, int]) -> dict[int, int]:
    return dict(list(typical_weeks.items())[-RECENT_WEEKS:])


def _forecast_weekly_level(typical_weeks: Mapping[int, int]) -> Column:
    """Extrapolate the recent weekly mean to ``day`` using its year-over-year growth."""
    recent = _select_recent_weeks(typical_weeks)
    if not recent:
        return lit(0.0)
    level = fmean(recent.values())
    prior_year = [
        typical_weeks[week - WEEKS_PER_YEAR]
        for week in recent
        if week - WEEKS_PER_YEAR in typical_weeks
    ]
    growth = min(
        max(level / fmean(prior_year or [level]), 1 / OUTLIER_FACTOR), OUTLIER_FACTOR
    )
    midpoint_day = 7 * fmean(recent) + 3
    return level * F.pow(
        lit(growth), (col("day") - midpoint_day) / (7 * WEEKS_PER_YEAR)
    )


def _estimate_city_share(typical_weeks: Mapping[int, int]) -> Column:
    """Estimate a city's share of fleet trips as a credibility-weighted mean of its recent and long-run shares."""

    def sum_trips(weeks: Mapping[int, int]) -> Column:
        return _sum_trips_where(col("week").isin(*weeks))

    def compute_share(weeks: Mapping[int, int]) -> Column:
        return sum_trips(weeks) / max(sum(weeks.values()), 1)

    recent = _select_recent_weeks(typical_weeks)
    credibility = sum_trips(recent) / (sum_trips(recent) + MIN_CREDIBLE_TRIPS)
    return credibility * compute_share(recent) + (1 - credibility) * compute_share(
        typical_weeks
    )
