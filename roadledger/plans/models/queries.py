"""Queries that train models on a source's historical data and apply them to its most recent rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.defaults import FORECAST_START, HOLDOUT_START, SEED, TODAY
from roadledger.plans.models import corridors, demand, lateness, segments, trips
from roadledger.sources.scratch import new_scratch_path
from roadledger.sources.tables import Source, read_table, read_tables


def trip_fuel_model(
    spark: SparkSession, source: Source, *, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual fuel consumption for trips in the holdout set."""
    result = trips.train_fuel_model(
        spark, source, new_scratch_path(spark, "fuel-model"), as_of
    )
    return result.predictions.drop("baseline_liters")


def trip_duration_model(
    spark: SparkSession, source: Source, *, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted, actual and estimated durations in minutes for trips in the holdout set."""
    return trips.train_duration_model(
        spark, source, new_scratch_path(spark, "duration-model"), as_of
    ).predictions


def late_delivery_risk_model(
    spark: SparkSession, source: Source, *, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of being late for deliveries in the holdout set."""
    return lateness.train_risk_model(
        spark, source, new_scratch_path(spark, "risk-model"), as_of
    ).predictions


def driver_fuel_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each driver's relative fuel consumption, controlling for route and vehicle type."""
    return trips.estimate_driver_fuel_factors(
        *read_tables(spark, source, "trips", "routes", "vehicles")
    )


def trip_demand_forecast(
    spark: SparkSession, source: Source, *, as_of: date = FORECAST_START
) -> DataFrame:
    """Forecast daily departures per origin city over a four-week horizon."""
    return demand.forecast_departures(
        *read_tables(spark, source, "trips", "routes"), as_of
    )


def customer_segments(
    spark: SparkSession, source: Source, *, as_of: date = TODAY, seed: int = SEED
) -> DataFrame:
    """Cluster customers into three segments by delivery volume, weight and recency."""
    return segments.segment_customers(
        read_table(spark, source, "deliveries"), as_of, seed
    )


def route_waypoints_from_pings(spark: SparkSession, source: Source) -> DataFrame:
    """Propose waypoints inferred from GPS pings where the stored ones are missing, sparse or outdated."""
    return corridors.propose_waypoints(
        *read_tables(spark, source, "gps_pings", "routes_waypoints")
    )
