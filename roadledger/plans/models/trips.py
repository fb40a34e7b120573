"""Predict trip fuel consumption and duration from features available at departure.

Both models are multiplicative: route, vehicle and trip features each scale a simple baseline.
"""

import math
from datetime import date
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    floor,
    hour,
    log,
    regexp_replace,
    translate,
    when,
)

from roadledger.functions.numeric import ratio
from roadledger.functions.temporal import (
    iso_weekday,
    minutes_between,
    timestamp_literal,
)
from roadledger.operators.effects import ridge_effects
from roadledger.plans.models.learning import (
    TrainingResult,
    fit_linear,
    publish_model,
    score,
    traits,
)
from roadledger.sources.scratch import materialize_with_totals
from roadledger.sources.store import Store
from roadledger.sources.tables import Source, read_tables

# Training labels are clipped to within this factor of the baseline; values beyond it are mostly data entry errors.
FUEL_SPREAD = 6.0
DURATION_SPREAD = 2.0

DRIVER_EFFECT_PENALTY = 5.0


def _enrich_departed_trips(
    trips: DataFrame, routes: DataFrame, vehicles: DataFrame
) -> DataFrame:
    vehicle_attributes = vehicles.select(
        "vehicle_id",
        _normalized_vehicle_type().alias("vehicle_class"),
        "capacity_kg",
        "acquisition_date",
    )
    departed_trips = trips.filter(col("departure_datetime").isNotNull())
    return departed_trips.join(routes, "route_id").join(
        vehicle_attributes, "vehicle_id", "left"
    )


def _departs_on_or_after(start_date: date) -> Column:
    return col("departure_datetime") >= timestamp_literal(start_date)


def _normalized_vehicle_type() -> Column:
    """Return the vehicle type in lowercase, with whitespace and accents removed."""
    letters = f"{ascii_lowercase}áéíóúüñ"
    replacements = f"{ascii_lowercase}aeiouun"
    return regexp_replace(
        translate("vehicle_type", letters + letters.upper(), replacements * 2),
        r"[\s\p{M}]",
        "",
    )


def _within(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _absolute_error_metrics(
    actual_col: str, predicted_col: str, baseline_col: str
) -> list[Column]:
    return [
        count("*").alias("rows"),
        avg(F.abs(col(predicted_col) - col(actual_col))).alias("mean_absolute_error"),
        avg(F.abs(col(baseline_col) - col(actual_col))).alias(
            "baseline_mean_absolute_error"
        ),
    ]


def build_fuel_features(
    trips: DataFrame, routes: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build fuel model features for departed trips on routes with a positive distance."""
    load_bucket = _within(floor(ratio("total_weight_kg", "capacity_kg") * 5), 0, 5)
    age_years = _within(
        floor(datediff("departure_datetime", "acquisition_date") / 365), 0, 10
    )
    return _enrich_departed_trips(
        trips, routes.filter(col("distance_km") > 0), vehicles
    ).withColumn(
        "traits",
        traits(
            route="route_id", vehicle="vehicle_class", load=load_bucket, age=age_years
        ),
    )


def predict_fuel(model: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``predicted_liters`` to the output of ``build_fuel_features``."""
    liters = exp("score") * col("distance_km")
    return score(model, features).withColumn("predicted_liters", F.round(liters, 3))


def apply_fuel_model(
    spark: SparkSession, source: Source, model: DataFrame, since: date
) -> DataFrame:
    """Predict fuel consumption in litres for trips departing on or after ``since``."""
    features = build_fuel_features(
        *read_tables(spark, source, "trips", "routes", "vehicles")
    )
    return predict_fuel(model, features.filter(_departs_on_or_after(since))).select(
        "trip_id", "predicted_liters"
    )


def train_fuel_model(
    spark: SparkSession, source: Source, output: str, holdout_start: date
) -> TrainingResult:
    """Train a litres-per-kilometre model on trips before ``holdout_start``, with the fleet average as the baseline."""
    trips, routes, vehicles = read_tables(spark, source, "trips", "routes", "vehicles")
    training_trips = trips.filter(
        ~_departs_on_or_after(holdout_start) & (col("fuel_consumed_liters") > 0)
    )
    trips_with_distance = training_trips.join(
        routes.filter(col("distance_km") > 0), "route_id"
    )
    fleet_rate = (
        trips_with_distance.agg(
            ratio(F.sum("fuel_consumed_liters"), F.sum("distance_km"))
        ).first()[0]
        or 1.0
    )
    clipped_rate = _within(
        ratio("fuel_consumed_liters", "distance_km"),
        fleet_rate / FUEL_SPREAD,
        fleet_rate * FUEL_SPREAD,
    )

    def predict(model: DataFrame) -> DataFrame:
        holdout_features = build_fuel_features(
            trips.filter(_departs_on_or_after(holdout_start)), routes, vehicles
        )
        return predict_fuel(model, holdout_features).select(
            "trip_id",
            col("fuel_consumed_liters").alias("actual_liters"),
            "predicted_liters",
            (col("distance_km") * fleet_rate).alias("baseline_liters"),
        )

    def evaluate(scored: DataFrame) -> DataFrame:
        metrics = _absolute_error_metrics(
            "actual_liters", "predicted_liters", "baseline_liters"
        )
        return scored.filter(col("actual_liters") > 0).agg(*metrics)

    model = fit_linear(
        build_fuel_features(training_trips, routes, vehicles),
        log(clipped_rate),
        neutral=math.log(fleet_rate),
    )
    return publish_model(model, Store(spark, output), predict, evaluate)


def build_duration_features(
    trips: DataFrame, routes: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build duration model features and ``estimated_minutes`` for departed trips on routes with an estimate."""
    departure = col("departure_datetime")
    time_features = {"hour": hour(departure), "weekday": iso_weekday(departure)}
    return _enrich_departed_trips(
        trips, routes.filter(col("estimated_duration_hours") > 0), vehicles
    ).withColumns(
        {
            "estimated_minutes": (col("estimated_duration_hours") * 60).cast("double"),
            "traits": traits(
                route="route_id", vehicle="vehicle_class", **time_features
            ),
        }
    )


def predict_duration(model: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to the output of ``build_duration_features``."""
    minutes = exp("score") * col("estimated_minutes")
    return score(model, features).withColumn("predicted_minutes", F.round(minutes, 3))


def apply_duration_model(
    spark: SparkSession, source: Source, model: DataFrame, since: date
) -> DataFrame:
    """Predict the duration in minutes of trips departing on or after ``since``."""
    features = build_duration_features(
        *read_tables(spark, source, "trips", "routes", "vehicles")
    )
    return predict_duration(model, features.filter(_departs_on_or_after(since))).select(
        "trip_id", "predicted_minutes"
    )


def train_duration_model(
    spark: SparkSession, source: Source, output: str, holdout_start: date
) -> TrainingResult:
    """Train a model of the actual-to-estimated duration ratio, with the route estimate as the baseline."""
    minutes = minutes_between("departure_datetime", "arrival_datetime")
    features = build_duration_features(
        *read_tables(spark, source, "trips", "routes", "vehicles")
    )
    features = features.withColumn("actual_minutes", when(minutes > 0, minutes))
    has_duration = col("actual_minutes").isNotNull()
    training_trips = features.filter(
        has_duration & (col("arrival_datetime") < timestamp_literal(holdout_start))
    )
    clipped_ratio = _within(
        ratio("actual_minutes", "estimated_minutes"),
        1 / DURATION_SPREAD,
        DURATION_SPREAD,
    )

    def predict(model: DataFrame) -> DataFrame:
        scored = predict_duration(
            model, features.filter(_departs_on_or_after(holdout_start))
        )
        return scored.select(
            "trip_id", "actual_minutes", "estimated_minutes", "predicted_minutes"
        )

    def evaluate(scored: DataFrame) -> DataFrame:
        return scored.filter(has_duration).agg(
            *_absolute_error_metrics(
                "actual_minutes", "predicted_minutes", "estimated_minutes"
            )
        )

    return publish_model(
        fit_linear(training_trips, log(clipped_ratio)),
        Store(spark, output),
        predict,
        evaluate,
    )


def estimate_driver_fuel_factors(
    trips: DataFrame,
    routes: DataFrame,
    vehicles: DataFrame,
    penalty: float = DRIVER_EFFECT_PENALTY,
) -> DataFrame:
    """Estimate relative fuel use per driver, controlling for route and vehicle type; below 1 is more efficient."""
    valid_trips = trips.filter(
        "status = 'completed' AND driver_id IS NOT NULL AND fuel_consumed_liters > 0"
    )
    aggregated = (
        valid_trips.join(routes.filter(col("distance_km") > 0), "route_id")
        .join(vehicles.filter(col("vehicle_type").isNotNull()), "vehicle_id")
        .groupBy("driver_id", "route_id", "vehicle_type")
        .agg(
            count("*").alias("rows"),
            F.sum(log(ratio("fuel_consumed_liters", "distance_km"))).alias("total"),
        )
    )
    aggregated, totals = materialize_with_totals(
        aggregated, "fuel-cells", mean=ratio(F.sum("total"), F.sum("rows"))
    )
    centred = aggregated.withColumn(
        "total", col("total") - col("rows") * (totals["mean"] or 0.0)
    )
    driver_effects = ridge_effects(
        centred, "driver_id", ["route_id", "vehicle_type"], penalty
    )
    return driver_effects.select(
        "driver_id", col("rows").alias("trips"), exp("effect").alias("fuel_factor")
    )
