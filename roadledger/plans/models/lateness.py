"""Predict the probability that a delivery is over 30 minutes late, using features available at scheduling time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor, hour, least, lit, when

from roadledger.functions.numeric import ratio
from roadledger.functions.temporal import (
    iso_weekday,
    minutes_between,
    timestamp_literal,
)
from roadledger.operators.ordered import running_sum, scan
from roadledger.plans.models.learning import (
    TrainingResult,
    fit_logistic,
    publish_model,
    score,
    traits,
)
from roadledger.plans.reports.demand import is_late
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.tables import Source, read_tables


def build_risk_features(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Add route, scheduled hour, weekday and trip progress features to each delivery."""
    route_durations = routes.select(
        "route_id",
        (col("estimated_duration_hours") * 60).cast("double").alias("planned"),
    )
    trip_plans = trips.select("trip_id", "route_id", "departure_datetime").join(
        route_durations, "route_id", "left"
    )
    scheduled_at = col("scheduled_datetime")
    progress = ratio(minutes_between("departure_datetime", scheduled_at), "planned")
    progress_bucket = when(progress >= 0, least(floor(progress * 4), lit(3)))
    return deliveries.join(trip_plans, "trip_id", "left").withColumn(
        "traits",
        traits(
            route="route_id",
            hour=hour(scheduled_at),
            weekday=iso_weekday(scheduled_at),
            progress=progress_bucket,
        ),
    )


def predict_risk(model: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``late_probability`` to the output of ``build_risk_features``."""
    return score(model, features).withColumn(
        "late_probability", F.round(1 / (1 + exp(-col("score"))), 6)
    )


def apply_risk_model(
    spark: SparkSession, source: Source, model: DataFrame, since: date
) -> DataFrame:
    """Predict the probability of being late for deliveries scheduled on or after ``since``."""
    features = build_risk_features(
        *read_tables(spark, source, "deliveries", "trips", "routes")
    )
    to_score = features.filter(col("scheduled_datetime") >= timestamp_literal(since))
    return predict_risk(model, to_score).select("delivery_id", "late_probability")


def evaluate_risk(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, the mean predicted probability and the observed late delivery rate."""
    label_counts = (
        scored.filter(col("is_late").isNotNull())
        .groupBy("late_probability")
        .agg(
            count_if("is_late").alias("late"),
            count_if(~col("is_late")).alias("punctual"),
        )
    )
    ranked = scan(
        materialize(label_counts, "scores"),
        [],
        ["late_probability"],
        punctual_so_far=running_sum("punctual"),
    )
    row_count = col("late") + col("punctual")
    concordant_pairs = F.sum(
        col("late") * (col("punctual_so_far") - col("punctual") / 2)
    )
    return ranked.agg(
        F.sum(row_count).alias("rows"),
        ratio(concordant_pairs, F.sum("late").cast("double") * F.sum("punctual")).alias(
            "area_under_roc"
        ),
        ratio(F.sum(row_count * col("late_probability")), F.sum(row_count)).alias(
            "mean_probability"
        ),
        ratio(F.sum("late"), F.sum(row_count)).alias("late_share"),
    )


def train_risk_model(
    spark: SparkSession, source: Source, output: str, holdout_start: date
) -> TrainingResult:
    """Train on deliveries scheduled before ``holdout_start`` and score those scheduled on or after it."""
    features = build_risk_features(
        *read_tables(spark, source, "deliveries", "trips", "routes")
    )
    features = features.withColumn(
        "is_late", when(col("delivery_status") == "delivered", is_late())
    )
    is_holdout = col("scheduled_datetime") >= timestamp_literal(holdout_start)

    def predict(model: DataFrame) -> DataFrame:
        return predict_risk(model, features.filter(is_holdout)).select(
            "delivery_id", "is_late", "late_probability"
        )

    model = fit_logistic(
        features.filter(~is_holdout & col("is_late").isNotNull()), col("is_late")
    )
    return publish_model(model, Store(spark, output), predict, evaluate_risk)
