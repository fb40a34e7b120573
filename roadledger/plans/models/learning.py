"""Fit, save and evaluate additive models on categorical features.

Training data is first aggregated to one weighted row per feature combination. Spark sums these into sparse normal
equations, with one entry per pair of co-occurring feature values, so the data collected to the driver scales with
model size rather than input size. Every value gets a coefficient regardless of cardinality, and predictions do not
depend on partitioning.

A fitted model is a table of ``trait`` (feature name), ``value`` and ``effect`` (coefficient). Analysts can query it
directly, and scoring is a join.
"""

import logging
from collections.abc import Callable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    inline,
    lit,
    struct,
    zeroifnull,
)

from roadledger.functions import ColumnLike, column
from roadledger.operators.solver import ConvergenceError, conjugate_gradients
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Store
from roadledger.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

MODEL_TABLE = "model"
PREDICTIONS_TABLE = "predictions"
EVALUATION_TABLE = "evaluation"

# Feature name of the intercept term, which applies to every row.
INTERCEPT = "intercept"

# A logistic fit converges once every coefficient update is below this; the remaining error is roughly its square.
CONVERGENCE_TOLERANCE = 1e-3
MAX_STEP_SIZE = 2.0
MAX_NEWTON_STEPS = 50

# Coefficients keyed by term: "feature=value" (e.g. route=7), or just the feature name if the value is null.
Effects = dict[str, float]


class TrainingResult(NamedTuple):
    """A saved model with its holdout predictions and evaluation metrics."""

    model: DataFrame
    predictions: DataFrame
    evaluation: dict[str, float | None]


def traits(**features: ColumnLike) -> Column:
    """Build the ``traits`` feature struct used for training and scoring. Null is treated as its own category."""
    return struct(*(column(value).alias(name) for name, value in features.items()))


def score(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``score``: the intercept plus the coefficients of the row's feature values. Unseen values contribute 0."""
    scored = rows.withColumn(
        "score", model.filter(col("trait") == INTERCEPT).select("effect").scalar()
    )
    for field in rows.schema["traits"].dataType:
        coefficients = model.filter(col("trait") == field.name).select(
            col("value").try_cast(field.dataType).alias("_value"),
            col("effect").alias("_effect"),
        )
        scored = scored.join(
            coefficients, col("traits")[field.name].eqNullSafe(col("_value")), "left"
        )
        scored = scored.withColumn("score", col("score") + zeroifnull("_effect")).drop(
            "_value", "_effect"
        )
    return scored


def fit_linear(
    rows: DataFrame, label: Column, neutral: float = 0.0, shrinkage: float = 0.3
) -> DataFrame:
    """Fit a ridge regression on the ``traits`` column.

    ``shrinkage`` is the L2 penalty. It shrinks the coefficients of rare values towards 0 and the intercept towards
    ``neutral``, so the model is usable even without training data.
    """
    weight = col("weight")
    coefficients = _solve_newton_step(
        _cells(rows, label), weight, weight * (col("label") - neutral), {}, shrinkage
    )
    return _build_model_table(
        rows.sparkSession,
        coefficients | {INTERCEPT: neutral + coefficients.get(INTERCEPT, 0.0)},
    )


def fit_logistic(rows: DataFrame, label: Column, shrinkage: float = 30.0) -> DataFrame:
    """Fit a logistic regression using Newton's method. Scores are log odds; ``shrinkage`` is the L2 penalty."""
    aggregated, coefficients = materialize(
        _cells(rows, label.cast("double")), "training-cells"
    ), {INTERCEPT: 0.0}
    weight = col("weight")
    probability = 1 / (1 + exp(-col("score")))
    hessian_weight = weight * probability * (1 - probability)
    residual = weight * (col("label") - probability)
    for _ in range(MAX_NEWTON_STEPS):
        updates = _solve_newton_step(
            score(_build_model_table(rows.sparkSession, coefficients), aggregated),
            hessian_weight,
            residual,
            coefficients,
            shrinkage,
        )
        max_update = max(map(abs, updates.values()), default=0.0)
        damping = max(max_update / MAX_STEP_SIZE, 1.0)
        coefficients |= {
            term: coefficients.get(term, 0.0) + step / damping
            for term, step in updates.items()
        }
        if max_update < CONVERGENCE_TOLERANCE:
            return _build_model_table(rows.sparkSession, coefficients)
    raise ConvergenceError(f"the effects still change after {MAX_NEWTON_STEPS} steps")


def _cells(rows: DataFrame, label: Column) -> DataFrame:
    """Compute the mean ``label`` and the row count (``weight``) for each feature combination."""
    feature_names = rows.schema["traits"].dataType.names
    grouped = rows.select("traits.*", label.alias("label")).groupBy(feature_names)
    grouped = grouped.agg(avg("label").alias("label"), count("*").alias("weight"))
    return grouped.select(struct(feature_names).alias("traits"), "label", "weight")


def _solve_newton_step(
    aggregated: DataFrame,
    hessian_weight: Column,
    residual: Column,
    coefficients: Effects,
    shrinkage: float,
) -> Effects:
    """Return the Newton update for the penalised loss, given each row's Hessian weight and weighted residual."""
    feature_names = aggregated.schema["traits"].dataType.names
    terms = [
        lit(INTERCEPT),
        *(
            concat_ws("=", lit(name), col("traits")[name].cast("string"))
            for name in feature_names
        ),
    ]
    pairs = (
        struct(a.alias("a"), b.alias("b"))
        for a, b in combinations_with_replacement(terms, 2)
    )
    entries = aggregated.select(
        hessian_weight.alias("curvature"),
        residual.alias("error"),
        inline(array(*pairs)),
    )
    sums = entries.groupBy("a", "b").sum("curvature", "error").toArrow()
    a, b, weights, residuals = (values.to_numpy() for values in sums.columns)

    unique_terms, term_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    (a, b), size = term_indices.reshape(2, -1), len(unique_terms)
    penalty = np.where(unique_terms == INTERCEPT, min(shrinkage, 1.0), shrinkage)
    diagonal = np.bincount(a, weights * (a == b), size) + penalty
    off_diagonal = weights * (a != b)
    neg_gradient = np.bincount(a, residuals * (a == b), size) - penalty * [
        coefficients.get(term, 0.0) for term in unique_terms
    ]

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            diagonal * vector
            + np.bincount(a, off_diagonal * vector[b], size)
            + np.bincount(b, off_diagonal * vector[a], size)
        )

    return dict(
        zip(
            unique_terms,
            conjugate_gradients(
                hessian_vector_product, neg_gradient, diagonal
            ).tolist(),
        )
    )


def _build_model_table(spark: SparkSession, coefficients: Effects) -> DataFrame:
    # Do not round: summation order changes the last digits of each coefficient, but the errors cancel in their sum.
    parsed_terms = (
        (*term.partition("="), coefficient)
        for term, coefficient in coefficients.items()
    )
    rows = [
        (feature, value if has_value else None, coefficient)
        for feature, has_value, value, coefficient in parsed_terms
    ]
    return create_small_dataframe(
        spark, rows, "trait string, value string, effect double"
    )


def publish_model(
    model: DataFrame,
    store: Store,
    predict: Callable[[DataFrame], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
) -> TrainingResult:
    """Save the model, predict with the saved copy, and publish the model, predictions and metrics in one batch."""
    with store.begin() as batch:
        batch.replace(MODEL_TABLE, model.coalesce(1))
        batch.replace(PREDICTIONS_TABLE, predict(batch.read(MODEL_TABLE)))
        evaluation = evaluate(batch.read(PREDICTIONS_TABLE))
        batch.create(EVALUATION_TABLE, evaluation.schema, "json")
        batch.replace(EVALUATION_TABLE, evaluation)
    metrics = batch.read(EVALUATION_TABLE).first().asDict()
    logger.info("saved a model in %s; on held-out rows: %s", store.root, metrics)
    return TrainingResult(
        batch.read(MODEL_TABLE), batch.read(PREDICTIONS_TABLE), metrics
    )
