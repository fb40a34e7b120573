"""Ridge regression on categorical factors, one of which may have too many levels to fit on one machine.

The high-cardinality factor is the subject, such as the vehicle's driver; the others are controls, such as route and
vehicle type. Given the control effects, each subject's effect is a shrunken mean of its residuals. Substituting
that into the normal equations leaves a system in the controls alone. It is solved matrix-free: each solver
iteration is one pass over the subjects, and only one value per control level is collected.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, concat, explode, lit, struct

from roadledger.operators.joins import skew_join
from roadledger.operators.solver import conjugate_gradients
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import create_small_dataframe


def ridge_effects(
    cells: DataFrame, subject: str, controls: Sequence[str], penalty: float
) -> DataFrame:
    """Return the ``effect`` of each ``subject``, adjusted for ``controls``, and its observation count ``rows``.

    The additive effects minimise squared error with an L2 penalty weighted by ``penalty``. ``cells`` is
    a materialized table with one row per combination of the non-null factors, holding the observation count
    in ``rows`` and the sum of responses in ``total``.
    """
    labels = [concat(lit(f"{name}="), col(name).cast("string")) for name in controls]
    levels = (
        cells.select(explode(array(*labels)).alias("level"), "rows")
        .groupBy("level")
        .sum("rows")
    )
    level_names, level_counts = levels.toArrow().sort_by("level").columns

    indexed_cells, index_cols = _look_up(
        cells, labels, level_names, np.arange(len(level_names))
    )
    # The list size is bounded: a subject has at most one cell per combination of control levels.
    subject_cells = collect_list(
        struct(array(*index_cols).cast("array<int>"), "rows", "total")
    ).alias("cells")
    subjects = materialize(
        indexed_cells.groupBy(subject).agg(subject_cells).select("cells"), "subjects"
    )
    effects = conjugate_gradients(
        lambda direction: _partial_out_subjects(
            subjects, len(level_names), penalty, direction
        )
        + penalty * direction,
        _partial_out_subjects(subjects, len(level_names), penalty),
        level_counts.to_numpy() + penalty,
    )

    cells_with_effects, effect_cols = _look_up(cells, labels, level_names, effects)
    residual_sum = F.sum(col("total") - col("rows") * sum(effect_cols))
    return cells_with_effects.groupBy(subject).agg(
        F.sum("rows").alias("rows"),
        (residual_sum / (F.sum("rows") + penalty)).alias("effect"),
    )


def _look_up(
    cells: DataFrame,
    labels: list[Column],
    level_names: pa.ChunkedArray,
    values: np.ndarray,
) -> tuple[DataFrame, list[Column]]:
    """Join each control level's value onto ``cells`` and return the result with the added value columns."""
    lookup = create_small_dataframe(
        cells.sparkSession,
        zip(level_names.to_pylist(), values.tolist()),
        "_level string, _value double",
    )
    for i, label in enumerate(labels):
        cells = skew_join(
            cells.withColumn("_level", label),
            lookup.toDF("_level", f"_value{i}"),
            "_level",
        )
    return cells, [col(f"_value{i}") for i in range(len(labels))]


def _partial_out_subjects(
    subjects: DataFrame,
    num_levels: int,
    penalty: float,
    effects: np.ndarray | None = None,
) -> np.ndarray:
    """Sum the residuals per control level after subtracting the subject effects from the responses.

    Uses the responses predicted by ``effects`` if given, otherwise the observed responses.
    """

    def sum_residuals(batches):
        sums = np.zeros(num_levels)
        for batch in filter(len, batches):
            subject_indices = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
            )
            levels, counts, totals = batch["cells"].flatten().flatten()
            levels = levels.flatten().to_numpy().reshape(len(subject_indices), -1)
            counts = counts.to_numpy()
            totals = (
                totals.to_numpy()
                if effects is None
                else counts * effects[levels].sum(axis=1)
            )
            subject_effects = np.bincount(subject_indices, totals) / (
                np.bincount(subject_indices, counts) + penalty
            )
            sums += np.bincount(
                levels.ravel(),
                (totals - counts * subject_effects[subject_indices]).repeat(
                    levels.shape[1]
                ),
                num_levels,
            )
        yield pa.record_batch({"level": np.arange(num_levels), "net": sums})

    residual_sums = (
        subjects.mapInArrow(sum_residuals, "level bigint, net double")
        .groupBy("level")
        .sum("net")
    )
    return residual_sums.toArrow().sort_by("level")[1].to_numpy()
