"""Skew-tolerant joins. None forces a broadcast: Spark chooses one when a side is small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from roadledger.operators.ordered import forward_fill, scan


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions regardless of the surrounding plan.

    AQE splits a skewed join partition only when both sides come directly from a shuffle and the next operator does
    not rely on the join's partitioning. An aggregate or another join on the same key breaks either condition, and
    a single task then processes the hot key. Adding the key's hash as a join key gives the join its own shuffles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if mismatched_keys := [
        key for key in keys if df.schema[key].dataType != lookup.schema[key].dataType
    ]:
        raise TypeError(
            f"equal values of different types hash differently; cast {', '.join(mismatched_keys)} first"
        )
    left, right = (side.withColumn("_spread", F.hash(*keys)) for side in (df, lookup))
    return left.join(right, [*keys, "_spread"], how).drop("_spread")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
    row_id: str,
) -> DataFrame:
    """Left-join each row to the latest version of its key with ``valid_from <= at``.

    ``versions`` must be unique by key and ``valid_from``; its other columns are added. Both sides are unioned into
    one timeline, so the work is linear even when a key has many rows and many versions. ``row_id`` breaks ties
    between rows with the same timestamp so that they too can be distributed across tasks.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, valid_from)]
    changes = versions.dropna(subset=[*keys, valid_from]).select(
        *keys,
        col(valid_from).alias(at),
        lit(False).alias("_is_row"),
        struct(*value_cols).alias("_version"),
    )
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    filled = scan(
        timeline, keys, [at, "_is_row", row_id], _in_force=forward_fill("_version")
    )
    return filled.filter("_is_row").select(*df.columns, "_in_force.*")
