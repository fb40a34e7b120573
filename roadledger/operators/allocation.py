"""Random parent assignment, row expansion and proportional allocation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from roadledger.functions.draws import KeyedRandom
from roadledger.functions.numeric import ratio
from roadledger.operators.joins import skew_join
from roadledger.operators.ordered import position, scan
from roadledger.session import get_shuffle_partitions

ROWS_PER_BLOCK = 10_000


def assign_parent(
    df: DataFrame, parents: DataFrame, parent_id: str, rng: KeyedRandom
) -> DataFrame:
    """Join each row to a parent sampled uniformly with replacement, or to nulls if ``parents`` is empty.

    Parents are numbered in id order and joined on a random row number, so this scales to any number of parents.
    """
    indexed_parents = scan(parents, [], [parent_id], _drawn=position())
    random_index = rng.integer(parent_id, 1, max(parents.count(), 1))
    return (
        df.withColumn("_drawn", random_index)
        .join(indexed_parents, "_drawn", "left")
        .drop("_drawn")
    )


def repeat_rows(df: DataFrame, key: str, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 1-based index in ``index_col``.

    Rows are first exploded into blocks and repartitioned, so a very large count is spread across tasks.
    """
    block_starts = sequence(lit(1).cast("bigint"), count_col, lit(ROWS_PER_BLOCK))
    block = sequence("_first", least(col("_first") + (ROWS_PER_BLOCK - 1), count_col))
    return (
        df.filter(col(count_col) > 0)
        .withColumn("_first", explode(block_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), key, "_first")
        .select(*df.columns, explode(block).alias(index_col))
    )


def allocate(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    weight: Column,
    min_amount: Decimal = Decimal(0),
) -> DataFrame:
    """Allocate each group's ``total`` across its rows in proportion to ``weight``.

    Adds ``share`` and ``allocated``, which is at least ``min_amount`` and is rounded half-even to 2 decimals; the
    minimum can cause a group to exceed its total. Null and negative weights count as 0, and a group with no
    positive weight is split evenly. Rows whose group is not in ``totals`` are dropped.
    """
    weighted = df.withColumn("_claim", when(weight > 0, weight))
    group_stats = weighted.groupBy(*keys).agg(
        F.sum("_claim").alias("_claimed"), count("*").alias("_members")
    )
    joined = skew_join(
        weighted, group_stats.join(totals.select(*keys, "total"), list(keys)), keys
    )

    weight_type = weighted.schema["_claim"].dataType
    sum_type = group_stats.schema["_claimed"].dataType
    row_weight = coalesce(
        "_claim", col("_claimed").isNull().cast("int").cast(weight_type)
    )
    total_weight = coalesce("_claimed", col("_members").cast(sum_type))
    allocated = bround(
        greatest(col("total") * row_weight / total_weight, lit(min_amount)), 2
    )
    return joined.select(
        *df.columns,
        ratio(row_weight, total_weight).alias("share"),
        allocated.cast(DecimalType(18, 2)).alias("allocated"),
    )
