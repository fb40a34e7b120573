"""Reconcile a table with a copy of it."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from roadledger.session import run_concurrently


class TableComparison(NamedTuple):
    """Row counts for both tables, the mismatch count, and the requested profile aggregates of the copy."""

    original_rows: int
    copied_rows: int
    # Number of rows on either side with no identical row on the other, counting duplicates.
    differing_rows: int
    profile: tuple


def compare(original: DataFrame, copy: DataFrame, *profile: Column) -> TableComparison:
    """Compare two tables ignoring row order, computing any ``profile`` aggregates of the copy in the same pass.

    Each side is scanned once for its row count and checksum (the sum of its 64-bit row hashes). The row-level
    diff, which requires a shuffle, runs only if these do not match.
    """
    copy = copy.select(*original.columns)
    tasks = {
        "original": partial(_checksum, original),
        "copy": partial(_checksum, copy, *profile),
    }
    expected, actual = run_concurrently(original.sparkSession, tasks).values()
    mismatch_count = 0
    if expected != actual[:2]:
        mismatch_count = (
            row_differences(original, copy).agg(F.sum(F.abs("surplus"))).first()[0] or 0
        )
    return TableComparison(expected[0], actual[0], mismatch_count, actual[2:])


def row_differences(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``surplus`` set to the original's count minus the copy's."""
    signed = original.withColumn("surplus", lit(1)).unionByName(
        copy.withColumn("surplus", lit(-1))
    )
    return (
        signed.groupBy(*original.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def _checksum(rows: DataFrame, *others: Column) -> Row:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *(isnull(name) for name in rows.columns))
    return rows.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)")), *others).first()
