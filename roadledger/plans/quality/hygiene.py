"""Duplicate detection and column profiling, for data quality issues that the five checks do not cover."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    xxhash64,
)

from roadledger.operators.joins import skew_join
from roadledger.sources.scratch import materialize


def find_duplicate_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find rows that match a row with a lower ID on all non-ID columns. The ID is each table's first column.

    ``original_id`` is the lowest ID in a duplicate group and ``entries`` is the group size. Only 64-bit row hashes
    are shuffled for the full tables; the few rows with matching hashes are then compared by value.
    """
    hashed_tables = {
        name: df.withColumn("_fingerprint", xxhash64(lit(name), *df.columns[1:]))
        for name, df in tables.items()
    }
    hashes = reduce(
        DataFrame.union, (df.select("_fingerprint") for df in hashed_tables.values())
    )
    duplicate_hashes = materialize(
        hashes.groupBy("_fingerprint").count().filter("count > 1"),
        "shared-fingerprints",
    )

    def find_candidates(name: str) -> DataFrame:
        id_column, *value_columns = tables[name].columns
        record = array(*(col(column).cast("string") for column in value_columns))
        matches = hashed_tables[name].join(
            duplicate_hashes.select("_fingerprint"), "_fingerprint"
        )
        return matches.select(
            lit(name).alias("table_name"),
            col(id_column).alias("row_id"),
            record.alias("record"),
        )

    group_keys = ["table_name", "record"]
    candidates = materialize(
        reduce(DataFrame.union, map(find_candidates, tables)), "suspects"
    )
    groups = candidates.groupBy(group_keys).agg(
        F.min("row_id").alias("original_id"), count("*").alias("entries")
    )
    return (
        skew_join(candidates, groups, group_keys)
        .filter(col("row_id") != col("original_id"))
        .select("table_name", "row_id", "original_id", "entries")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row and null counts for every column.

    String columns also report ``blanks`` (count of empty or space-only values) and ``longest`` (maximum length).
    """

    def build_column_stats(column: str, dtype: str) -> Column:
        is_string = dtype == "string"
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("rows"),
            count_if(isnull(column)).alias("nulls"),
            (count_if(trim(column) == "") if is_string else lit(None))
            .cast("bigint")
            .alias("blanks"),
            (F.max(length(column)) if is_string else lit(None))
            .cast("int")
            .alias("longest"),
        )

    def profile_table(name: str) -> DataFrame:
        stats = array(
            *(
                build_column_stats(column, dtype)
                for column, dtype in tables[name].dtypes
            )
        )
        return (
            tables[name]
            .agg(stats.alias("columns"))
            .select(lit(name).alias("table_name"), inline("columns"))
        )

    return reduce(DataFrame.union, map(profile_table, tables))
