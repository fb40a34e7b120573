"""Migration of the operational database to a store usable as a source, with source-to-target reconciliation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadledger.operators.reconcile import compare
from roadledger.session import run_concurrently
from roadledger.sources.schemas import OPERATIONAL_TABLES
from roadledger.sources.store import Store
from roadledger.sources.tables import (
    MigratedSource,
    Source,
    has_table,
    read_table,
    create_small_dataframe,
    write_table,
)

_RECONCILIATION_SCHEMA = """
    table_name string, load_order int, source_rows bigint, target_rows bigint, min_id bigint, max_id bigint,
    null_cells bigint, differing_rows bigint"""


def migrate(
    spark: SparkSession,
    source: Source,
    target: str,
    tables: Sequence[str] = OPERATIONAL_TABLES,
) -> list[str]:
    """Copy and commit the tables one at a time in order, skipping any already migrated. Return the names copied."""
    pending = [
        name for name in tables if not has_table(spark, MigratedSource(target), name)
    ]
    for name in pending:
        write_table(read_table(spark, source, name), MigratedSource(target), name)
    return pending


def reconcile(
    spark: SparkSession,
    source: Source,
    target: str,
    tables: Sequence[str] = OPERATIONAL_TABLES,
) -> DataFrame:
    """Return one row per table with source and target row counts, a target profile and the mismatched row count."""
    snapshot = Store(spark, target).snapshot()

    def reconcile_table(name: str) -> tuple:
        target_df = snapshot.read(name)
        id_column = target_df.columns[0]
        null_cells = expr(
            " + ".join(f"count_if({column} IS NULL)" for column in target_df.columns)
        )
        diff = compare(
            read_table(spark, source, name),
            target_df,
            F.min(id_column),
            F.max(id_column),
            null_cells,
        )
        load_order = tables.index(name) + 1
        return (
            name,
            load_order,
            diff.original_rows,
            diff.copied_rows,
            *diff.profile,
            diff.differing_rows,
        )

    results = run_concurrently(
        spark, {name: partial(reconcile_table, name) for name in tables}
    )
    return create_small_dataframe(spark, results.values(), _RECONCILIATION_SCHEMA)
