"""Cold backups: the operational tables as CSV and the app's event log as JSON."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.reconcile import compare
from roadledger.session import run_concurrently
from roadledger.sources.archive import read_archive, write_archive
from roadledger.sources.schemas import OPERATIONAL_TABLES, SCHEMAS
from roadledger.sources.tables import Source, read_table

FORMATS = {**dict.fromkeys(OPERATIONAL_TABLES, "csv"), "app_events": "json"}


class ArchiveMismatchError(RuntimeError):
    """Raised when a restored table does not match its source."""


def back_up(
    spark: SparkSession, source: Source, archive: str, compression: str = "none"
) -> None:
    """Write every table to a new archive and verify that it restores. ``compression`` is a codec such as 'gzip'."""
    write_tasks = {
        name: partial(
            write_archive,
            read_table(spark, source, name),
            f"{archive}/{name}",
            file_format,
            compression,
        )
        for name, file_format in FORMATS.items()
    }
    run_concurrently(spark, write_tasks)
    verify(spark, source, archive)


def restore(spark: SparkSession, archive: str, table_name: str) -> DataFrame:
    """Restore a table using only the archive files."""
    return read_archive(
        spark, f"{archive}/{table_name}", FORMATS[table_name], SCHEMAS[table_name]
    )


def verify(spark: SparkSession, source: Source, archive: str) -> None:
    """Raise ``ArchiveMismatchError`` if any restored table differs from its source."""
    compare_tasks = {
        name: partial(
            compare, read_table(spark, source, name), restore(spark, archive, name)
        )
        for name in FORMATS
    }
    diffs = run_concurrently(spark, compare_tasks)
    if mismatches := {
        name: diff.differing_rows for name, diff in diffs.items() if diff.differing_rows
    }:
        raise ArchiveMismatchError(f"rows that differ in {archive}: {mismatches}")
