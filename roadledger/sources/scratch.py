"""Scratch tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage in a way that survives executor loss, and gives the
optimizer accurate size statistics. Only the randomly named folders created by this module are ever deleted.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from roadledger.sources.files import get_fs_and_path
from roadledger.sources.folders import read_folders, write_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark)}/roadledger-{uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def get_application_folder(spark: SparkSession) -> str:
    """Get or create a shared scratch folder that is deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        folder = _create_scratch_folder(spark)
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing ``scratch_scope`` or otherwise on application exit."""
    return f"{_scope.get() or get_application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so they do not accumulate across job runs."""
    folder = _create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that reads it."""
    return materialize_with_totals(rows, label)[0]


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, totals = materialize_with_totals(rows, label, rows=count("*"))
    return materialized_df, totals["rows"]


def materialize_with_totals(
    rows: DataFrame, label: str, /, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the values of the global aggregates in ``totals``."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    values = write_folder(rows, path, totals)
    return read_folders(spark, [path], rows.schema), values
