"""Intermediate tables for jobs with corpus-sized shuffles."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources import files
from roadledger.sources.folders import read_folders, write_folder
from roadledger.sources.scratch import materialize, new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, delete its shuffle files and return a scan of the output."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and drop the intermediate tables it created."""
    return _write_result(spark, new_scratch_path(spark, label), compute)


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, computing it if missing. Writes are staged so partial output is never visible."""
    if not files.exists(spark, path):
        _write_result(spark, staging_path := f"{path}.{uuid4().hex}.draft", compute)
        fs, target_path = files.get_fs_and_path(spark, path)
        if not fs.rename(files.get_fs_and_path(spark, staging_path)[1], target_path):
            raise OSError(f"{staging_path} could not be renamed to {path}")
    return spark.read.parquet(path)


def _write_result(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    with scratch_scope(spark):
        df = compute()
        with _enable_shuffle_cleanup(spark):
            write_folder(df, path, {})
    return read_folders(spark, [path], df.schema)
