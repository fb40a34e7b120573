"""Write DataFrames to new folders and read them back."""

from collections.abc import Mapping, Sequence
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}

# Observed metrics arrive as a listener event, which an overloaded application may drop.
OBSERVATION_WAIT_SECONDS = 30


def write_folder(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    file_format: str = "parquet",
    page_rows: int | None = None,
) -> dict[str, Any]:
    """Write ``df`` and return the values of the aggregates in ``metrics``, computed in the same pass.

    Metrics are observed in the write stage, where Spark counts each task once regardless of retries. They are
    recomputed from the written files only if the observation is lost. A low ``page_rows`` produces smaller Parquet
    pages, which improves page skipping when filtering sorted data.
    """
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    observed_df = df.observe(observation, *aggregates) if metrics else df
    page_options = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    observed_df.write.format(file_format).options(
        **_OPTIONS[file_format], **page_options
    ).save(path)
    if not metrics:
        return {}
    if values := _await_observation(observation):
        return values
    return (
        read_folders(df.sparkSession, [path], df.schema, file_format)
        .agg(*aggregates)
        .first()
        .asDict()
    )


def _await_observation(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout."""
    values = {}
    thread = Thread(target=lambda: values.update(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_WAIT_SECONDS)
    return values


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all ``paths`` into one DataFrame, which is empty if no paths are given."""
    df = (
        spark.read.format(file_format)
        .options(**_OPTIONS[file_format])
        .schema(schema)
        .load(list(paths))
    )
    return df if paths else df.filter("false")
