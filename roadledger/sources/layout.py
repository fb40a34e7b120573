"""Partitioned, clustered and bucketed file layouts that use data skipping in place of indexes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing, registered in the catalog as ``table``. Identically bucketed tables join without a shuffle.

    A bucketed join reads each bucket in a single task, so avoid bucketing on a skewed key.
    """

    table: str
    key: str
    count: int


@dataclass(frozen=True)
class Layout:
    """``folders`` maps partition columns to SQL expressions; each partition is range-clustered on ``cluster_by``.

    Ending ``cluster_by`` with a unique column lets a skewed value spread across several files and tasks.
    """

    cluster_by: Sequence[str]
    folders: Mapping[str, str] = field(default_factory=dict)


def write_clustered(
    df: DataFrame, path: str, layout: Layout, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write all rows unchanged to a new location and return the stored table, including its partition columns."""
    spark = df.sparkSession
    output_df = df.withColumns(
        {name: expr(expression) for name, expression in layout.folders.items()}
    )
    if buckets:
        writer = output_df.repartition(buckets.count, buckets.key).write.partitionBy(
            list(layout.folders)
        )
        writer.bucketBy(buckets.count, buckets.key).sortBy(
            *layout.cluster_by
        ).saveAsTable(buckets.table, path=path)
        return spark.table(buckets.table)
    sort_columns = [*layout.folders, *layout.cluster_by]
    output_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.parquet(path, partitionBy=list(layout.folders))
    return spark.read.schema(output_df.schema).parquet(path)
