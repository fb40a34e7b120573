"""Source systems: a folder of Parquet tables, a JDBC database or a migrated store, read with declared schemas."""

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from roadledger.sources import files
from roadledger.sources.schemas import OPERATIONAL_TABLES, SCHEMAS
from roadledger.sources.scratch import materialize
from roadledger.sources.store import Snapshot, Store

# Pass as ``stored_names`` for sources that use these shorter names for the trip timestamp columns.
SHORT_TIME_NAMES = {
    "departure_datetime": "departure_time",
    "arrival_datetime": "arrival_time",
}

# Environment variables that supply credentials for a plain JDBC URL, keeping them off the command line.
CREDENTIAL_VARIABLES = {
    "user": "ROADLEDGER_DB_USER",
    "password": "ROADLEDGER_DB_PASSWORD",
}

MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class ParquetSource:
    """Tables stored as ``<path>/<name>.parquet``, each a file or a directory of files.

    ``stored_names`` maps declared column names to physical column names, where they differ.
    """

    path: str
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def has(self, spark: SparkSession, name: str) -> bool:
        return files.exists(spark, f"{self.path}/{name}.parquet")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        table_path = f"{self.path}/{name}.parquet"
        if not self.stored_names:
            return spark.read.schema(SCHEMAS[name]).parquet(table_path)
        schema = StructType.fromDDL(SCHEMAS[name])
        stored_fields = [
            StructField(self.stored_names.get(c.name, c.name), c.dataType)
            for c in schema
        ]
        return (
            spark.read.schema(StructType(stored_fields))
            .parquet(table_path)
            .toDF(*schema.names)
        )

    def append(self, rows: DataFrame, name: str) -> None:
        rows.withColumnsRenamed(dict(self.stored_names)).write.parquet(
            f"{self.path}/{name}.parquet", "append"
        )


@dataclass(frozen=True)
class JdbcSource:
    """Tables in a JDBC database, read in parallel by ID range and written in batches.

    ``properties`` holds the credentials and other connection settings. ``connections`` limits the number of
    concurrent connections.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    stored_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    batch_rows: int = 10_000
    # Tables known to exist in the database. Jobs skip optional tables that are not listed here.
    tables: Sequence[str] = OPERATIONAL_TABLES

    def options(self, name: str) -> dict[str, str]:
        """Return the Spark JDBC options shared by reads and writes."""
        return {
            "url": self.url,
            "dbtable": name,
            "fetchsize": str(self.batch_rows),
            "batchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def has(self, spark: SparkSession, name: str) -> bool:
        return name in self.tables

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        stored_columns = [
            self.stored_names.get(column, column) for column in schema.names
        ]
        options = self.options(name)
        if schema[0].dataType.typeName() == "long":
            options |= self._id_ranges(spark, name, stored_columns[0])
        return self._load(spark, options).select(
            [
                col(source).cast(column.dataType).alias(column.name)
                for source, column in zip(stored_columns, schema)
            ]
        )

    def append(self, rows: DataFrame, name: str) -> None:
        writer = (
            rows.withColumnsRenamed(dict(self.stored_names))
            .write.format("jdbc")
            .mode("append")
        )
        writer.options(**self.options(name), numPartitions=self.connections).save()

    def _id_ranges(self, spark: SparkSession, name: str, key: str) -> dict[str, str]:
        bounds_query = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {name}) id_bounds"
        lower_bound, upper_bound = self._load(spark, self.options(bounds_query)).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": key,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _load(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        return spark.read.format("jdbc").options(**options).load()


class IncompleteMigration(RuntimeError):
    """The migration target is still missing some operational tables."""


@dataclass(frozen=True)
class MigratedSource:
    """A migration's target store, loaded one full table at a time. Readable once all operational tables exist."""

    path: str

    def finished(self, spark: SparkSession) -> Snapshot:
        snapshot = Store(spark, self.path).snapshot()
        if missing := [name for name in OPERATIONAL_TABLES if name not in snapshot]:
            raise IncompleteMigration(
                f"{self.path} lacks {', '.join(missing)}; run the migration again"
            )
        return snapshot

    def has(self, spark: SparkSession, name: str) -> bool:
        return name in Store(spark, self.path).snapshot()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.finished(spark).read(name)

    def append(self, rows: DataFrame, name: str) -> None:
        with Store(rows.sparkSession, self.path).begin() as batch:
            batch.append(name, rows)


SourceSystem = ParquetSource | JdbcSource | MigratedSource
Source = str | SourceSystem


def _resolve_source(spark: SparkSession, source: Source) -> SourceSystem:
    if isinstance(source, SourceSystem):
        return source
    if str(source).startswith("jdbc:"):
        credentials = {
            name: os.environ[key]
            for name, key in CREDENTIAL_VARIABLES.items()
            if key in os.environ
        }
        return JdbcSource(source, credentials)
    return (
        MigratedSource(str(source))
        if files.exists(spark, Store(spark, source).commit_path(0))
        else ParquetSource(str(source))
    )


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    return _resolve_source(spark, source).has(spark, name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table. A JDBC URL resolves to ``JdbcSource``, and a path to ``ParquetSource`` or ``MigratedSource``."""
    return _resolve_source(spark, source).read(spark, name)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the order of ``names``."""
    source_system = _resolve_source(spark, source)
    return [source_system.read(spark, name) for name in names]


def read_operational_tables(
    spark: SparkSession, source: Source
) -> dict[str, DataFrame]:
    """Return the six operational tables keyed by name, with parent tables first."""
    return dict(
        zip(OPERATIONAL_TABLES, read_tables(spark, source, *OPERATIONAL_TABLES))
    )


def read_table_snapshot(
    spark: SparkSession, source: Source, name: str, *columns: str
) -> DataFrame:
    """Read a table, or selected columns, as a snapshot that stays consistent across actions.

    File-based sources are listed once and their files are immutable. A JDBC table can change, so it is materialized.
    """
    df = read_table(spark, source, name).select(list(columns) or "*")
    return (
        materialize(df, name)
        if isinstance(_resolve_source(spark, source), JdbcSource)
        else df
    )


def write_table(rows: DataFrame, target: Source, name: str) -> None:
    """Append rows to a source table, conforming them to its declared schema."""
    _resolve_source(rows.sparkSession, target).append(
        rows.to(StructType.fromDDL(SCHEMAS[name])), name
    )


def read_stream(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an event table as a streaming file source.

    A backlog is processed in micro-batches of about ``max_batch_bytes``.
    """
    # With the default maxFileAge, Spark ignores files moved in more than a week after they were written.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    # The file source accepts a single file as well as a directory when the path is a glob.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of job parameters or counters, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
