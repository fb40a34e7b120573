"""Helpers for reading corpus tables and deriving row keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Composite key of a document. The version is a hash of the text and distinguishes texts that share an id.
ROW_KEY = ["doc_id", "version"]


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the table stored at ``<corpus_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def select_texts(documents: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``, replacing null text with an empty string.

    ``whole_rows`` also nests the input columns in a ``row`` struct, avoiding name collisions with intermediate columns.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    columns = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("version"),
        text.alias("text"),
    ]
    return documents.select(
        *columns, *([struct("*").alias("row")] if whole_rows else [])
    )


def select_texts_with_rows(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` with whole rows, clearing ``row.text`` to avoid storing the text twice."""
    return select_texts(documents, whole_rows=True).withColumn(
        "row", col("row").withField("text", lit(""))
    )


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace fields of the same name."""
    row = col("row")
    for name in extra_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
