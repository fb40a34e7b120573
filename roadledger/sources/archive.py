"""Lossless CSV and JSON archives.

CSV cannot distinguish null from a string equal to its null marker, and embedded line breaks make a file
unsplittable. CSV string values are therefore percent-encoded where needed, which guarantees one record per
line and a null marker that cannot collide with any value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

# Order matters: the percent sign must be encoded first and decoded last.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00"}

_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": "%N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
}

# Spark writes only millisecond precision by default. Reads omit the pattern because the default parser
# handles this format and is faster.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_archive(
    rows: DataFrame, path: str, file_format: str, compression: str = "none"
) -> None:
    """Write a new 'csv' or 'json' archive. An existing one is never overwritten."""
    encoded_df = _map_string_columns(rows, _encode) if file_format == "csv" else rows
    writer = encoded_df.write.format(file_format).options(**_OPTIONS[file_format])
    writer.options(timestampNTZFormat=_TIME_FORMAT, compression=compression).save(path)


def read_archive(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read an archive, failing on malformed records instead of parsing them as nulls."""
    df = (
        spark.read.format(file_format)
        .options(**_OPTIONS[file_format], mode="FAILFAST")
        .schema(schema)
        .load(path)
    )
    return _map_string_columns(df, _decode) if file_format == "csv" else df


def _map_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {name: transform(col(name)) for name, dtype in rows.dtypes if dtype == "string"}
    )


def _encode(text: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _decode(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(char))
    return text
