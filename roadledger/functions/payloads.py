"""Strictly typed access to JSON payloads through Spark's variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode_outer,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from roadledger.functions import ColumnLike, column

# JSON values treated as missing, as serialized by Spark.
_BLANK_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON value.

    For duplicate keys the last value is used, provided the session is configured with ``session.PAYLOAD_SETTINGS``.
    """
    # Spark ignores anything after the first JSON value. Wrapped in an array, trailing text either causes a parse
    # error or displaces the checksum expected as the second element.
    checksum = xxhash64(json_col)
    wrapped = try_parse_json(
        concat(lit("["), json_col, lit(","), checksum.cast("string"), lit("]"))
    )
    # The generator blocks predicate pushdown, so each string is parsed once however often it is referenced.
    parsed_df = df.withColumn(output_col, explode_outer(array(wrapped)))
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == checksum
    return parsed_df.withColumn(
        output_col,
        explode_outer(array(when(is_single_value, field(output_col, "[0]")))),
    )


def field(value: ColumnLike, path: str) -> Column:
    """Return the variant at a path such as ``device.app``, or null if the path does not exist."""
    return try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", "variant"
    )


def object_fields(value: ColumnLike) -> Column:
    """Return the top-level fields as a map, or null if the value is not an object."""
    return column(value).try_cast("map<string, variant>")


def is_blank(value: Column) -> Column:
    """Check whether the value is missing, null, false, zero or empty."""
    return coalesce(to_json(value).isin(*_BLANK_VALUES), lit(True))


def as_text(value: Column) -> Column:
    """Extract a JSON string; return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits; return null otherwise, including for ``"7"`` and ``7.0``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract any JSON number as a double; return null for other types."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_timestamp(value: Column) -> Column:
    """Parse a valid timestamp formatted like 2026-06-01T08:30:00; return null otherwise."""
    text = as_text(value)
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )
