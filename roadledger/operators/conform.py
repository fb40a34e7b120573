"""Conform rows to a target schema, rejecting invalid rows without failing the job."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)


class ConformResult(NamedTuple):
    """Valid and rejected rows from schema validation. Valid rows have the target columns and types."""

    fitting: DataFrame
    # The unmodified source rows, plus ``failed_columns``: comma-separated column names in schema order.
    rejected: DataFrame


def storage_schema(ddl: str) -> StructType:
    """Parse a DDL column list, dropping length limits and NOT NULL constraints, which files cannot enforce."""
    return StructType(
        [
            StructField(c.name, _storage_type(c.dataType))
            for c in StructType.fromDDL(ddl)
        ]
    )


def _storage_type(declared_type: DataType) -> DataType:
    return StringType() if isinstance(declared_type, VarcharType) else declared_type


def conform(
    df: DataFrame, ddl: str, defaults: Mapping[str, Column] | None = None
) -> ConformResult:
    """Split ``df`` into valid and rejected rows according to a DDL column list.

    A column fails when it is null but declared NOT NULL, exceeds its VARCHAR limit in code points, or
    cannot be cast to its type. Strings are never truncated; fractional values are rounded for integer columns.
    Missing columns are filled from ``defaults``, or with null.
    """
    columns, failures = _build_casts_and_checks(df, ddl, defaults or {})
    is_invalid = _any_of(failures.values())
    failed_columns = concat_ws(
        ",", *(when(failure, name) for name, failure in failures.items())
    )
    return ConformResult(
        df.filter(~is_invalid).select(columns),
        df.filter(is_invalid).withColumn("failed_columns", failed_columns),
    )


def violates_schema(df: DataFrame, ddl: str) -> Column:
    """Return a predicate for rows that ``conform`` would reject, checking only the columns present in ``df``."""
    _, failures = _build_casts_and_checks(df, ddl, {})
    return _any_of(failures[name] for name in df.columns if name in failures)


def _build_casts_and_checks(
    df: DataFrame, ddl: str, defaults: Mapping[str, Column]
) -> tuple[list[Column], dict[str, Column]]:
    """Return the target column expressions and a failure condition for each column that needs validation."""
    source_types = {field.name: field.dataType for field in df.schema}
    columns, failures = [], {}
    for target in StructType.fromDDL(ddl):
        name = target.name
        storage_type = _storage_type(target.dataType)
        source = value = (
            col(name) if name in source_types else defaults.get(name, lit(None))
        )
        checks = []
        if source_types.get(name) != storage_type:
            if isinstance(source_types.get(name), FractionalType) and isinstance(
                storage_type, IntegralType
            ):
                value = F.round(value)
            value = value.try_cast(storage_type)
            if name in source_types:
                checks.append(source.isNotNull() & value.isNull())
        if not target.nullable:
            checks.append(source.isNull())
        if isinstance(target.dataType, VarcharType):
            checks.append(value.isNotNull() & (length(value) > target.dataType.length))
        if checks:
            failures[name] = _any_of(checks)
        columns.append(value.alias(name))
    return columns, failures


def _any_of(conditions) -> Column:
    combined = lit(False)
    for condition in conditions:
        combined |= condition
    return combined
