"""Helpers for building small source datasets and comparing query results."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.sources.schemas import SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a test value to an Arrow type: numbers to decimals, strings to dates or timestamps, tuples to structs."""
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return at(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if pa.types.is_struct(data_type):
        field_values = (
            value if isinstance(value, Mapping) else dict(zip(data_type.names, value))
        )
        assert set(field_values) <= set(data_type.names), field_values
        return {
            field.name: _coerce_value(field_values.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    return value


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or sequences in column order, filling omitted columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(arrow_schema)) for row in rows], arrow_schema
    )


def add_file(
    folder: Path | str, name: str, rows: Iterable[Mapping | Sequence] | pa.Table
) -> None:
    """Append one Parquet part file to a source table."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[name], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_source(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write a source dataset with the given rows and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return rows sorted ascending with nulls first. Doubles are compared last because they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_keys, [value for value in row if isinstance(value, float)]

    return sorted(tuples(rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB result, including row order if the SQL ends with ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(source, sql)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    collect_rows = (
        tuples if sql.strip().splitlines()[-1].startswith("ORDER BY") else sorted_tuples
    )
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_plan_node_rows(
    df: DataFrame, node_pattern: str, metric: str = "numOutputRows"
) -> int:
    """Sum a row-count metric over the topmost executed plan nodes whose description matches the pattern."""

    def sum_metric(node) -> int:
        if re.match(node_pattern, node.simpleString(10)):
            return node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        return sum(
            sum_metric(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def make_numbered_rows(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts for the named columns, filling the first column with sequential IDs starting at 1."""
    return [
        dict(zip(columns.split(), (row_id, *row), strict=True))
        for row_id, row in enumerate(rows, 1)
    ]
