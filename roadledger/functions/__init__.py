"""Column expressions that use only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value
