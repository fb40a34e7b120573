"""Exact decimal arithmetic and small numeric helpers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_mod, when

from roadledger.functions import ColumnLike, column


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike, scale: int) -> Column:
    """Return the exact quotient of two decimals, rounded half away from zero, or null for a zero denominator.

    Spark's division rounds high-precision decimals to as few as six places, and double rounding can change the last
    digit. Subtracting the remainder first makes the division exact at ``scale + 1`` decimal places.
    """
    numerator = column(numerator)
    denominator = column(denominator)
    remainder = try_mod(numerator, denominator * lit(Decimal(1).scaleb(-scale - 1)))
    return F.round(try_divide(numerator - remainder, denominator), scale)


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the unrounded quotient as a double, or null for a zero denominator."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def amount_or_zero(value: ColumnLike, precision: int = 20) -> Column:
    """Cast an amount to a decimal with scale 2, replacing null with 0."""
    return coalesce(column(value), lit(0)).cast(f"decimal({precision},2)")


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def bucketize(
    value: ColumnLike, lower_bounds: Mapping[str, float], below: str
) -> Column:
    """Return the label with the greatest lower bound <= ``value``, or ``below`` if none. Nulls are preserved."""
    value = column(value)
    label = when(value.isNull(), None)
    for name, lower_bound in sorted(
        lower_bounds.items(), key=lambda bucket: bucket[1], reverse=True
    ):
        label = label.when(value >= lower_bound, name)
    return label.otherwise(below)
