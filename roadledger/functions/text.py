"""String expressions for names, statuses and serial codes."""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    repeat,
    trim,
    when,
)

from roadledger.functions import ColumnLike, column

# A license plate is three letters followed by a number from 100 to 999.
_PLATE_NUMBERS = 900
PLATE_CAPACITY = len(ascii_uppercase) ** 3 * _PLATE_NUMBERS


def full_name(
    first_name: ColumnLike = "first_name", last_name: ColumnLike = "last_name"
) -> Column:
    """Concatenate the non-null name parts with a space, without trimming."""
    return concat_ws(" ", first_name, last_name)


def equals_normalized(text: ColumnLike, expected: str) -> Column:
    """Check whether the trimmed, lowercased text equals ``expected``, which must be lowercase. False for null."""
    return lower(trim(text)).eqNullSafe(expected)


def serial_code(prefix: str, serial: ColumnLike, min_digits: int) -> Column:
    """Format a code like ``EMP0007``. The serial number is zero-padded and never truncated."""
    serial_str = column(serial).cast("string")
    return concat(
        lit(prefix), repeat(lit("0"), min_digits - length(serial_str)), serial_str
    )


def plate_code(serial: ColumnLike) -> Column:
    """Map a zero-based serial number to a license plate: AAA100, AAA101 and so on.

    After ZZZ999 the sequence wraps around with a suffix, as in AAA100-1, so each serial gets a unique plate.
    """
    serial = column(serial)
    alphabet = lit(list(ascii_uppercase))
    letters = [
        get(alphabet, (_quotient(serial, _PLATE_NUMBERS * 26**power) % 26).cast("int"))
        for power in (2, 1, 0)
    ]
    series = _quotient(serial, PLATE_CAPACITY)
    plate = concat(*letters, (100 + serial % _PLATE_NUMBERS).cast("string"))
    return concat_ws("-", plate, when(series > 0, series.cast("string")))


def _quotient(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
