"""Strict integer parsing, and sums that raise on overflow regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linemill.functions.columns import ColumnLike, as_column


def parse_integer(text: ColumnLike, data_type: DataType | str = "bigint") -> Column:
    """Parse an optional sign followed by ASCII digits. Return null for malformed or out-of-range input.

    A plain cast is too lenient for validation because it accepts surrounding whitespace.
    """
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``/``, it avoids floating point, so it stays exact for large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def checked_add(left: ColumnLike, right: ColumnLike) -> Column:
    """Add two non-null 64-bit integers, raising on overflow."""
    return _raise_on_overflow(F.try_add(left, right))


def checked_sum(values: ColumnLike) -> Column:
    """Sum a non-empty group of non-null 64-bit integers, raising on overflow."""
    return _raise_on_overflow(F.try_sum(values))


def _raise_on_overflow(total: Column) -> Column:
    return F.coalesce(total, F.raise_error("Sum overflows 64 bits"))
