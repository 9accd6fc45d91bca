"""Small helpers for writing column expressions."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_salt(column_names: Iterable[str]) -> Column:
    """Return a per-row salt for distributing the rows of one key across several tasks.

    The input partition ID distinguishes identical rows. Neither it nor the given columns depend on row order,
    so a retried task produces the same salts, which ``rand`` does not guarantee.
    """
    return F.xxhash64(*column_names, F.spark_partition_id())


def hash_isin(column_names: Iterable[str], hashes: Collection[int]) -> Column:
    """Check whether the ``xxhash64`` of the given columns is in ``hashes``.

    The list is sent to the JVM as a single SQL string, whereas ``isin`` would make one Py4J call per value.
    """
    if not hashes:
        return F.lit(False)
    quoted_columns = ", ".join(f"`{name}`" for name in column_names)
    return F.expr(
        f"xxhash64({quoted_columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
