"""Split parsed input lines into valid and rejected rows.

A parser returns the raw ``line``, the typed fields, and a ``verdict`` that is either ``VERDICT_OK`` or the
rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT_OK = "ok"


def add_columns_without_pushdown(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive named columns, preventing predicate pushdown of later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a line would be split
    again for every condition. It cannot push such a filter below a generator, so a single-row one is used here.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def is_valid_row() -> Column:
    """Return a predicate that is true for rows that passed validation."""
    return F.col("verdict") == VERDICT_OK


def filter_valid_rows(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows without ``line`` and ``verdict``. In strict mode, any invalid row fails the job."""
    return (
        fail_on_bad_lines(parsed_df) if strict else parsed_df.filter(is_valid_row())
    ).drop("line", "verdict")


def filter_rejected_rows(parsed_df: DataFrame, *source_columns: str) -> DataFrame:
    """Return the ``source_columns``, verdict and raw line of each row that failed validation."""
    return parsed_df.filter(~is_valid_row()).select(*source_columns, "verdict", "line")


def fail_on_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Pass rows through, failing the job on the first invalid one. The check is a filter, so it is never pruned."""
    source_columns = [
        name
        for name in ("file_path", "file_name", "line_no")
        if name in parsed_df.columns
    ]
    message = F.concat(
        F.lit("Bad input line: "),
        F.to_json(F.struct(*source_columns, "verdict", "line")),
    )
    return parsed_df.filter(F.assert_true(is_valid_row(), message).isNull())
