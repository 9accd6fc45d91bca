"""Writers for plain, sorted and partitioned outputs.

Text output is tab-separated UTF-8 with LF line endings and no header or quoting. Unlike Parquet, it cannot
distinguish null from an empty string. Every writer fails if the path exists and writes a ``_SUCCESS`` marker last.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, row_salt
from linemill.functions.text import tsv_line
from linemill.sources.folders import make_folder

Format = Literal["text", "parquet"]

# Output subfolder for records rejected by a lenient job. The leading underscore hides it from readers.
QUARANTINE_DIR = "_quarantine"


def to_tsv_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Concatenate all columns except ``keep`` into a tab-separated ``line``. A line break in them fails the job."""
    line = F.col("line")
    has_line_break = line.contains("\n") | line.contains("\r")
    error = F.raise_error(
        F.concat(F.lit("A line break cannot be written inside a line: "), line)
    )
    lines_df = df.select(
        *keep,
        tsv_line(*[name for name in df.columns if name not in keep]).alias("line"),
    )
    return lines_df.withColumn("line", F.when(has_line_break, error).otherwise(line))


def write_rows(
    df: DataFrame, path: str, fmt: Format = "text", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` without a shuffle, preserving its partitioning and row order."""
    if fmt == "text":
        df = to_tsv_lines(df, keep=partition_by)
    df.write.mode("errorifexists").partitionBy(*partition_by).format(fmt).save(path)


def write_sorted(
    df: DataFrame, path: str, order_by: Sequence[ColumnLike], fmt: Format = "text"
) -> None:
    """Write files that are globally sorted when read in file name order. Strings sort by their UTF-8 bytes."""
    write_rows(_sort_with_salt(df, order_by), path, fmt)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    order_by: Sequence[ColumnLike],
    fmt: Format = "text",
) -> None:
    """Write one sorted partition per value of ``partition_col``, as the folder ``<partition_col>=<value>``.

    The shuffle range-partitions on both the partition column and the sort keys, so a skewed partition is written
    by many tasks as multiple files, which are sorted when read in file name order.
    """
    write_rows(
        _sort_with_salt(df, [partition_col, *order_by]),
        path,
        fmt,
        partition_by=[partition_col],
    )


def add_empty_buckets(spark: SparkSession, path: str, n_buckets: int) -> None:
    """Create a folder for each empty bucket so that readers find all ``n_buckets`` partitions."""
    for bucket in range(n_buckets):
        make_folder(spark, f"{path}/bucket={bucket}")


def _sort_with_salt(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Sort with a salt as tiebreaker, since Spark would otherwise put all rows of a hot key in one partition."""
    return df.orderBy(*order_by, row_salt(df.columns))
