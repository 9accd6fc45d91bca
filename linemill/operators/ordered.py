"""Running sums, row numbers and ordered lists over groups of any size.

A window function processes each group in a single task. These operators range-partition on the full sort order
instead, so a large group spans many tasks and a small one stays in one. Only groups that contain a range
boundary need values from other ranges, and there are at most two such groups per range.

The input is read several times and shuffled once, so it must be a stored table or a checkpoint. Sorting is
ascending with nulls first; see ``descending_key`` and ``nulls_last_keys``. Rows that tie on every sort key stay
in one range, so end the order with a unique tiebreaker.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column
from linemill.functions.numbers import integer_divide
from linemill.operators.ranges import RANGE_COLUMN, Ranges
from linemill.session import ROWS_PER_PARTITION

ITEMS_PER_CHUNK = 10_000

_PIECE_COLUMN = "_piece"


def descending_key(column: ColumnLike) -> Column:
    """Return an ascending sort key that puts large integers first. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def nulls_last_keys(column: ColumnLike) -> list[Column]:
    """Return ascending sort keys that put nulls last."""
    return [as_column(column).isNull(), as_column(column)]


def add_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    rows_per_range: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add per-group sums: ``running`` up to and including the current row, ``totals`` over the whole group.

    Without ``keys`` the whole table is one group. The result is range-partitioned by keys and order, so
    sorting within its partitions sorts it globally. Lower ``rows_per_range`` if the rows are wide.
    """
    totals = totals or {}
    ranges = Ranges.of(df, keys, order, rows_per_range)
    range_window = Window.partitionBy(*keys, RANGE_COLUMN)
    running_window = range_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = ranges.partition(df).withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
        | {name: F.sum(value).over(range_window) for name, value in totals.items()}
        | {_PIECE_COLUMN: F.struct(*keys, RANGE_COLUMN)}
    )
    cross_range_sums = _sums_across_ranges(
        ranges.place(df.filter(ranges.group_is_cut)), keys, running, totals
    )
    carry = F.col("_carried")
    dtypes = dict(local_sums.dtypes)
    global_sums = {
        name: F.coalesce(F.col(name) + carry[name], name, carry[name])
        for name in running
    }
    global_sums |= {name: F.coalesce(carry[name], name) for name in totals}
    # The broadcast holds at most two rows per range, regardless of the input size.
    return (
        local_sums.join(F.broadcast(cross_range_sums), _PIECE_COLUMN, "left")
        .withColumns(
            {name: value.cast(dtypes[name]) for name, value in global_sums.items()}
        )
        .drop(RANGE_COLUMN, _PIECE_COLUMN, "_carried")
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    output_column: str = "position",
    rows_per_range: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add a 1-based row number within each group, as a 64-bit integer."""
    return add_window_sums(
        df, keys, order, {output_column: F.lit(1)}, rows_per_range=rows_per_range
    )


def add_batch_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], size: int
) -> DataFrame:
    """Add a 0-based ``batch_no`` for consecutive batches of ``size`` rows. Only a group's last batch can be smaller."""
    if size < 1:
        raise ValueError("A batch must hold at least one row")
    numbered_df = add_row_numbers(df, keys, order, "batch_no")
    return numbered_df.withColumn(
        "batch_no", integer_divide(F.col("batch_no") - 1, size)
    )


def collect_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    chunk_size: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Collect each group's rows, sorted by ``fields``, into ``(*keys, chunk_no, items, is_whole)`` chunks.

    ``items`` holds at most ``chunk_size`` structs of the fields. Chunk numbers increase but are not consecutive.
    If ``is_whole`` is true, as it nearly always is, the chunk contains its entire group. The result is
    range-partitioned by keys and chunk number.
    """
    ranges = Ranges.of(df, keys, fields)
    row_number = F.row_number().over(
        Window.partitionBy(*keys, RANGE_COLUMN).orderBy(*fields)
    )
    chunk_no = F.shiftleft(F.col(RANGE_COLUMN).cast("bigint"), 32) + F.floor(
        (row_number - 1) / chunk_size
    )
    is_only_chunk = (F.col("chunk_no") % 2**32 == 0) & (F.size("items") < chunk_size)
    return (
        ranges.partition(df)
        .withColumn("chunk_no", chunk_no)
        .groupBy(*keys, RANGE_COLUMN, "chunk_no")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items"))
        .withColumn("is_whole", is_only_chunk & ~ranges.group_is_cut)
        .drop(RANGE_COLUMN)
    )


def concat_chunks(strings: Column, separator: str) -> Column:
    """Return an aggregate that concatenates the string arrays of a group's chunks into one delimited string.

    The string grows with the size of the group, so use this only when formatting final output.
    """
    chunk = F.struct("chunk_no", F.array_join(strings, separator).alias("text"))
    return F.array_join(F.sort_array(F.collect_list(chunk))["text"], separator)


def _sums_across_ranges(
    df: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """For each group and range, compute the running sums over preceding ranges and the totals over all ranges.

    Without keys, Spark warns that the window is unpartitioned. This is safe, as it holds one row per range.
    """
    range_sums = df.groupBy(*keys, RANGE_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in {**running, **totals}.items()]
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in running],
        *[F.sum(name).over(group_window).alias(name) for name in totals],
    )
    return range_sums.select(
        F.struct(*keys, RANGE_COLUMN).alias(_PIECE_COLUMN), carry.alias("_carried")
    )
