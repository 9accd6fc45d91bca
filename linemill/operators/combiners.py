"""Map-side aggregation for which Spark has no built-in partial aggregate."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.scratch import checkpoint


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the most frequent non-null strings in a column, with ``est_cnt``, in one pass and bounded memory.

    Every value in at least ``min_share`` of the rows is returned, and none in less than ``min_share / 2``.
    Estimates never overcount, and undercount by less than ``min_share / 4`` of the rows.

    Each task keeps a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012), so the long tail of
    rare values is never shuffled.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    capacity = math.ceil(4 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("value", pa.string()), ("cnt", pa.int64())])
        summary, n_rows = schema.empty_table(), 0
        for batch in batches:
            n_rows += batch.num_rows
            counts = pa.table(pc.value_counts(batch.column(0)).flatten(), schema=schema)
            summary = _merge_and_prune_counts(
                pa.concat_tables([summary, counts]), capacity
            )
        # Emit the pruned count under a null value, so that the counts sum to the total row count.
        n_pruned = n_rows - pc.sum(summary["cnt"], min_count=0).as_py()
        yield from summary.to_batches()
        yield pa.record_batch([[None], [n_pruned]], schema=schema)

    summaries = (
        df.select(column)
        .dropna()
        .mapInArrow(summarize_partition, "value string, cnt bigint")
    )
    estimates = checkpoint(
        summaries.groupBy(F.col("value").alias(column)).agg(
            F.sum("cnt").alias("est_cnt")
        )
    )
    n_rows = estimates.agg(F.sum("est_cnt")).scalar()
    return estimates.dropna().filter(F.col("est_cnt") > n_rows * min_share / 2)


def _merge_and_prune_counts(counts: pa.Table, capacity: int) -> pa.Table:
    """Sum counts by value, then decrement them all equally until at most ``capacity`` remain positive."""
    merged = counts.group_by("value", use_threads=False).aggregate([("cnt", "sum")])
    totals = merged["cnt_sum"].to_numpy()
    if len(totals) > capacity:
        totals = totals - np.partition(totals, -capacity - 1)[-capacity - 1]
    return pa.table([merged["value"], totals], schema=counts.schema).filter(totals > 0)
