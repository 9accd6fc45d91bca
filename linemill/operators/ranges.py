"""Deterministic range partitioning into ranges of roughly equal size.

``repartitionByRange`` draws a new sample for every plan that uses it, so two scans of one table can assign a row
to different partitions. Here the boundaries are chosen once and embedded in the expression. Every scan, and
every task retried after an executor is lost, then assigns a row to the same range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from linemill.functions.columns import ColumnLike, as_column, hash_isin
from linemill.session import ROWS_PER_PARTITION, choose_partition_count

RANGE_COLUMN = "_range"

SAMPLED_ROWS_PER_RANGE = 200
MAX_SAMPLED_ROWS = 1_000_000


@dataclass(frozen=True)
class Ranges:
    """A range partitioning by group keys and then order columns, ascending with nulls first.

    ``cuts`` holds the range boundaries as JSON-encoded ``sort_key`` values. ``group_is_cut`` is true if a row's
    group contains a boundary; every other group lies within a single range.
    """

    sort_key: Column
    key_type: DataType
    cuts: list[str]
    group_is_cut: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnLike],
        rows_per_range: int = ROWS_PER_PARTITION,
    ) -> "Ranges":
        """Choose range boundaries from a bounded sample. They affect only partition balance, never results."""
        n_rows = df.count()
        n_ranges = choose_partition_count(df.sparkSession, n_rows, rows_per_range)
        n_sampled = min(n_ranges * SAMPLED_ROWS_PER_RANGE, MAX_SAMPLED_ROWS)
        sort_key = F.struct(
            *[
                as_column(column).alias(f"_{index}")
                for index, column in enumerate([*keys, *order])
            ]
        )
        sample_df = df.sample(n_sampled / max(n_rows, n_sampled), seed=0).select(
            sort_key.alias("key")
        )
        key_type = sample_df.schema["key"].dataType

        boundary_key = F.get(
            "keys", (F.col("cut_no") / n_ranges * F.size("keys")).cast("int")
        )
        # A JSON round trip may alter a value slightly, so take the group keys from the deserialized boundary.
        group_keys = [
            F.from_json("cut", key_type)[f"_{index}"] for index in range(len(keys))
        ]
        boundaries = (
            sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .withColumn("cut_no", F.explode(F.sequence(F.lit(1), F.lit(n_ranges - 1))))
            .select(F.coalesce(F.to_json(boundary_key), F.lit("null")).alias("cut"))
            .withColumn("group_hash", F.xxhash64(*group_keys) if keys else F.lit(0))
            .collect()
        )
        group_has_boundary = (
            hash_isin(keys, {row.group_hash for row in boundaries})
            if keys
            else F.lit(True)
        )
        return cls(
            sort_key, key_type, [row.cut for row in boundaries], group_has_boundary
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the range ID as ``RANGE_COLUMN``: the number of boundaries at or before the row's sort key.

        Uses a binary search that resolves one bit per projection, so it stays within whole-stage codegen.
        """
        range_id = F.col(RANGE_COLUMN)
        sort_key = F.col("_sort_key")
        df = df.withColumns({"_sort_key": self.sort_key, RANGE_COLUMN: F.lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = F.get(
                F.from_json(F.lit(f"[{midpoints_json}]"), ArrayType(self.key_type)),
                range_id,
            )
            df = df.withColumn(
                RANGE_COLUMN,
                2 * range_id + F.when(midpoint <= sort_key, 1).otherwise(0),
            )
        return df.drop("_sort_key")

    def partition(self, df: DataFrame) -> DataFrame:
        """Assign range IDs and shuffle each range into the partition with the same ID."""
        return self.place(df).repartitionById(len(self.cuts) + 1, RANGE_COLUMN)
