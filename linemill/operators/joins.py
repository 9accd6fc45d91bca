"""Skew-resistant equi-joins for inputs in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle, and it
detects skew by input bytes. That misses a join with a table's own aggregate, and a join whose output is much
larger than its input.

=========================  =====================================================================
``hint_hash_join``         the right side holds only numbers, and the left is too wide to sort
``lookup_join``            the right side is probably small, with few rows per key
``salted_join``            the right side may be large, with few rows per key
``prepare_repeated_join``  like ``salted_join``, with the same left side in every loop iteration
``grid_join``              both sides may have many rows per key
``pairs_within``           a self-join that returns each unordered pair within a key once
=========================  =====================================================================

Each runs Spark actions on its inputs to choose a plan, so checkpoint any input that is expensive to compute.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import hash_isin, row_salt
from linemill.scratch import checkpoint
from linemill.session import (
    broadcast_keys,
    get_broadcast_threshold,
    hot_key_rows,
    choose_partition_count,
    get_shuffle_partitions,
)

SAMPLED_ROWS_PER_HOT_KEY = 100
# Several splits per partition even out the imbalance caused by hash partitioning collisions.
SPLITS_PER_PARTITION = 4
BYTES_PER_FIELD = 16

_SALT_COLUMN = "_salt"


def fits_broadcast(table: DataFrame) -> bool:
    """Measure ``table`` and tell whether it is within ``spark.sql.autoBroadcastJoinThreshold``.

    A table whose statistics put it beyond the limit is read only until it has shown too many rows to fit.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return False
    min_row_bytes = BYTES_PER_FIELD * len(table.columns)
    if _estimate_size_bytes(table) > threshold and _exceeds_row_count(
        table, threshold // min_row_bytes
    ):
        return False
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in table.columns])
    return (
        table.agg(F.sum(F.octet_length(row_text) + min_row_bytes)).first()[0] or 0
    ) <= threshold


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Mark a table with a few fixed-width columns as the build side of a hash join.

    The table is broadcast if it has at most ``spark.linemill.broadcastKeys`` rows. Otherwise both sides are
    shuffled, and AQE splits any skewed partitions on the probe side.
    """
    exceeds_limit = _exceeds_row_count(table, broadcast_keys(table.sparkSession))
    return table.hint("shuffle_hash") if exceeds_limit else F.broadcast(table)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, and otherwise fall back to a salted join."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    # The table is too large to broadcast, so force a sort-merge join in case Spark underestimates its size.
    return salted_join(rows, table.hint("merge"), on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by salting the hot keys of ``rows`` and replicating their matches in ``table`` for each salt.

    Sampling affects only which keys are salted; the result is the same as for a plain join.
    """
    return HotKeys.of(rows, on).join(rows, table, how)


@contextmanager
def prepare_repeated_join(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, shuffle and sort ``rows`` once, and yield a function that inner-joins them with a table.

    Each join then shuffles only the table. The prepared rows are cached, and Spark recomputes them from ``rows``
    if an executor is lost. They are unpersisted on exit, so checkpoint the results inside the ``with`` block.
    """
    hot_keys = HotKeys.of(rows, on)
    # With fewer partitions than a regular shuffle, Spark would reshuffle this side on every join.
    n_partitions = max(
        choose_partition_count(rows.sparkSession, rows.count()),
        get_shuffle_partitions(rows.sparkSession),
    )
    salted_df = hot_keys.scatter(rows).repartition(n_partitions, *hot_keys.join_keys)
    cached_df = salted_df.sortWithinPartitions(*hot_keys.join_keys).persist()
    try:
        yield lambda table: cached_df.join(
            hot_keys.replicate(table).hint("merge"), hot_keys.join_keys
        ).drop(_SALT_COLUMN)
    finally:
        cached_df.unpersist()


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, splitting each key with a large output into a grid of smaller joins.

    A left row is replicated to every cell of one grid row and a right row to every cell of one grid column, so
    each matching pair is produced exactly once.
    """
    spark = left.sparkSession
    join_sizes = checkpoint(_compute_join_sizes(left, right, on))
    n_rows, n_heavy_keys = join_sizes.agg(F.sum("n_rows"), F.count("heavy")).first()
    n_partitions = choose_partition_count(spark, n_rows or 0)
    join_keys = list(on)
    if n_heavy_keys:
        grid_shapes = _compute_grid_shapes(
            join_sizes.filter(F.col("heavy").isNotNull()).select("heavy.*"),
            n_partitions,
        )
        left = _assign_grid_cells(left, grid_shapes, on, own="_row", other="_column")
        right = _assign_grid_cells(right, grid_shapes, on, own="_column", other="_row")
        join_keys += ["_row", "_column"]
    # A fixed partition count prevents AQE from coalescing cells that have small input but large output.
    left, right = (side.repartition(n_partitions, *join_keys) for side in (left, right))
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")


def pairs_within(rows: DataFrame, key: str, item: str) -> DataFrame:
    """Return ``(key, <item>_a, <item>_b)`` for each pair of items within a key, the smaller item first.

    Input rows must be distinct. The items of a heavy key are hashed into blocks, and each pair of blocks maps to
    one cell of a triangular grid. This spreads a key over many tasks without duplicating or discarding any pair.
    """
    spark = rows.sparkSession
    block_size = math.sqrt(hot_key_rows(spark))
    key_counts = checkpoint(rows.groupBy(key).count().filter(F.col("count") > 1))
    n_pairs, max_count = key_counts.agg(
        F.sum(F.col("count") ** 2 / 2), F.max("count")
    ).first()
    n_partitions = choose_partition_count(spark, n_pairs or 0)
    partition_keys = [key]
    blocked_df = rows.select(
        key, item, F.lit(0).alias("_block"), F.lit(0).alias("_other")
    )
    if (max_count or 0) > block_size:
        n_blocks = F.least(
            F.ceil(F.col("count") / block_size),
            F.lit(SPLITS_PER_PARTITION * n_partitions),
        ).cast("int")
        heavy_keys = key_counts.filter(F.col("count") > block_size).select(
            key, n_blocks.alias("_n_blocks")
        )
        partition_keys = [key, "_row", "_column"]
        n_blocks = F.coalesce("_n_blocks", F.lit(1))
        blocked_df = lookup_join(
            rows.select(key, item), heavy_keys, [key], "left"
        ).select(
            key,
            item,
            F.pmod(F.hash(item), n_blocks).alias("_block"),
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_other"),
        )
    block = F.col("_block")
    other_block = F.col("_other")
    row_items, column_items = (
        F.collect_list(F.when(block == F.col(axis), F.col(item)))
        for axis in ("_row", "_column")
    )
    cells = (
        blocked_df.withColumns(
            {
                "_row": F.least(block, other_block),
                "_column": F.greatest(block, other_block),
            }
        )
        .repartition(n_partitions, *partition_keys)
        .groupBy(key, "_row", "_column")
        .agg(row_items.alias("_rows"), column_items.alias("_columns"))
    )
    following_items = F.slice("_rows", F.col("_place") + 2, F.size("_rows"))
    paired_items = F.when(F.col("_row") == F.col("_column"), following_items).otherwise(
        F.col("_columns")
    )
    return (
        cells.select("*", F.posexplode("_rows").alias("_place", "_one"))
        .select(key, "_one", F.explode(paired_items).alias("_two"))
        .select(
            key,
            F.least("_one", "_two").alias(f"{item}_a"),
            F.greatest("_one", "_two").alias(f"{item}_b"),
        )
    )


@dataclass(frozen=True)
class HotKeys:
    """The join keys of a table that have too many rows for a single task.

    ``tiers`` maps each salt count, a power of two, to the 64-bit hashes of the keys that use that many salts.
    """

    key_types: dict[str, str]
    tiers: dict[int, list[int]]

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "HotKeys":
        """Estimate from a sample which keys have more rows than ``spark.linemill.hotKeyRows``.

        Each key gets just enough salts to bring its splits below that threshold. At most four keys per shuffle
        partition are salted, since any further key holds less than a quarter of an average partition.
        """
        spark = rows.sparkSession
        threshold = hot_key_rows(spark)
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
        max_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
        keys_df = rows.select(*on)
        hot_key_counts = (
            keys_df.sample(fraction, seed=0)
            .groupBy(F.xxhash64(*on).alias("key_hash"))
            .count()
            .filter(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .take(max_splits)
        )
        tiers: dict[int, list[int]] = {}
        for key_hash, n_sampled in hot_key_counts:
            n_splits = min(math.ceil(n_sampled / (threshold * fraction)), max_splits)
            tiers.setdefault(2 ** (n_splits - 1).bit_length(), []).append(key_hash)
        return cls(dict(keys_df.dtypes), tiers)

    @property
    def join_keys(self) -> list[str]:
        """The key columns, plus the salt column if there are any hot keys."""
        return [*self.key_types, _SALT_COLUMN] if self.tiers else list(self.key_types)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` with ``table``, salting the hot keys."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return the copied rows of the right side"
            )
        return (
            self.scatter(rows)
            .join(self.replicate(table), self.join_keys, how)
            .drop(_SALT_COLUMN)
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row of a hot key one of that key's salts."""
        if not self.tiers:
            return rows
        n_salts = self._n_salts()
        return rows.withColumn(
            _SALT_COLUMN, F.when(n_salts > 1, _piece(rows, n_salts)).otherwise(0)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once for each of that key's salts."""
        table_types = dict(table.select(*self.key_types).dtypes)
        if table_types != self.key_types:
            raise TypeError(
                f"Join keys must have equal types, not {self.key_types} and {table_types}"
            )
        if not self.tiers:
            return table
        return table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._n_salts() - 1))
        )

    def _n_salts(self) -> Column:
        cases = [
            F.when(hash_isin(self.key_types, hashes), n_salts)
            for n_salts, hashes in self.tiers.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _exceeds_row_count(table: DataFrame, max_rows: int) -> bool:
    """Return whether ``table`` has more than ``max_rows`` rows. Spark stops reading at the first extra row."""
    return bool(table.select().offset(max_rows).take(1))


def _piece(rows: DataFrame, n_splits: Column) -> Column:
    return F.pmod(row_salt(rows.columns), n_splits).cast("int")


def _compute_join_sizes(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count a join's input plus output rows as ``n_rows``, per ``heavy`` key and for all other keys combined."""
    is_left = F.col("_is_left")
    n_left = F.col("_n_left")
    n_right = F.col("_n_right")
    n_pairs = n_left.cast("double") * n_right
    heavy_key = F.when(
        n_pairs > hot_key_rows(left.sparkSession), F.struct(*on, n_left, n_right)
    )
    return (
        left.select(*on, F.lit(True).alias("_is_left"))
        .unionByName(right.select(*on, F.lit(False).alias("_is_left")))
        .dropna()
        .groupBy(*on)
        .agg(
            F.count_if(is_left).alias("_n_left"), F.count_if(~is_left).alias("_n_right")
        )
        .groupBy(heavy_key.alias("heavy"))
        .agg(F.sum(n_left + n_right + n_pairs).alias("n_rows"))
    )


def _compute_grid_shapes(heavy_keys: DataFrame, n_partitions: int) -> DataFrame:
    """Compute each key's grid dimensions, aiming for square cells within the hot key threshold."""
    block_size = math.sqrt(hot_key_rows(heavy_keys.sparkSession))

    def count_splits(count_column: str) -> Column:
        return F.least(
            F.ceil(F.col(count_column) / block_size),
            F.lit(SPLITS_PER_PARTITION * n_partitions),
        ).cast("int")

    grid_shapes = heavy_keys.withColumns(
        {"_row": count_splits("_n_left"), "_column": count_splits("_n_right")}
    )
    return grid_shapes.drop("_n_left", "_n_right")


def _assign_grid_cells(
    rows: DataFrame, grid_shapes: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row one index on the ``own`` axis and replicate it along the ``other`` axis."""
    return (
        lookup_join(rows, grid_shapes, on, "left")
        .fillna(1, [own, other])
        .withColumn(own, _piece(rows, F.col(own)))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    )
