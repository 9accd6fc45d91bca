"""Bloom filter joins, for selective joins where shuffling the non-matching rows would dominate the cost.

A key table too large to broadcast is summarised in a split-block Bloom filter (Putze et al., "Cache-, hash- and
space-efficient Bloom filters", 2007). Each key hashes to one block and sets one bit in each of its lanes. The filter
is a DataFrame with one row per block, capped at the broadcast row limit. Rows rejected by the filter skip the
shuffle. The rest go through an exact join, so false positives do not affect the result.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.scratch import checkpoint
from linemill.session import broadcast_keys

LANE_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")
# Six bits of the key's hash index one of the 64 bits in a lane.
BIT_INDEX_BITS = 6
# The false positive rate is about 1 in 300 at the target load, and 1 in 6 at the maximum load.
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 64


def bloom_filter_join(
    df: DataFrame, key: Column, lookup: DataFrame, lookup_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, a materialised table of a few fixed-width columns, on ``key == lookup[lookup_key]``.

    ``lookup`` is broadcast if it has at most ``spark.linemill.broadcastKeys`` rows. Up to 64 times that limit, its
    Bloom filter is broadcast instead. Beyond that, the filter would prune too few rows, so all rows are shuffled.
    An anti join that uses the filter scans ``df`` twice. Null keys never match.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be sieved")
    condition = key == lookup[lookup_key]
    n_keys = lookup.count()
    max_blocks = broadcast_keys(df.sparkSession)
    if n_keys <= max_blocks:
        return df.join(F.broadcast(lookup), condition, how)
    if n_keys > MAX_KEYS_PER_BLOCK * max_blocks:
        return df.join(lookup.hint("shuffle_hash"), condition, how)

    # Equal numbers of different widths hash differently, so cast both keys to their common type before hashing.
    key_type = df.select(key).union(lookup.select(lookup_key)).dtypes[0][1]
    n_blocks = min(math.ceil(n_keys / KEYS_PER_BLOCK), max_blocks)
    bloom = checkpoint(
        _build_bloom_filter(lookup, F.col(lookup_key).cast(key_type), n_blocks)
    )
    block, bit_indices = _bloom_block_and_masks(key.cast(key_type), n_blocks)
    bits_are_set = [
        F.bit_get(bloom[lane], bit_index) == 1
        for lane, bit_index in zip(LANE_COLUMNS, bit_indices)
    ]
    may_match = reduce(and_, bits_are_set, block == bloom["block"])
    joined = df.join(F.broadcast(bloom), may_match, "left_semi").join(
        lookup.hint("shuffle_hash"), condition, how
    )
    return (
        joined.union(df.join(F.broadcast(bloom), may_match, "left_anti"))
        if how == "left_anti"
        else joined
    )


def _build_bloom_filter(df: DataFrame, key: Column, n_blocks: int) -> DataFrame:
    block, bit_indices = _bloom_block_and_masks(key, n_blocks)
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        for bit_index in bit_indices
    ]
    return df.groupBy(block.alias("block")).agg(
        *[F.bit_or(mask).alias(lane) for lane, mask in zip(LANE_COLUMNS, masks)]
    )


def _bloom_block_and_masks(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit index in each lane, taken from disjoint bit ranges of one hash."""
    parts = [
        F.shiftrightunsigned(F.xxhash64(key), BIT_INDEX_BITS * i)
        for i in range(len(LANE_COLUMNS) + 1)
    ]
    return parts[-1] % n_blocks, [
        part.bitwiseAND(2**BIT_INDEX_BITS - 1).cast("int") for part in parts[:-1]
    ]
