"""Test that a Bloom filter join matches a regular join and shuffles few unmatched rows."""

import pytest
from pyspark.sql import functions as F

from linemill.llm.corpus import document_key, join_on_key
from linemill.llm.sieve import (
    LANE_COLUMNS,
    _bloom_block_and_masks,
    _build_bloom_filter,
    bloom_filter_join,
)
from linemill.scratch import spool
from linemill.session import BROADCAST_KEYS_CONF
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import make_edge_case_documents


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit, is_sieved", [(1000, False), (100, True), (7, True), (6, False)]
)
def test_matches_regular_join_at_every_broadcast_limit(
    spark, as_if_large, configure, how, limit, is_sieved
):
    configure(BROADCAST_KEYS_CONF, limit)
    left_df = spark.range(-500, 2500, numPartitions=2).select(
        F.nullif("id", F.lit(0)).cast("int").alias("block")
    )
    right_df = spark.range(400, numPartitions=2).select(
        F.nullif(F.col("id") % 300 * 9, F.lit(0)).alias("key"), "id"
    )
    joined = bloom_filter_join(left_df, left_df["block"], right_df, "key", how)
    assert (LANE_COLUMNS[0] in get_physical_plan(joined)) == is_sieved
    assert_same_rows(
        joined.collect(),
        left_df.join(right_df, left_df["block"] == right_df["key"], how).collect(),
    )


def test_false_positive_rate_is_low(spark):
    blocks = {
        row.block: row
        for row in _build_bloom_filter(spark.range(16_000), F.col("id"), 1000).collect()
    }
    block_col, bit_cols = _bloom_block_and_masks(F.col("id"), 1000)
    unmatched_rows = (
        spark.range(16_000, 36_000).select(block_col, F.array(*bit_cols)).collect()
    )
    is_false_positive = [
        all(blocks[block_id][lane] >> bit & 1 for lane, bit in zip(LANE_COLUMNS, bits))
        for block_id, bits in unmatched_rows
    ]
    assert len(blocks) <= 1000 and sum(is_false_positive) < 0.005 * len(unmatched_rows)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_handles_null_and_duplicate_document_ids(spark, as_if_large, configure, how):
    configure(BROADCAST_KEYS_CONF, 1)
    docs = make_edge_case_documents(spark)
    is_selected = F.col("doc_id").isNull() | F.col("lang").eqNullSafe("en")
    keys = spool(docs.filter(is_selected).select(document_key(docs).alias("key")))
    expected = docs.filter(is_selected if how == "left_semi" else ~is_selected)
    assert_same_rows(join_on_key(docs, keys, how).collect(), expected.collect())


def test_rejects_outer_joins(spark):
    with pytest.raises(ValueError, match="left join"):
        bloom_filter_join(
            spark.range(1), F.col("id"), spark.range(1).toDF("key"), "key", "left"
        )
