"""Tests that skew-safe joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from linemill.operators.joins import (
    HotKeys,
    hint_hash_join,
    fits_broadcast,
    grid_join,
    lookup_join,
    pairs_within,
    prepare_repeated_join,
    salted_join,
)
from linemill.session import BROADCAST_KEYS_CONF, HOT_KEY_ROWS_CONF, get_task_slots
from tests.comparison import max_partition_fraction, get_physical_plan, collect_sorted


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the rows are identical and a tenth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(600, numPartitions=24).select(
        key.alias("key"), (key * 2).alias("fact")
    )


@pytest.fixture
def table(spark):
    return spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("name")
    )


@pytest.fixture
def uncoalesced(as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, table, as_if_large, how):
    assert collect_sorted(salted_join(facts, table, ["key"], how)) == collect_sorted(
        facts.join(table, "key", how)
    )


def test_salted_join_distributes_identical_rows(facts, table, uncoalesced):
    assert max_partition_fraction(facts.join(table, "key", "left")) > 0.5
    assert max_partition_fraction(salted_join(facts, table, ["key"], "left")) < 0.25


def test_salted_join_handles_keys_beyond_hot_key_limit(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 1)
    df = spark.range(100).select((F.col("id") % 5).alias("id"))
    assert sum(map(len, HotKeys.of(df, ["id"]).tiers.values())) == 4
    assert collect_sorted(salted_join(df, spark.range(5), ["id"])) == collect_sorted(df)


def test_replication_factor_depends_on_key_frequency(spark, as_if_large):
    df = spark.range(106).select(
        F.when(F.col("id") < 100, 0)
        .when(F.col("id") < 105, 1)
        .otherwise(2)
        .alias("key")
    )
    replicated_df = HotKeys.of(df, ["key"]).replicate(df.distinct())
    assert collect_sorted(replicated_df.groupBy("key").count()) == [
        (0, 32),
        (1, 2),
        (2, 1),
    ]


def test_broadcast_size_check_avoids_full_scan(spark, configure):
    configure(BROADCAST_KEYS_CONF, 10)
    huge_df = spark.range(10**15, numPartitions=1000)
    df = spark.range(5)
    assert not fits_broadcast(huge_df)
    assert "ShuffledHashJoin" in get_physical_plan(
        df.join(hint_hash_join(huge_df), "id", "left_semi")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(hint_hash_join(spark.range(10)), "id", "left_semi")
    )


def test_pairs_within_emits_unique_pairs_across_partitions(spark, uncoalesced):
    df = spark.range(70).select(
        F.greatest(F.col("id") / 3, F.lit(20)).cast("int").alias("key"), "id"
    )
    pairs = pairs_within(df, "key", "id")
    expected = (
        df.toDF("key", "id_a").join(df.toDF("key", "id_b"), "key").filter("id_a < id_b")
    )
    assert collect_sorted(pairs) == collect_sorted(expected)
    assert max_partition_fraction(pairs) < 0.25 + 1 / get_task_slots(spark)


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts, table):
    with pytest.raises(ValueError, match="full join"):
        salted_join(facts, table, ["key"], "full")
    with pytest.raises(TypeError, match="equal types"):
        salted_join(facts, table.withColumn("key", F.col("key").cast("int")), ["key"])


def test_lookup_join_broadcasts_only_below_size_threshold(facts, table, configure):
    wide_df = table.withColumn("name", F.repeat(F.col("name").cast("string"), 1000))
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert fits_broadcast(table)
    assert not fits_broadcast(wide_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, table, ["key"], "left")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(facts, wide_df, ["key"], "left")
    )


def test_grid_join_matches_plain_join(facts, table, as_if_large):
    assert collect_sorted(grid_join(facts, table, ["key"])) == collect_sorted(
        facts.join(table, "key")
    )
    assert collect_sorted(grid_join(table, facts, ["key"])) == collect_sorted(
        table.join(facts, "key")
    )


def test_grid_join_distributes_hot_key_output(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 100)
    # Materialize the key, or Catalyst constant-folds it and optimizes the equi-join away.
    df = spark.range(200).select(F.lit("k").alias("key"), "id").checkpoint()
    joined = grid_join(df.toDF("key", "a"), df.toDF("key", "b"), ["key"])
    assert joined.distinct().count() == joined.count() == 200 * 200
    assert max_partition_fraction(joined) < 0.25


def test_repeated_join_is_reusable_and_releases_cache(spark, facts, table, as_if_large):
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    with prepare_repeated_join(facts, ["key"]) as join_facts:
        for right_df in (table, table.filter("name > 70")):
            assert collect_sorted(join_facts(right_df)) == collect_sorted(
                facts.join(right_df, "key")
            )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_repeated_join_does_not_reshuffle_or_sort_cached_side(
    facts, table, as_if_large
):
    with prepare_repeated_join(facts, ["key"]) as join_facts:
        joined = join_facts(table)
        joined.collect()
        plan_above_cache = get_physical_plan(joined).split("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_cache
    assert "Exchange" not in plan_above_cache and "Sort " not in plan_above_cache
