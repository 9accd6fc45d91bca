"""Tests of running sums, ranks and ordered lists against built-in window functions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linemill.operators import ordered, ranking
from tests.comparison import max_partition_fraction, collect_sorted


@pytest.fixture(scope="module")
def events(spark):
    """Return events with two hot keys (one null), many rare keys, and timestamps only microseconds apart."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            datetime(2025, 1, 1) + timedelta(microseconds=rng.randrange(3000)),
            event_id,
            rng.choice([None, rng.randrange(-9, 100)]),
        )
        for event_id in range(2000)
    ]
    return spark.createDataFrame(
        rows, "key string, time timestamp_ntz, id bigint, value bigint"
    ).checkpoint()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("rows_per_range", [2_000_000, 30])
def test_add_window_sums_matches_window_functions(
    events, monkeypatch, keys, rows_per_range
):
    monkeypatch.setattr("linemill.session.ROWS_PER_PARTITION", rows_per_range)
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("time", F.desc("id"))
    expected = events.select(
        "*",
        F.sum("value").over(running_window),
        F.row_number().over(running_window),
        F.sum("value").over(group_window),
    )
    actual = ordered.add_window_sums(
        events,
        keys,
        ["time", ordered.descending_key("id")],
        running={"so_far": F.col("value"), "position": F.lit(1)},
        totals={"total": F.col("value")},
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_hot_key_spans_partitions_in_global_order(events):
    numbered = ordered.add_row_numbers(
        events.dropna(subset=["key"]), ["key"], ["id"], "position", 250
    )
    assert max_partition_fraction(numbered) < 0.25
    rows_in_partition_order = (
        numbered.sortWithinPartitions("key", "position").select("key", "id").collect()
    )
    assert rows_in_partition_order == sorted(rows_in_partition_order)


def test_ties_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(50).select((F.col("id") % 2).alias("value"))
    assert collect_sorted(ordered.add_row_numbers(duplicates_df, [], ["value"])) == [
        (n // 25, n + 1) for n in range(50)
    ]


def test_descending_nulls_last_handles_bigint_boundaries(spark):
    values = [2**63 - 1, 0, -(2**63), None]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    numbered = ordered.add_row_numbers(
        df, [], ordered.nulls_last_keys(ordered.descending_key("value"))
    )
    assert [row.value for row in numbered.orderBy("position").collect()] == values


def test_chunks_are_bounded_and_concatenate_to_full_lists(events):
    chunks = ordered.collect_in_chunks(events, ["key"], ["id"], chunk_size=25)
    assert chunks.agg(F.max(F.size("items"))).first()[0] == 25
    actual = chunks.groupBy("key").agg(
        ordered.concat_chunks(F.col("items.id").cast("array<string>"), ",")
    )
    expected = events.groupBy("key").agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_is_whole_is_set_only_for_single_chunk_groups(spark):
    df = spark.range(600).select(
        F.greatest(F.col("id") / 2, F.lit(100)).cast("int").alias("key"), "id"
    )
    chunks = ordered.collect_in_chunks(df, ["key"], ["id"], chunk_size=25).groupBy(
        "key"
    )
    flags = collect_sorted(chunks.agg(F.count("*"), F.bool_or("is_whole")).drop("key"))
    assert (
        all(n_chunks == 1 for n_chunks, is_whole in flags if is_whole)
        and flags.count((1, True)) > 100
    )


def test_top_per_group_supports_k_above_pushdown_threshold(events, configure):
    order = [F.desc("id")]
    expected = collect_sorted(ranking.top_per_group(events, ["key"], order, k=7))
    configure(ranking.GROUP_LIMIT_CONF, 5)
    configure("spark.sql.shuffle.partitions", 40)
    assert (
        collect_sorted(ranking.top_per_group(events, ["key"], order, k=7)) == expected
    )
    with pytest.raises(ValueError, match="k must be"):
        ranking.top_per_group(events, ["key"], order, k=0)


def test_rank_descending_matches_sql_rank(events):
    non_null_df = events.dropna(subset=["value"])
    expected = non_null_df.select("*", F.rank().over(Window.orderBy(F.desc("value"))))
    assert collect_sorted(
        ranking.rank_descending(non_null_df, "value", "rank")
    ) == collect_sorted(expected)


def test_join_top_ranked_applies_per_row_rank_limit(spark):
    joined = ranking.join_top_ranked(
        spark.range(1, 13).toDF("depth"),
        spark.range(1, 10).toDF("position"),
        [],
        "depth",
    )
    assert collect_sorted(joined) == [
        (depth, n) for depth in range(1, 13) for n in range(1, min(depth, 9) + 1)
    ]
