"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from linemill.jobs.index import read_index, store_index
from linemill.plans.index import term_counts
from linemill.queries import orders, storage, traffic, urls, usage, words
from linemill.sources.tables import load_table
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (words.phrase_search, 0),
        (traffic.traffic_parse, 0),
        (orders.order_product_join, 0),
        (words.word_count, 1),
        (traffic.regional_summary, 1),
        (orders.order_top_item, 1),
        (storage.block_host_report, 1),
        (storage.directory_usage, 2),
        (traffic.traffic_by_host, 2),
        (usage.traffic_sessions, 2),
        (urls.url_host_counts, 2),
        (orders.join_shuffle, 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, tiny_tables, query, n_shuffles
):
    plan = get_physical_plan(query(spark, tiny_tables))
    assert len(re.findall(r"- Exchange ", plan)) == n_shuffles
    assert not re.search(
        "Python|Arrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize("query", [words.word_count, traffic.traffic_summary])
def test_totals_use_column_pruning_single_split_and_partial_aggregation(
    spark, tiny_tables, query
):
    plan = get_physical_plan(query(spark, tiny_tables))
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count(" split(") == 1
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan)


@pytest.mark.parametrize(
    "query", [orders.top_per_group, traffic.traffic_top_phones_per_bucket]
)
def test_top_k_applies_group_limit_before_shuffle(spark, tiny_tables, query):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(query(spark, tiny_tables)),
    )


def test_top_words_avoids_full_sort(spark, tiny_tables):
    assert "TakeOrderedAndProject(limit=100" in get_physical_plan(
        words.top_words(spark, tiny_tables)
    )


def test_daily_rollup_scans_log_once(spark, tiny_tables):
    rollup = usage.traffic_daily_rollup(spark, tiny_tables)
    rollup.collect()
    assert get_physical_plan(rollup).split("Initial Plan")[0].count("FileScan") == 1


def test_stored_index_is_clustered_by_word(spark, tiny_tables, tmp_path):
    store_index(
        term_counts(load_table(spark, tiny_tables, "text_lines")), str(tmp_path)
    )
    index_df = read_index(spark, str(tmp_path)).orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    words_in_file_order = [row.word for row in index_df.collect()]
    assert words_in_file_order == sorted(words_in_file_order)
