"""Tests that every query expressible in SQL matches its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linemill.queries import (
    friends,
    index,
    orders,
    storage,
    traffic,
    urls,
    usage,
    words,
)
from tests.awkward import LARGE_DATA_CONF
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    words.tokenize: words.TOKENS_SQL,
    words.word_count: words.WORD_COUNT_SQL,
    words.sorted_output: words.SORTED_WORD_COUNT_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.word_pair_counts: words.WORD_PAIR_COUNTS_SQL,
    words.phrase_search: words.PHRASE_MATCHES_SQL,
    words.line_batches: words.LINE_BATCHES_SQL,
    words.custom_flat_map: words.NUMBERED_TOKENS_SQL,
    index.inverted_index: index.POSTING_LISTS_SQL,
    index.index_search: index.SEARCH_HITS_SQL,
    index.file_keywords: index.FILE_KEYWORDS_SQL,
    traffic.traffic_parse: traffic.PARSED_TRAFFIC_SQL,
    traffic.traffic_record: traffic.FLOW_RECORDS_SQL,
    traffic.traffic_summary: traffic.TRAFFIC_SUMMARY_SQL,
    traffic.tsv_sink: traffic.TRAFFIC_SUMMARY_SQL,
    traffic.regional_summary: traffic.REGIONAL_SUMMARY_SQL,
    traffic.sorted_within_partitions: traffic.SORTED_REGIONS_SQL,
    traffic.traffic_ranked_by_total: traffic.RANKED_PHONES_SQL,
    traffic.traffic_top_phones_per_bucket: traffic.TOP_PHONES_SQL,
    traffic.traffic_by_province: traffic.PROVINCE_TRAFFIC_SQL,
    traffic.traffic_by_host: traffic.HOST_TRAFFIC_SQL,
    traffic.traffic_log_quality: traffic.LOG_QUALITY_SQL,
    traffic.partition_balance_report: traffic.PARTITION_BALANCE_SQL,
    traffic.custom_reduce: traffic.AGGREGATED_TRAFFIC_SQL,
    usage.traffic_daily_rollup: usage.DAILY_ROLLUP_SQL,
    usage.traffic_sessions: usage.SESSIONS_SQL,
    usage.traffic_running_usage: usage.RUNNING_USAGE_SQL,
    usage.traffic_daily_spikes: usage.DAILY_SPIKES_SQL,
    orders.order_product_join: orders.ORDER_PRODUCT_JOIN_SQL,
    orders.join_broadcast: orders.LINE_PRODUCT_JOIN_SQL,
    orders.join_shuffle: orders.ORDER_PRODUCT_JOIN_SQL,
    orders.order_product_lookup: orders.ORDER_PRODUCT_LOOKUP_SQL,
    orders.product_order_totals: orders.PRODUCT_TOTALS_SQL,
    orders.orders_unmatched: orders.UNMATCHED_ORDERS_SQL,
    orders.custom_partition: orders.BUCKETED_ORDERS_SQL,
    orders.top_per_group: orders.LINES_RANKED_BY_PRICE_SQL,
    orders.order_top_item: orders.TOP_PRICED_LINE_SQL,
    orders.order_lines_secondary_sort: orders.SORTED_ORDER_LINES_SQL,
    orders.dataset_export: orders.EXPORTED_LINES_SQL,
    orders.products_bought_together: orders.PRODUCT_PAIRS_SQL,
    orders.frequent_product_sets: orders.FREQUENT_ITEMSETS_SQL,
    friends.friend_reverse_lists: friends.REVERSE_LISTS_SQL,
    friends.friend_suggestions: friends.SUGGESTIONS_SQL,
    friends.friend_triangles: friends.TRIANGLES_SQL,
    friends.friend_components: friends.COMPONENTS_SQL,
    friends.friend_hops: friends.HOPS_SQL,
    friends.friend_pagerank: friends.PAGERANK_SQL,
    friends.friend_communities: friends.COMMUNITIES_SQL,
    friends.approx_similar_friend_lists: friends.SIMILAR_LISTS_SQL,
    storage.directory_usage: storage.DIRECTORY_USAGE_SQL,
    storage.small_file_report: storage.SMALL_FILE_REPORT_SQL,
    storage.storage_by_owner: storage.OWNER_STORAGE_SQL,
    storage.block_host_report: storage.HOST_BLOCKS_SQL,
    storage.whole_file_unpack: storage.FILE_CHECKSUMS_SQL,
    storage.packed_files_merge: storage.MERGED_FILES_SQL,
    storage.inverted_index_update: storage.UPDATED_INDEX_SQL,
    urls.url_host_counts: urls.HOST_COUNTS_SQL,
    urls.routed_sink: urls.ROUTED_URLS_SQL,
}

# Spark settings used to query each test dataset, keyed by fixture name.
SETTINGS_BY_FIXTURE = {
    "sample_tables": {},
    "awkward_tables": LARGE_DATA_CONF,
    "empty_tables": {},
}


def assert_query_matches_sql(spark, query, tables, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    assert_matches_sql(query(session, tables), SQL_BY_QUERY[query], tables)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a query on small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            assert_query_matches_sql,
            spark,
            case["query"],
            request.getfixturevalue(case["tables"]),
            SETTINGS_BY_FIXTURE[case["tables"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_FIXTURE)
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
