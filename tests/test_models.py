"""Tests that evaluate the ML models on held-out data or against simple baselines."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.graph.links import parse_links
from linemill.graph.suggestions import suggest_friends
from linemill.models.failures import fit_failure_model, score_failures
from linemill.models.links import (
    count_training_examples,
    fit_link_model,
    train_test_split_links,
    predict_links,
)
from linemill.models.segments import segment_phones
from linemill.models.topics import fit_topic_model
from linemill.plans.index import term_counts
from linemill.plans.traffic import parse_traffic
from linemill.queries import friends, index, orders, traffic
from linemill.session import HOT_KEY_ROWS_CONF
from linemill.sources.tables import load_table
from tests.awkward import make_traffic_line
from tests.comparison import assert_same_rows, fetch_duckdb_rows, collect_sorted
from tests.test_graph import (
    make_edges_df,
    build_adjacency_lists,
    add_reverse_edges,
    generate_random_edges,
)


def parse_traffic_lines(spark, lines):
    return parse_traffic(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )


@pytest.mark.parametrize(
    "query",
    [
        traffic.phone_usage_segments,
        traffic.traffic_failure_model,
        orders.order_product_recommendations,
        friends.friend_link_model,
        index.file_topics,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_segments_converge_and_beat_quartile_baseline(spark, filled_tables):
    phones = (
        traffic.phone_usage_segments(spark, filled_tables)
        .orderBy("down_level", "phone")
        .toPandas()
    )
    points = phones[["up_level", "down_level"]].to_numpy()
    levels_sql = (
        "[avg(ln(1 + greatest(up_flow, 0))), avg(ln(1 + greatest(down_flow, 0)))]"
    )
    expected = dict(
        fetch_duckdb_rows(
            f"SELECT phone, {levels_sql} FROM ({traffic.RECORDS_SQL}) GROUP BY phone",
            filled_tables,
        )
    )
    assert sorted(phones.phone) == sorted(expected)
    assert np.allclose(points, [expected[phone] for phone in phones.phone])

    def compute_centroid_distances(labels):
        """Return each phone's squared distance to its assigned centroid and to the nearest centroid."""
        by_cluster = {
            c: ((points - points[labels == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in set(labels)
        }
        return np.array([by_cluster[c][i] for i, c in enumerate(labels)]), np.min(
            list(by_cluster.values()), axis=0
        )

    assigned_dist, nearest_dist = compute_centroid_distances(phones.segment.to_numpy())
    assert set(phones.segment) <= {0, 1, 2, 3}
    assert np.mean(assigned_dist <= nearest_dist) >= 0.98
    assert (
        assigned_dist.sum()
        <= compute_centroid_distances(np.arange(len(points)) * 4 // len(points))[
            0
        ].sum()
    )


def test_phones_with_equal_usage_share_a_segment(spark):
    records = parse_traffic_lines(
        spark, [make_traffic_line(str(phone), 5, 5) for phone in range(9)]
    )
    assert collect_sorted(segment_phones(records).select("segment")) == [(0,)] * 9


def test_failure_model_beats_base_rate_on_held_out_lines(spark, filled_tables):
    lines = fetch_duckdb_rows(
        f"SELECT file_name, line_no, fields[-1] <> '200' FROM ({traffic.RECORDS_SQL})",
        filled_tables,
    )
    predictions = collect_sorted(traffic.traffic_failure_model(spark, filled_tables))
    assert [row[:3] for row in predictions] == sorted(
        line for line in lines if line[1] % 5 == 0
    )
    labels, scores = (
        np.array([row[column] for row in predictions]) for column in (2, 3)
    )
    assert ((scores > 0) & (scores < 1)).all()

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    if len(predictions) >= 1000:
        assert log_loss(scores) < 0.8 * log_loss(
            np.mean([line[2] for line in lines if line[1] % 5])
        )


def test_failure_model_returns_probability_without_positive_labels(spark):
    model = fit_failure_model(
        parse_traffic_lines(spark, [make_traffic_line("1", 1, 1)] * 8)
    )
    assert (
        score_failures(
            model,
            parse_traffic_lines(spark, [make_traffic_line("2", -5, 2**62, "new")]),
        )
        .first()
        .score
        == 0.1
    )


def test_recommendations_beat_best_seller_baseline_on_held_out_products(
    spark, filled_tables
):
    baskets = defaultdict(set)
    recommended = defaultdict(dict)
    for order, product in fetch_duckdb_rows(orders.BASKET_ITEMS_SQL, filled_tables):
        baskets[order].add(product)
    held_out = {
        order: max(basket) for order, basket in baskets.items() if len(basket) >= 3
    }
    for order, product in held_out.items():
        baskets[order].remove(product)
    sales = Counter(product for basket in baskets.values() for product in basket)
    best_sellers = sorted(sales, key=lambda product: (-sales[product], product))
    for order, position, product in collect_sorted(
        orders.order_product_recommendations(spark, filled_tables)
    ):
        recommended[order][product] = position

    assert set(recommended) <= set(held_out)
    hits = baseline_hits = 0
    for order, product in held_out.items():
        candidates = [item for item in best_sellers if item not in baskets[order]]
        assert list(recommended[order].values()) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert set(recommended[order]) <= set(candidates)
        hits += product in recommended[order]
        baseline_hits += product in candidates[:5]
    if len(held_out) >= 500:
        assert hits > 2 * baseline_hits


def test_link_model_beats_common_neighbors_baseline_on_held_out_links(
    spark, sample_tables
):
    train_df, test_df = train_test_split_links(
        parse_links(load_table(spark, sample_tables, "friend_lists")), 10, seed=7
    )

    def count_hits(ranked_df):
        return len(
            set(collect_sorted(ranked_df.select("person", "candidate")))
            & set(collect_sorted(test_df))
        )

    assert count_hits(
        predict_links(fit_link_model(train_df), train_df)
    ) > 1.5 * count_hits(suggest_friends(train_df))


def test_predicted_links_are_new_and_have_correct_features(
    spark, awkward_tables, as_if_large
):
    links = set(
        fetch_duckdb_rows(f"WITH {friends.GRAPH_SQL} FROM links", awkward_tables)
    )
    neighbors = defaultdict(set)
    scores = defaultdict(list)
    for person, friend in links:
        neighbors[person].add(friend)
        neighbors[friend].add(person)
    for person, _, candidate, n_shared, has_reverse_link, score in collect_sorted(
        friends.friend_link_model(spark, awkward_tables)
    ):
        assert person != candidate and (person, candidate) not in links
        assert (n_shared, has_reverse_link) == (
            len(neighbors[person] & neighbors[candidate]),
            (candidate, person) in links,
        )
        scores[person].append(score)
    assert scores and all(
        len(top_scores) <= 5 and top_scores == sorted(top_scores, reverse=True)
        for top_scores in scores.values()
    )


def make_graph_with_two_hubs():
    nodes = [f"r{i}" for i in range(100)]
    return (
        generate_random_edges(3, 100, 200)
        | {(node, "hub1") for node in nodes}
        | {(node, "hub2") for node in nodes[::2]}
    )


def test_training_examples_cover_all_candidate_pairs(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 500)
    train_df, test_df = train_test_split_links(
        make_edges_df(spark, make_graph_with_two_hubs()), 10
    )
    train_links = set(collect_sorted(train_df))
    test_links = set(collect_sorted(test_df))
    neighbors = build_adjacency_lists(add_reverse_edges(train_links))
    expected = Counter(
        ((candidate, person) in train_links, (person, candidate) in test_links)
        for person in neighbors
        for candidate in neighbors
        if person != candidate and (person, candidate) not in train_links
        if neighbors[person] & neighbors[candidate] or candidate in neighbors[person]
    )
    counts = (
        count_training_examples(train_df, test_df)
        .groupBy("lists_back", "label")
        .sum("count")
        .collect()
    )
    assert {
        (has_reverse_link, label): count for has_reverse_link, label, count in counts
    } == expected


def test_link_model_is_independent_of_hot_key_threshold(spark, configure):
    links = make_edges_df(spark, make_graph_with_two_hubs())
    results = []
    for hot_key_rows in (50_000, 500):
        configure(HOT_KEY_ROWS_CONF, hot_key_rows)
        results.append(predict_links(fit_link_model(links), links).collect())
    assert_same_rows(*results)


def test_topic_model_finds_rare_word_topic_in_large_corpus(spark):
    # Each of 5,000 common words is in 20 of 2,500 files. Each of 500 rare words is in 16 of the last 100 files.
    common_df = spark.range(100_000).selectExpr(
        "concat('c', id % 5000) AS word", "pmod(xxhash64(id), 2500) AS file"
    )
    rare_df = spark.range(8_000).selectExpr(
        "concat('r', id % 500) AS word", "2400 + pmod(xxhash64(id), 100) AS file"
    )
    grouped = common_df.union(rare_df).groupBy(
        "word", F.col("file").cast("string").alias("file_name")
    )
    model = fit_topic_model(grouped.agg(F.count("*").alias("cnt")), n_topics=3)
    initials = model.words.groupBy("topic").agg(
        F.collect_set(F.substring("word", 1, 1)).alias("initials")
    )
    rare_topics = [row.topic for row in initials.collect() if row.initials == ["r"]]
    shares = model.mixes.groupBy("file_name").agg(
        F.count("*").alias("n_topics"),
        F.sum(F.when(F.col("topic").isin(rare_topics), F.col("share"))).alias(
            "planted"
        ),
    )
    assert {
        (int(name) >= 2400, n_topics, share > 0.5)
        for name, n_topics, share in shares.collect()
    } == {
        (False, 3, False),
        (True, 3, True),
    }


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    vocabularies = {label: [f"{label}{i}" for i in range(15)] for label in "abc"}
    files = [
        (
            f"{label}{i}",
            " ".join(rng.choices(vocabularies[label] + ["the", "of"] * 15, k=150)),
        )
        for label in vocabularies
        for i in range(12)
    ]
    model = fit_topic_model(
        term_counts(spark.createDataFrame(files, "file_name string, line string")),
        n_topics=3,
    )
    topic_labels = collect_sorted(
        model.words.select("topic", F.substring("word", 1, 1)).distinct()
    )
    dominant_topics = model.mixes.where("share > 0.5").select(
        "topic", F.substring("file_name", 1, 1)
    )
    assert sorted(label for _, label in topic_labels) == ["a", "b", "c"]
    assert Counter(collect_sorted(dominant_topics)) == dict.fromkeys(topic_labels, 12)


def test_extra_topic_model_iteration_writes_less_than_one_byte_per_word(spark):
    n_words = 100_000
    counts = spark.range(n_words).selectExpr(
        "string(id) AS word", "string(id % 20) AS file_name", "1 + id % 7 AS cnt"
    )

    def get_bytes_written() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_stats)

    def measure_bytes_written(iterations: int) -> int:
        bytes_before = get_bytes_written()
        assert (
            fit_topic_model(counts, n_topics=3, iterations=iterations).mixes.count()
            == 60
        )
        return get_bytes_written() - bytes_before

    assert measure_bytes_written(2) - measure_bytes_written(1) < n_words


def test_topic_shares_sum_to_one_for_every_file_with_words(spark, awkward_tables):
    totals = dict(
        index.file_topics(spark, awkward_tables)
        .groupBy("file_name")
        .sum("share")
        .collect()
    )
    file_names = fetch_duckdb_rows(
        f"SELECT DISTINCT file_name FROM ({index.TERM_COUNTS_SQL})", awkward_tables
    )
    assert totals == pytest.approx({name: 1.0 for (name,) in file_names})
