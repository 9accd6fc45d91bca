"""Tests that topic modeling over word blocks matches a dense factorization without shuffling word weights."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.models.topics import RIDGE_PENALTY, fit_topic_model
from linemill.models.word_blocks import (
    MIN_WEIGHT,
    MAX_VALUES_PER_BLOCK,
    choose_block_count,
    build_word_blocks,
)
from tests.comparison import get_physical_plan, collect_sorted


def fit_dense_reference(matrix: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    normalized = fixed_factors / np.linalg.norm(fixed_factors, axis=0)
    return np.maximum(
        matrix
        @ normalized
        @ np.linalg.inv(
            normalized.T @ normalized + RIDGE_PENALTY * np.eye(normalized.shape[1])
        ),
        MIN_WEIGHT,
    )


def test_topic_model_matches_dense_factorization_with_skewed_words(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (f"w{word:02}", file, rng.randint(1, 9))
        for word in range(60)
        for file in (word % 37, word % 23)
    ]
    # The last two words are hot keys and the only words in files from the 38th onward.
    # Some (word, file) pairs above are duplicates.
    rows += [
        (f"w{word}", file, rng.randint(1, 9))
        for word, n_files in ((60, 70), (61, 50))
        for file in range(n_files)
    ]
    counts_df = spark.createDataFrame(rows, "word string, file_name bigint, cnt bigint")
    model = fit_topic_model(counts_df, n_topics=3, n_words=2, iterations=2)

    tfidf = np.zeros((62, 70))
    squared_norms = np.zeros(70)
    for word, file, cnt in rows:
        value = np.log1p(cnt) * np.log(71 / sum(row[0] == word for row in rows))
        tfidf[int(word[1:]), file] += value
        squared_norms[file] += value**2
    tfidf /= np.sqrt(squared_norms)
    file_factors = np.array(
        spark.range(70)
        .selectExpr(
            *[f"pmod(xxhash64(id, {topic}, 0), 1000) + 1" for topic in range(3)]
        )
        .collect()
    )
    for _ in range(2):
        word_factors = fit_dense_reference(tfidf, file_factors)
        file_factors = fit_dense_reference(tfidf.T, word_factors)

    topic_shares = np.array(
        [share for _, _, share in collect_sorted(model.mixes)]
    ).reshape(70, 3)
    assert topic_shares == pytest.approx(
        file_factors / file_factors.sum(axis=1, keepdims=True), rel=1e-9
    )
    top_word_ids = np.argsort(-word_factors.T, kind="stable")[:, :2].ravel()
    assert [word for _, _, word in collect_sorted(model.words)] == [
        f"w{word:02}" for word in top_word_ids
    ]


def test_top_words_break_ties_alphabetically(spark):
    counts_df = spark.range(500).selectExpr(
        "format_string('w%03d', id) AS word", "'only' AS file_name", "1 AS cnt"
    )
    model = fit_topic_model(counts_df, n_topics=2, n_words=3, iterations=1)
    assert [word for _, _, word in collect_sorted(model.words)] == [
        "w000",
        "w001",
        "w002",
    ] * 2


def test_partial_sums_does_not_shuffle_or_sort_cached_blocks(spark):
    entries_df = spark.range(60).selectExpr(
        "int(id % 3) AS block", "int(id / 3) AS slot", "'f' AS file_name", "1D AS value"
    )
    file_factors_df = spark.sql(
        "SELECT 'f' AS file_name, array(1D, 2D) AS weights, array(0, 1, 2) AS blocks"
    )
    with build_word_blocks(entries_df, 3) as blocks:
        assert blocks.rows.count() == 3
        partial_sums_df = blocks.partial_sums(file_factors_df, np.eye(2))
        plan_above_cache, cache_scan, _ = get_physical_plan(partial_sums_df).partition(
            "InMemoryTableScan"
        )
        assert (
            cache_scan
            and "Exchange" not in plan_above_cache
            and "Sort" not in plan_above_cache
        )
        assert (
            collect_sorted(partial_sums_df.filter("topic IS NULL").select("sums"))
            == [([20.0, 40.0],)] * 3
        )


@pytest.mark.parametrize(
    "n_cells, n_words, n_files",
    [(10**9, 10**7, 10**5), (10**9, 10**9, 9), (10**9, 10**5, 10**8)],
)
def test_block_size_is_bounded_for_any_matrix_shape(spark, n_cells, n_words, n_files):
    n_blocks = choose_block_count(spark, n_cells, n_words, n_files, 16)
    assert (n_cells + 16 * n_words) / n_blocks + 16 * min(
        n_files, n_cells / n_blocks
    ) <= MAX_VALUES_PER_BLOCK
