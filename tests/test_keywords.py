"""Tests for TF-IDF keyword extraction: correctness against brute force, shuffle volume and broadcast size."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linemill.plans.index import TERM_COUNTS_SCHEMA, extract_file_keywords
from linemill.session import BROADCAST_KEYS_CONF
from tests.comparison import assert_same_rows
from tests.shuffles import count_shuffled_rows


def compute_expected_keywords(counts, k):
    total_files = len({file for _, file, _ in counts} - {None})
    doc_freq = Counter(word for word, _, _ in counts)
    scores_by_file = defaultdict(list)
    for word, file, cnt in counts:
        if word is not None:
            scores_by_file[file].append(
                (
                    word,
                    cnt,
                    doc_freq[word],
                    cnt * math.log(total_files / doc_freq[word]),
                )
            )
    return [
        (file, position, *row)
        for file, rows in scores_by_file.items()
        for position, row in enumerate(
            sorted(rows, key=lambda row: (-round(row[3], 6), row[0]))[:k], start=1
        )
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 8, 500_000])
def test_keywords_are_independent_of_broadcast_limit(
    spark, configure, as_if_large, broadcast_keys
):
    configure(BROADCAST_KEYS_CONF, broadcast_keys)
    counts = [
        (f"w{step}", f"f{file}", 1 + file % 3)
        for step in range(1, 16)
        for file in range(0, 12, step)
    ]
    # Synthetic edge cases: null, empty, overlong and duplicate entries.
    counts += [("long" * 20, f"f{file}", 9) for file in range(8)]
    counts += [
        (None, "f1", 50),
        (None, "wordless", 1),
        ("w2", None, 4),
        ("", "f1", 2),
        *[("twice", "f5", 3)] * 2,
    ]
    actual = extract_file_keywords(
        spark.createDataFrame(counts, TERM_COUNTS_SCHEMA), k=3
    )
    assert_same_rows(actual.collect(), compute_expected_keywords(counts, k=3))


def test_common_word_counts_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ids_df = spark.range(50_000, numPartitions=2)
    counts = ids_df.selectExpr(
        "string(id % 500) AS word",
        "string(id div 500) AS file_name",
        "1 + id % 7 AS cnt",
    )
    assert (
        count_shuffled_rows(spark, lambda: extract_file_keywords(counts).collect())
        < 5_000
    )


@pytest.mark.parametrize("n_words", [200, 5_000])
def test_broadcast_is_bounded_by_word_count_and_length(
    spark, configure, monkeypatch, n_words
):
    configure(BROADCAST_KEYS_CONF, 50)
    counts = [
        (word, f"f{file}", 1)
        for word in ("the", "long" * 20)
        for file in range(n_words)
    ]
    counts += [(f"w{i}", f"f{file}", 1) for i in range(n_words) for file in range(2)]
    broadcast_words = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_words.extend(row.word for row in df.collect()) or df,
    )
    extract_file_keywords(spark.createDataFrame(counts, TERM_COUNTS_SCHEMA))
    assert broadcast_words == ["the"]
