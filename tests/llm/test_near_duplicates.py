"""Test near-duplicate clustering against a brute-force comparison of all document pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from linemill.llm import crowds, links, near_duplicates, queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENT_ROWS,
    documents,
    replace_words,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    def make_shingle_bag(text: str) -> set:
        words = text.lower().split()
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        return {
            hash((shingle, occurrence))
            for shingle, count in counts.items()
            for occurrence in range(count)
        }

    bags, labels = list(map(make_shingle_bag, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and 9 * len(bags[i] & bags[j]) >= 4 * (
            len(bags[i]) + len(bags[j])
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture
def measured_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each exact similarity check."""
    counts = []

    def verified_links_spy(pairs, bags, threshold):
        counts.append(pairs.count())
        return links.verified_links(pairs, bags, threshold)

    for module in (crowds, near_duplicates):
        monkeypatch.setattr(module, "verified_links", verified_links_spy)
    return counts


@pytest.fixture(scope="module")
def mixed_texts() -> list[str]:
    """Return texts covering several similarity patterns.

    Includes pairs above and below the threshold, a transitive chain, a large loosely connected
    cluster, texts that share a passage, and repetitive texts.
    """
    rng = random.Random(0)
    texts = [
        text
        for seed in range(30)
        for text in (
            generate_text(150, seed),
            replace_words(generate_text(150, seed), seed % 8, seed),
        )
    ]
    chain_words = generate_text(400, 100).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        replace_words(generate_text(120, 200), rng.randint(1, 4), 1000 + seed)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(80, 300)} {generate_text(rng.randint(5, 40), 400 + seed)}"
        for seed in range(100)
    ]
    texts += ["a b c d e " * n for n in (2, 20, 22, 60)] + [
        "Short text",
        "short  TEXT",
        "short text too",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, mixed_texts):
    assert collect_sorted(
        find_duplicate_clusters(documents(spark, mixed_texts))
    ) == brute_force_clusters(mixed_texts)


def test_deduplication_matches_brute_force_with_broadcast_disabled(
    spark, mixed_texts, without_broadcasts
):
    deduplicated = drop_near_duplicates(documents(spark, mixed_texts)).select("doc_id")
    assert collect_sorted(deduplicated) == [
        (row[0],) for row in brute_force_clusters(mixed_texts) if row[3]
    ]


def test_query_matches_brute_force_on_sample_data(spark, tiny_tables):
    texts = [
        row.text
        for row in load_corpus_table(spark, tiny_tables, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert collect_sorted(
        queries.near_duplicate_classes(spark, tiny_tables)
    ) == brute_force_clusters(texts)


def test_hot_buckets_need_few_comparisons_per_document(spark, measured_pairs):
    duplicates = [replace_words(generate_text(150, 0), 1, seed) for seed in range(1500)]
    below_threshold = [
        replace_words(generate_text(150, 0), 9, seed) for seed in range(2000, 2100)
    ]
    with_shared_prefix = [
        f"{generate_text(100, 1)} {generate_text(30, seed)}"
        for seed in range(3000, 4400)
    ]
    sizes = Counter(
        row.class_size
        for row in find_duplicate_clusters(
            documents(spark, duplicates + below_threshold + with_shared_prefix)
        ).collect()
    )
    assert sizes == {1500: 1500, 1: 1500}
    assert sum(measured_pairs) < 2 * 3000


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words_a = generate_text(104, 0).split()
    words_b = generate_text(104, 1).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts += [
        LONG_TEXT,
        replace_words(LONG_TEXT, 100, 0),
        LONG_TEXT[:500_000] + generate_text(70_000, 2),
    ]
    assert [
        row[1]
        for row in collect_sorted(find_duplicate_clusters(documents(spark, texts)))
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    blank_cluster = [
        (None, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
    ]
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (None, 4, -(2**63), 2**63 - 1)
    ]
    assert_same_rows(
        find_duplicate_clusters(docs).collect(),
        blank_cluster + singletons + [(4, 4, 2, True)] * 2,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        [row[:5] for row in deduplicated.collect()],
        [EDGE_CASE_DOCUMENT_ROWS[index] for index in (0, 3, 5, 6, 8, 9)],
    )


def test_empty_input_and_invalid_config(spark):
    assert drop_near_duplicates(make_empty_documents(spark)).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
