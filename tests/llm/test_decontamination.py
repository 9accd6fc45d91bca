"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import duckdb
import pytest

from linemill.llm import queries
from linemill.llm.decontamination import drop_contaminated, find_contamination
from linemill.session import BROADCAST_KEYS_CONF
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENT_ROWS,
    documents,
    replace_words,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def make_shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_overlaps(
    texts: list[str], items: list[str], min_percent: int
) -> list[tuple]:
    item_shingle_sets = [make_shingles(item) for item in items]
    counts = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(make_shingles, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
    ]
    return [
        (*row, row[2] / row[3])
        for row in counts
        if row[3] and 100 * row[2] >= min_percent * row[3]
    ]


@pytest.fixture(scope="module")
def planted():
    """Return contaminated texts and the benchmark items embedded in them verbatim, truncated or edited.

    The items vary in length, and twenty of them share a template.
    """
    rng = random.Random(0)
    items = [
        generate_text(size, 900 + size)
        for size in (3, 5, 6, 9, 14, 20, 21, 36, 37, 70, 150, 400)
    ]
    items += [
        f"{generate_text(24, 800)} {generate_text(6, 700 + i)}" for i in range(20)
    ]
    texts = []
    for seed in range(300):
        words = replace_words(rng.choice(items), rng.choice([0, 0, 1, 2]), seed).split()
        passage = " ".join(
            words[: max(1, round(len(words) * rng.choice([1, 1, 0.9, 0.8, 0.6])))]
        )
        texts.append(
            f"{generate_text(rng.choice([0, 10, 2000]), seed)} {passage} {generate_text(rng.choice([0, 50]), seed + 300)}"
        )
    return texts, items


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_matches_brute_force(spark, planted, percent):
    texts, items = planted
    matches = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
        percent / 100,
    )
    assert_same_rows(matches.collect(), brute_force_overlaps(texts, items, percent))


def test_matches_brute_force_with_broadcast_disabled(
    spark, planted, without_broadcasts
):
    texts, items = planted
    matches = find_contamination(
        documents(spark, texts), spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    )
    assert "Broadcast" not in get_physical_plan(matches)
    assert_same_rows(matches.collect(), brute_force_overlaps(texts, items, 80))


def test_matches_brute_force_when_only_bloom_filter_is_broadcast(
    spark, planted, as_if_large, configure
):
    configure(BROADCAST_KEYS_CONF, 30)
    texts, items = planted
    matches = find_contamination(
        documents(spark, texts), spark.createDataFrame(enumerate(items), ITEMS_SCHEMA)
    )
    assert_same_rows(matches.collect(), brute_force_overlaps(texts, items, 80))


def test_ignores_case_punctuation_and_line_breaks(spark):
    items = spark.createDataFrame(
        [(7, "Which of these éclairs is the 2nd best?")], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [
            "Quiz: WHICH of\nthese **Éclairs** is, the 2nd -- best!",
            "Which of these is best?",
        ],
    )
    assert collect_sorted(find_contamination(docs, items)) == [(0, 7, 4, 4, 1.0)]


def test_query_matches_duckdb_on_sample_data(spark, sample_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BENCHMARK_LEAKS_SQL).fetchall()
    leaks = queries.benchmark_leaks(spark, sample_tables)
    assert expected and "Python" not in get_physical_plan(leaks)
    assert_same_rows(leaks.collect(), expected)


def test_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-14:])
    rows = [
        (1, suffix),
        (1, suffix),
        (2, generate_text(60, 1)),
        (None, generate_text(60, 3)),
        (3, None),
        (4, ""),
    ]
    items = spark.createDataFrame(rows, ITEMS_SCHEMA)
    docs = make_edge_case_documents(spark)
    assert collect_sorted(find_contamination(docs, items)) == [
        (None, None, 56, 56, 1.0),
        (4, 2, 56, 56, 1.0),
        (2**63 - 1, 1, 10, 10, 1.0),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    expected = [
        row
        for row in EDGE_CASE_DOCUMENT_ROWS
        if row[1] not in (LONG_TEXT, generate_text(60, 1), generate_text(60, 3))
    ]
    assert_same_rows([row[:5] for row in clean_docs.collect()], expected)


def test_empty_input_and_invalid_threshold(spark):
    docs = documents(spark, [generate_text(20, 0)])
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert drop_contaminated(docs, empty_items).count() == 1
    assert (
        find_contamination(
            make_empty_documents(spark), docs.toDF("item_id", "text")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="min_containment"):
        find_contamination(docs, empty_items, 0)
