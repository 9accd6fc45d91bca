"""Synthetic text and edge-case documents for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.corpus import SCHEMAS

SYLLABLES = "ba co di fu ga he ji ko lu ma ne po ru sa ti vo we xi yo zu".split()
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """
    key row lot at position label node digest bands bag bucket shingle words count size item item_id features total
    ids tokens original first sketch scope license _salt _range _piece _sort_key _heat a.b `c`
""".split()


def generate_text(n_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words mixed with English stop words. Texts from different seeds share no word 5-gram."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    words[::4] = rng.choices(["the", "of", "and", "to", "in"], k=len(words[::4]))
    return " ".join(words)


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(100, 5000 + line) for line in range(1500))
EDGE_CASE_DOCUMENT_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    (3, " \t\n ", "en", "a", 4),
    (4, generate_text(60, 1), "en", "a", None),
    (4, generate_text(60, 1), "en", "a", None),
    (4, generate_text(60, 2), "de", "b", 7),
    (None, generate_text(60, 3), "en", None, None),
    (None, None, None, None, None),
    (-(2**63), "naïve 日本語 😀 \x00 İstanbul", "tr", "b", 22),
    (2**63 - 1, LONG_TEXT, "en", "a", len(LONG_TEXT)),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    df = spark.createDataFrame(EDGE_CASE_DOCUMENT_ROWS, SCHEMAS["documents"]).coalesce(
        2
    )
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    """Build an empty DataFrame with the documents schema."""
    return spark.createDataFrame([], SCHEMAS["documents"]).coalesce(1)


def assert_passed_through(result_df: DataFrame) -> list:
    """Assert that the edge-case row count and extra columns are preserved, and return the collected rows."""
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENT_ROWS)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    return rows
