"""Statistics over lines of text. Words are compared exactly, without case folding or punctuation stripping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike
from linemill.functions.text import split_literal, tokens, words
from linemill.operators.joins import salted_join
from linemill.operators.ranking import top_per_group
from linemill.scratch import checkpoint

COUNTS_SCHEMA = "word string, cnt bigint"


def tokenize(lines: DataFrame, column: str = "line") -> DataFrame:
    """Explode a text column into one ``word`` row per token. Leading and consecutive spaces produce empty tokens."""
    return lines.withColumn("word", F.explode(tokens(column))).drop(column)


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return ``(word, cnt)`` for each distinct token. Supports batch and streaming input."""
    return tokenize(lines, column).groupBy("word").agg(F.count("*").alias("cnt"))


def explode_words(
    lines: DataFrame, *keep_cols: str, text: ColumnLike = "line"
) -> DataFrame:
    """Return one row per non-empty ``word``, retaining ``keep_cols`` from the source row."""
    return lines.select(
        *keep_cols, F.explode(split_literal(text, " ")).alias("word")
    ).filter(F.col("word") != "")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words with their ``position``, count and ``share`` of all words."""
    counts = explode_words(lines).groupBy("word").agg(F.count("*").alias("cnt"))
    n_words = counts.agg(F.sum("cnt")).scalar()
    top_counts = top_per_group(counts, [], [F.desc("cnt"), "word"], k)
    return top_counts.select(
        "word", "position", "cnt", (F.col("cnt") / n_words).alias("share")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count each bigram and compute its ``share`` of all bigrams with the same first word."""
    line_words = F.col("words")
    n_bigrams = F.greatest(F.array_size(line_words) - 1, F.lit(0))
    bigram_array = F.arrays_zip(
        F.slice(line_words, 1, n_bigrams).alias("first_word"),
        F.slice(line_words, 2, n_bigrams).alias("second_word"),
    )
    bigrams = lines.select(words("line").alias("words")).select(F.inline(bigram_array))
    counts = checkpoint(
        bigrams.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))
    )
    # Common words precede much of the vocabulary, so a window partitioned by first_word would be badly skewed.
    first_word_totals = counts.groupBy("first_word").agg(F.sum("cnt").alias("n_starts"))
    return salted_join(counts, first_word_totals, ["first_word"]).select(
        "first_word",
        "second_word",
        "cnt",
        (F.col("cnt") / F.col("n_starts")).alias("share"),
    )


def find_phrase(lines: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """Return one row per occurrence of ``phrase``, replacing ``line`` with the 1-based start position ``word_no``."""
    if not phrase:
        raise ValueError("The phrase must have at least one word")
    for word in phrase:
        # Cheap substring filters discard most lines before tokenization.
        lines = lines.filter(F.col("line").contains(word))

    def get_match_position(_: Column, index: Column) -> Column:
        return F.when(
            F.slice("words", index + 1, len(phrase)) == F.lit(list(phrase)), index + 1
        )

    return (
        lines.withColumn("words", words("line"))
        .withColumn(
            "word_no",
            F.explode(F.array_compact(F.transform("words", get_match_position))),
        )
        .drop("line", "words")
    )


def aggregate_by_key(pairs: DataFrame) -> DataFrame:
    """Aggregate ``(key, value)`` rows into a line count and total value bytes per ``line_key``."""
    return pairs.groupBy(F.col("key").alias("line_key")).agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
    )
