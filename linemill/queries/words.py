"""Queries on the words and lines of ``text_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import tokens
from linemill.jobs.words import count_words_by_range
from linemill.operators.combiners import find_heavy_hitters
from linemill.operators.custom import flat_map
from linemill.operators.ordered import add_batch_numbers
from linemill.plans import words
from linemill.scratch import new_scratch_path
from linemill.sources.sinks import write_sorted
from linemill.sources.tables import load_table
from linemill.sources.tsv import read_output

SEARCH_PHRASE = ("thosu", "netha", "tozu")

LINE_TOKENS_SQL = """
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []
                ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM text_lines WHERE line IS NOT NULL
"""
LINE_WORDS_SQL = """
    SELECT file_name, line_no, list_filter(string_split(line, ' '), lambda w: w <> '') AS words
    FROM text_lines WHERE line IS NOT NULL
"""
WORDS_SQL = f"SELECT file_name, unnest(words) AS word FROM ({LINE_WORDS_SQL})"

TOKENS_SQL = (
    f"SELECT file_name, line_no, unnest(tokens) AS word FROM ({LINE_TOKENS_SQL})"
)


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per space-separated token, with its file name and line number."""
    return words.tokenize(load_table(spark, tables, "text_lines"))


WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each token."""
    return words.word_count(load_table(spark, tables, "text_lines"))


SORTED_WORD_COUNT_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY word) AS position FROM ({WORD_COUNT_SQL})"
)


def sorted_output(spark: SparkSession, tables: str) -> DataFrame:
    """Write globally sorted word counts and read them back with row positions."""
    output_path = new_scratch_path(spark, "sorted-counts")
    write_sorted(word_count(spark, tables), output_path, ["word"])
    return read_output(spark, output_path, words.COUNTS_SCHEMA, numbered=True)


def word_count_range_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """Write globally sorted word counts to eight balanced range partitions and read them back with their bucket."""
    output_path = new_scratch_path(spark, "ranged-counts")
    count_words_by_range(
        load_table(spark, tables, "text_lines"), output_path, n_outputs=8
    )
    return read_output(spark, output_path, words.COUNTS_SCHEMA, partition="bucket int")


TOP_WORDS_SQL = f"""
    SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INT) AS position,
           count(*) AS cnt, count(*) / sum(count(*)) OVER () AS share
    FROM ({WORDS_SQL}) GROUP BY word QUALIFY position <= 100
"""


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 most frequent words with their share of the total word count."""
    return words.top_words(load_table(spark, tables, "text_lines"), k=100)


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the text (heavy hitters), without counting rare words."""
    return find_heavy_hitters(
        words.explode_words(load_table(spark, tables, "text_lines")),
        "word",
        min_share=0.001,
    )


WORD_PAIR_COUNTS_SQL = f"""
    SELECT first_word, second_word, count(*) AS cnt,
           count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
    FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
          FROM ({LINE_WORDS_SQL}) WHERE len(words) > 1)
    GROUP BY first_word, second_word
"""


def word_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count bigrams and compute each one's share of the bigrams with the same first word."""
    return words.count_bigrams(load_table(spark, tables, "text_lines"))


PHRASE_MATCHES_SQL = f"""
    SELECT file_name, line_no, CAST(word_no AS INT) AS word_no
    FROM (SELECT *, generate_subscripts(words, 1) AS word_no FROM ({LINE_WORDS_SQL}))
    WHERE words[word_no:word_no + {len(SEARCH_PHRASE) - 1}] = {list(SEARCH_PHRASE)}
"""


def phrase_search(
    spark: SparkSession, tables: str, phrase: Sequence[str] = SEARCH_PHRASE
) -> DataFrame:
    """Find every position where the words of ``phrase`` occur consecutively within a line."""
    return words.find_phrase(load_table(spark, tables, "text_lines"), phrase)


LINE_BATCHES_SQL = """
    SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) // 3 AS batch_no
    FROM text_lines WHERE line IS NOT NULL
"""


def line_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each file's lines to consecutive batches of three."""
    lines_df = load_table(spark, tables, "text_lines").filter(F.col("line").isNotNull())
    return add_batch_numbers(lines_df, ["file_name"], ["line_no"], size=3)


NUMBERED_TOKENS_SQL = f"""
    SELECT file_name, line_no, CAST(generate_subscripts(tokens, 1) AS INT) AS word_no, unnest(tokens) AS word
    FROM ({LINE_TOKENS_SQL})
"""


def custom_flat_map(spark: SparkSession, tables: str) -> DataFrame:
    """Split lines into numbered tokens with a custom flat map defined as a column expression."""
    token_structs = F.transform(
        tokens("line"),
        lambda word, index: F.struct("file_name", "line_no", index + 1, word),
    )
    schema = "file_name string, line_no bigint, word_no int, word string"
    return flat_map(load_table(spark, tables, "text_lines"), token_structs, schema)
