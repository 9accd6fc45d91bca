"""Inverted index, search, keyword and topic queries on ``text_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.index import read_index, store_index
from linemill.models.topics import fit_topic_model
from linemill.plans import index
from linemill.queries.words import WORDS_SQL
from linemill.scratch import new_scratch_path
from linemill.sources.tables import load_table

SEARCH_TERMS = ("netha", "veja", "kleta")

TERM_COUNTS_SQL = f"SELECT word, file_name, count(*) AS cnt FROM ({WORDS_SQL}) GROUP BY word, file_name"

POSTING_LISTS_SQL = f"""
    SELECT word, count(*) AS n_files, CAST(sum(cnt) AS BIGINT) AS cnt,
           string_agg(file_name || ':' || cnt, ',' ORDER BY file_name) AS postings
    FROM ({TERM_COUNTS_SQL}) GROUP BY word
"""


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store an inverted index in two stages, and return one posting list per word."""
    return index.format_posting_lists(_build_stored_index(spark, tables))


SEARCH_HITS_SQL = f"""
    SELECT file_name, CAST(sum(cnt) AS BIGINT) AS hits,
           row_number() OVER (ORDER BY sum(cnt) DESC, file_name) AS position
    FROM ({TERM_COUNTS_SQL}) WHERE word IN {SEARCH_TERMS}
    GROUP BY file_name HAVING count(*) = {len(SEARCH_TERMS)}
"""


def index_search(
    spark: SparkSession, tables: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Search a stored index for files containing all ``terms``, ranked by hit count."""
    return index.search(_build_stored_index(spark, tables), terms)


FILE_KEYWORDS_SQL = f"""
    WITH counts AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM ({TERM_COUNTS_SQL})),
    scored AS (SELECT *, cnt * ln((SELECT count(DISTINCT file_name) FROM counts) / n_files) AS score FROM counts)
    SELECT file_name,
           CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS INT) AS position,
           word, cnt, n_files, score
    FROM scored QUALIFY position <= 10
"""


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 keywords per file by TF-IDF score."""
    return index.extract_file_keywords(_load_term_counts(spark, tables), k=10)


def file_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a topic model and return each file's topic distribution, with the top terms of each topic."""
    return fit_topic_model(_load_term_counts(spark, tables)).described_mixes()


def _load_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    return index.term_counts(load_table(spark, tables, "text_lines"))


def _build_stored_index(spark: SparkSession, tables: str) -> DataFrame:
    path = new_scratch_path(spark, "index")
    store_index(_load_term_counts(spark, tables), path)
    return read_index(spark, path)
