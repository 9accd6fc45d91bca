"""Build and query an inverted index that maps each word to its files and term frequencies."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike
from linemill.operators.joins import salted_join
from linemill.operators.ordered import (
    collect_in_chunks,
    descending_key,
    concat_chunks,
    add_row_numbers,
)
from linemill.operators.ranking import top_per_group
from linemill.plans.words import explode_words
from linemill.scratch import checkpoint
from linemill.session import broadcast_keys

TERM_COUNTS_SCHEMA = "word string, file_name string, cnt bigint"
INDEX_SCHEMA = "word string, chunk_no bigint, postings array<struct<file_name: string, cnt: bigint>>, is_whole boolean"

# Scores that differ only by floating-point noise count as tied.
SCORE_DECIMALS = 6
# Longer words are never broadcast, so that limiting a broadcast's row count also limits its size in bytes.
MAX_BROADCAST_WORD_BYTES = 32


def term_counts(
    lines: DataFrame, file_column: str = "file_name", text: ColumnLike = "line"
) -> DataFrame:
    """Return ``(word, <file_column>, cnt)`` for every non-empty word in every file."""
    occurrences = explode_words(lines, file_column, text=text)
    return occurrences.groupBy("word", file_column).agg(F.count("*").alias("cnt"))


def count_whole_file_terms(files: DataFrame) -> DataFrame:
    """Return ``(word, file_path, cnt)`` for ``(file_path, content)`` rows, treating line breaks as word separators."""
    content = F.replace(F.col("content").cast("string"), F.lit("\r"), F.lit(" "))
    return term_counts(
        files, "file_path", text=F.replace(content, F.lit("\n"), F.lit(" "))
    )


def build_index(counts: DataFrame) -> DataFrame:
    """Group stored term counts into posting lists sorted by file name.

    A common word occurs in nearly every file, so its posting list is split into chunks of bounded size. Rows are
    globally sorted by word, so a lookup in the stored Parquet files skips all but a few row groups.
    """
    chunks = collect_in_chunks(counts, ["word"], ["file_name", "cnt"])
    return chunks.withColumnRenamed("items", "postings").sortWithinPartitions(
        "word", "chunk_no"
    )


def format_posting_lists(index: DataFrame) -> DataFrame:
    """Format an index as one row per word, with ``n_files``, ``cnt`` and ``postings`` as ``file:count,...``.

    Only the few words whose posting list spans several chunks are shuffled.
    """
    entries = F.transform(
        "postings", lambda posting: F.concat_ws(":", posting.file_name, posting.cnt)
    )
    n_occurrences = F.aggregate(
        "postings", F.lit(0).cast("bigint"), lambda acc, posting: acc + posting.cnt
    )
    multi_chunk_df = (
        index.filter("not is_whole")
        .groupBy("word")
        .agg(
            F.sum(F.size("postings")), F.sum(n_occurrences), concat_chunks(entries, ",")
        )
    )
    single_chunk_df = index.filter("is_whole").select(
        "word", F.size("postings"), n_occurrences, F.array_join(entries, ",")
    )
    return multi_chunk_df.union(single_chunk_df).toDF(
        "word", "n_files", "cnt", "postings"
    )


def search(index: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return every file that contains all ``terms``, with its ``hits`` and its ``position`` by descending hits."""
    terms = sorted(set(terms))
    if not terms:
        raise ValueError("A search needs at least one term")
    matches = (
        index.filter(F.col("word").isin(terms))
        .select(F.inline("postings"))
        .groupBy("file_name")
        .agg(F.sum("cnt").alias("hits"), F.count("*").alias("n_terms"))
        .filter(F.col("n_terms") == len(terms))
        .drop("n_terms")
    )
    return add_row_numbers(
        checkpoint(matches), [], [descending_key("hits"), "file_name"]
    )


def extract_file_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF ``score``, computed as ``cnt * ln(total_files / n_files)``."""
    counts = checkpoint(counts)
    total_files = counts.agg(F.count_distinct("file_name")).scalar()
    score = F.col("cnt") * F.ln(total_files / F.col("n_files"))
    top_words = top_per_group(
        _with_document_frequency(counts),
        ["file_name"],
        [F.round(score, SCORE_DECIMALS).desc(), "word"],
        k,
    )
    return top_words.select(
        "file_name", "position", "word", "cnt", "n_files", score.alias("score")
    )


def _with_document_frequency(counts: DataFrame) -> DataFrame:
    """Add ``n_files``, the number of files that contain the word, shuffling only the rows of rare words.

    A few common words make up most rows and use a broadcast join. Each accounts for more than
    1 / ``spark.linemill.broadcastKeys`` of the rows, so that setting bounds their number for any vocabulary size.
    """
    # Most words occur in a single file, so omit them here and default their frequency to 1.
    doc_freqs = checkpoint(
        counts.groupBy("word")
        .agg(F.count("*").alias("n_files"))
        .filter(F.col("n_files") > 1)
    )
    n_rows = doc_freqs.agg(F.sum("n_files")).first()[0] or 0
    is_short = F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    is_common = is_short & (
        F.col("n_files") * broadcast_keys(counts.sparkSession) > n_rows
    )
    common_words = F.broadcast(doc_freqs.filter(is_common))
    rare_counts = counts.dropna(subset="word").join(common_words, "word", "left_anti")
    rare_counts = salted_join(
        rare_counts, doc_freqs.filter(~is_common), ["word"], "left"
    ).fillna(1, ["n_files"])
    return counts.join(common_words, "word").unionByName(rare_counts)
