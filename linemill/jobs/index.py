"""Build, store and read an inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column
from linemill.plans.index import (
    INDEX_SCHEMA,
    TERM_COUNTS_SCHEMA,
    build_index,
    term_counts,
)
from linemill.sources.folders import is_complete, atomic_output_folder, require_complete
from linemill.sources.sinks import write_sorted
from linemill.sources.text import read_lines
from linemill.sources.tsv import read_output

# Separates the word from the file name in the text format of term counts.
TERM_SEPARATOR = "--"


def count_terms(
    spark: SparkSession, source: str, file_name: ColumnLike = "file_path"
) -> DataFrame:
    """Return ``(word, file_name, cnt)`` for a folder of text files, each named by its relative path by default.

    ``file_name`` can be an expression that derives another name from ``file_path``. Files that map to the same name,
    such as the parts of a long document, are counted together without an extra shuffle.
    """
    return term_counts(
        read_lines(spark, source).withColumn("file_name", as_column(file_name))
    )


def write_term_counts(counts: DataFrame, output: str) -> None:
    """Write term counts as sorted, tab-separated lines of ``word--file`` and count."""
    with atomic_output_folder(counts.sparkSession, output) as staging_dir:
        keyed_counts = counts.select(
            F.concat_ws(TERM_SEPARATOR, "word", "file_name").alias("key"), "cnt"
        )
        write_sorted(keyed_counts, staging_dir, ["key"])


def read_term_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read term counts from text. Keys are split on the last ``--``, so words may contain it but file names may not."""
    key_pattern = rf"(?s)\A(.*){TERM_SEPARATOR}(.*)\z"
    return read_output(spark, path, "key string, cnt bigint").select(
        F.regexp_extract("key", key_pattern, 1).alias("word"),
        F.regexp_extract("key", key_pattern, 2).alias("file_name"),
        "cnt",
    )


def store_index(counts: DataFrame, path: str) -> None:
    """Write term counts to ``counts``, then the posting lists built from them to ``postings``.

    After an interruption, a rerun resumes from the stored counts if they are complete, without rereading the
    text. Both stages use Parquet, so any word or file name round-trips unchanged.
    """
    spark = counts.sparkSession
    if not is_complete(spark, f"{path}/counts"):
        with atomic_output_folder(spark, f"{path}/counts") as staging_dir:
            counts.write.parquet(staging_dir)
    with atomic_output_folder(spark, f"{path}/postings") as staging_dir:
        build_index(
            spark.read.schema(TERM_COUNTS_SCHEMA).parquet(f"{path}/counts")
        ).write.parquet(staging_dir)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the posting lists of a stored index."""
    require_complete(spark, f"{path}/postings")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/postings")
