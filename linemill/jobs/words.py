"""Word count jobs that write tab-separated lines of word and count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.buckets import hash_bucket
from linemill.functions.numbers import integer_divide
from linemill.operators.ordered import add_row_numbers
from linemill.plans.words import word_count
from linemill.scratch import checkpoint
from linemill.sources.folders import atomic_output_folder
from linemill.sources.sinks import (
    add_empty_buckets,
    write_partitioned,
    write_rows,
    write_sorted,
)
from linemill.sources.text import read_lines


def count_words(spark: SparkSession, source: str, output: str) -> None:
    """Count the words in text files and write a single output sorted by word."""
    with atomic_output_folder(spark, output) as staging_dir:
        write_sorted(word_count(read_lines(spark, source)), staging_dir, ["word"])


def count_words_by_hash(
    spark: SparkSession, source: str, output: str, n_outputs: int = 2
) -> None:
    """Count the words in text files and write sorted buckets, partitioned by a deterministic hash of the word."""
    with atomic_output_folder(spark, output) as staging_dir:
        counts_df = word_count(read_lines(spark, source)).withColumn(
            "bucket", hash_bucket("word", n_outputs)
        )
        write_partitioned(counts_df, staging_dir, "bucket", ["word"])
        add_empty_buckets(spark, staging_dir, n_outputs)


def count_words_by_range(lines_df: DataFrame, output: str, n_outputs: int = 8) -> None:
    """Count words and write globally sorted, range-partitioned buckets whose sizes differ by at most one row."""
    if n_outputs < 1:
        raise ValueError("There must be at least one output")
    spark = lines_df.sparkSession
    with atomic_output_folder(spark, output) as staging_dir:
        counts_df = checkpoint(word_count(lines_df))
        bucket = integer_divide((F.col("position") - 1) * n_outputs, counts_df.count())
        bucketed_df = add_row_numbers(counts_df, [], ["word"]).select(
            bucket.alias("bucket"), "word", "cnt"
        )
        write_rows(
            bucketed_df.sortWithinPartitions("bucket", "word"),
            staging_dir,
            partition_by=["bucket"],
        )
        add_empty_buckets(spark, staging_dir, n_outputs)
