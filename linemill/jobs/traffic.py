"""Reports on gateway logs.

By default an invalid line fails the job. In lenient mode invalid lines go to the output's ``_quarantine`` folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.validation import is_valid_row
from linemill.plans import traffic
from linemill.plans.sketches import (
    DAILY_SKETCH_SCHEMA,
    active_phones,
    build_daily_phone_sketches,
)
from linemill.scratch import checkpoint
from linemill.sources.folders import atomic_output_folder, require_complete
from linemill.sources.sinks import (
    QUARANTINE_DIR,
    add_empty_buckets,
    write_partitioned,
    write_rows,
    write_sorted,
)
from linemill.sources.text import read_lines
from linemill.sources.tsv import read_output


def summarize_traffic(
    spark: SparkSession, source: str, output: str, lenient: bool = False
) -> None:
    """Write each phone's upload, download and total bytes as text, sorted by phone."""

    def write_summary(summary: DataFrame, folder: str) -> None:
        write_sorted(summary, folder, ["phone"])

    _run_summary(spark, source, output, lenient, write_summary)


def summarize_traffic_by_prefix(
    spark: SparkSession, source: str, output: str, lenient: bool = False
) -> None:
    """Write the summary to five sorted regional buckets. A line whose phone is too short for a prefix is invalid."""

    def write_summary(summary: DataFrame, folder: str) -> None:
        write_partitioned(
            summary.withColumn("bucket", traffic.region_bucket()),
            folder,
            "bucket",
            ["phone"],
        )
        add_empty_buckets(spark, folder, traffic.N_REGIONS)

    _run_summary(spark, source, output, lenient, write_summary, traffic.PREFIX_LENGTH)


def split_by_province(summary: DataFrame, prefixes: DataFrame, output: str) -> None:
    """Write a summary partitioned by home province, with each partition sorted by phone."""
    with atomic_output_folder(summary.sparkSession, output) as staging_dir:
        write_partitioned(
            traffic.with_province(checkpoint(summary), prefixes),
            staging_dir,
            "province",
            ["phone"],
        )


def rank_traffic(spark: SparkSession, summary: str, output: str) -> None:
    """Sort a stored summary by descending total traffic and write it with each phone's position as the last column."""
    with atomic_output_folder(spark, output) as staging_dir:
        summary_df = checkpoint(read_output(spark, summary, traffic.SUMMARY_SCHEMA))
        write_rows(traffic.rank_by_total(summary_df), staging_dir)


def audit_traffic_log(log: DataFrame, quarantine: str) -> DataFrame:
    """Write every invalid line to ``quarantine`` and return the line count per file and validation ``verdict``.

    The log is parsed once: valid lines are aggregated into one row per file, while each invalid line keeps its own.
    """
    invalid_line = F.when(~is_valid_row(), F.struct("line_no", "line")).alias("bad")
    with atomic_output_folder(log.sparkSession, quarantine) as staging_dir:
        counts = checkpoint(
            traffic.validate_traffic(log, traffic.PREFIX_LENGTH)
            .groupBy("file_name", "verdict", invalid_line)
            .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        )
        counts.filter(~is_valid_row()).select(
            "file_name", "bad.line_no", "verdict", "bad.line"
        ).write.parquet(staging_dir)
    return counts.groupBy("file_name", "verdict").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_line_no").alias("first_line_no")
    )


def store_daily_sketches(records: DataFrame, output: str) -> None:
    """Write one compact, mergeable sketch of the active phones per day."""
    with atomic_output_folder(records.sparkSession, output) as staging_dir:
        build_daily_phone_sketches(records).write.parquet(staging_dir)


def estimate_active_phones(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Estimate daily and seven-day active phones from stored sketches, without reading the log."""
    require_complete(spark, sketches_path)
    return active_phones(spark.read.schema(DAILY_SKETCH_SCHEMA).parquet(sketches_path))


def _run_summary(
    spark: SparkSession,
    source: str,
    output: str,
    lenient: bool,
    write_summary: Callable[[DataFrame, str], None],
    min_phone_length: int = 0,
) -> None:
    with atomic_output_folder(spark, output) as staging_dir:
        lines = read_lines(spark, source)
        if lenient:
            validated = traffic.validate_traffic(lines, min_phone_length)
            summary, invalid_lines = traffic.summarize_with_bad_lines(
                validated, "file_path"
            )
            write_summary(summary, staging_dir)
            invalid_lines.write.parquet(f"{staging_dir}/{QUARANTINE_DIR}")
        else:
            records = traffic.parse_traffic(
                lines, strict=True, min_phone_length=min_phone_length
            )
            write_summary(traffic.traffic_summary(records), staging_dir)
