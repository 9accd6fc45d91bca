"""Ingest, export and compact datasets stored as text files or tables. No job here modifies or deletes its source."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from linemill.functions.paths import is_hidden
from linemill.operators.custom import assign_buckets
from linemill.operators.validation import fail_on_bad_lines, is_valid_row
from linemill.plans.storage import TARGET_FILE_BYTES
from linemill.plans.traffic import validate_traffic
from linemill.plans.urls import route_lines
from linemill.sources.folders import atomic_output_folder, get_folder_size
from linemill.sources.sinks import (
    QUARANTINE_DIR,
    Format,
    add_empty_buckets,
    write_partitioned,
    write_rows,
)
from linemill.sources.text import read_lines, read_tree_lines
from linemill.sources.tree import list_files
from linemill.sources.tsv import validate_tsv
from linemill.sources.versions import Versions

RAW_COLUMNS = ("file_path", "verdict", "line")
RECORDS_PARTITION = "quarantined=false"
QUARANTINE_PARTITION = "quarantined=true"


class _CompactionSizeError(Exception):
    """Raised to discard staged compaction output whose files are too many or too large."""


def ingest_traffic(
    spark: SparkSession,
    landing: str,
    table: str,
    lenient: bool = True,
    replace: bool = True,
) -> None:
    """Load raw gateway logs into a typed table. See ``ingest``."""
    ingest(validate_traffic(read_lines(spark, landing)), table, lenient, replace)


def ingest_tsv(
    spark: SparkSession,
    landing: str,
    table: str,
    schema: str,
    lenient: bool = True,
    replace: bool = True,
) -> None:
    """Load tab-separated files with a declared schema into a table. See ``ingest``."""
    ingest(validate_tsv(read_lines(spark, landing), schema), table, lenient, replace)


def ingest(validated: DataFrame, table: str, lenient: bool, replace: bool) -> None:
    """Write validated lines as a full version of ``table``. Fail if the table exists, unless ``replace`` is set.

    A single pass writes valid lines as typed records to ``quarantined=false`` and invalid lines as raw text to
    ``quarantined=true``. Unless ``lenient`` is set, an invalid line fails the load. The table is unchanged until
    the load commits, so an interrupted load is safe to rerun.
    """
    is_invalid = ~is_valid_row()
    df = (validated if lenient else fail_on_bad_lines(validated)).select(
        *[
            F.when(~is_invalid, F.col(name)).alias(name)
            for name in validated.columns
            if name not in RAW_COLUMNS
        ],
        *[F.when(is_invalid, F.col(name)).alias(name) for name in RAW_COLUMNS],
        is_invalid.alias("quarantined"),
    )
    versions = Versions(validated.sparkSession, table)
    with versions.publish(full=True) if replace else versions.create() as staging_dir:
        df.write.partitionBy("quarantined").parquet(staging_dir)
        # Write a file even for an empty partition, so that readers can infer the schema.
        for partition in (RECORDS_PARTITION, QUARANTINE_PARTITION):
            validated.filter(F.lit(False)).write.mode("ignore").parquet(
                f"{staging_dir}/{partition}"
            )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the valid records of an ingested table's latest version, or plain Parquet if the table is unversioned."""
    versions = Versions(spark, table).published()
    if not versions:
        return spark.read.parquet(table)
    return spark.read.parquet(f"{versions[-1].path}/{RECORDS_PARTITION}").drop(
        *RAW_COLUMNS
    )


def read_quarantined(spark: SparkSession, table: str) -> DataFrame:
    """Read the lines quarantined by the table's latest load."""
    return spark.read.parquet(
        f"{Versions(spark, table).latest().path}/{QUARANTINE_PARTITION}"
    ).select(*RAW_COLUMNS)


def export_tsv(df: DataFrame, target: str) -> None:
    """Write a table as tab-separated text.

    The format has no quoting, so rows containing a tab or line break are written to ``_quarantine`` as Parquet.
    """
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    has_delimiter = F.concat_ws(
        "", *[F.col(name).cast("string") for name in non_numeric_cols]
    ).rlike("[\t\r\n]")
    with atomic_output_folder(df.sparkSession, target) as staging_dir:
        write_rows(df.filter(~has_delimiter), staging_dir)
        df.filter(has_delimiter).write.parquet(f"{staging_dir}/{QUARANTINE_DIR}")


def compact_text(
    spark: SparkSession, source: str, target: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact text files into files of about ``target_bytes``. Line order is not preserved.

    The lines are read and shuffled once, with the file count estimated from the source listing. They are rewritten
    only if the output is far smaller or larger than estimated, for example when most files are hidden or blank.
    """
    lines = read_tree_lines(spark, source).select("line")
    n_files = _target_file_count(get_folder_size(spark, source), target_bytes)
    # Lower the estimate slightly, since converting CRLF to LF shrinks the output.
    n_files -= n_files // 8
    try:
        with atomic_output_folder(spark, target) as staging_dir:
            write_rows(lines.repartition(n_files), staging_dir)
            n_needed = _target_file_count(
                get_folder_size(spark, staging_dir), target_bytes
            )
            if not 2 * n_needed / 3 <= n_files <= n_needed + 1:
                raise _CompactionSizeError
    except _CompactionSizeError:
        with atomic_output_folder(spark, target) as staging_dir:
            write_rows(lines.repartition(n_needed), staging_dir)


def compact_parquet(
    spark: SparkSession, source: str, target: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a Parquet table into files of about ``target_bytes``, estimated from the source file sizes."""
    with atomic_output_folder(spark, target) as staging_dir:
        data_files = list_files(spark, source).filter(~is_hidden("file_path"))
        n_bytes = data_files.agg(F.sum("n_bytes")).first()[0]
        spark.read.parquet(source).repartition(
            _target_file_count(n_bytes, target_bytes)
        ).write.parquet(staging_dir)


def write_routed(
    lines: DataFrame,
    output: str,
    rules: Iterable[tuple[str, str]],
    default: str,
    column: str = "line",
) -> None:
    """Write each line as text to the ``route=<name>`` partition of the first ``(name, fragment)`` rule it matches.

    There is no shuffle: each task writes to every route present in its input.
    """
    with atomic_output_folder(lines.sparkSession, output) as staging_dir:
        write_rows(
            route_lines(lines, column, rules, default),
            staging_dir,
            partition_by=["route"],
        )


def write_bucketed(
    df: DataFrame,
    output: str,
    bucket_expr: Column,
    n_outputs: int,
    keys: Sequence[str],
    fmt: Format = "parquet",
) -> None:
    """Write each row to the ``bucket=<n>`` partition given by ``bucket_expr``, with each bucket sorted by ``keys``.

    The job fails if the expression is null or outside the range 0 to ``n_outputs - 1``.
    """
    with atomic_output_folder(df.sparkSession, output) as staging_dir:
        write_partitioned(
            assign_buckets(df, bucket_expr, n_outputs), staging_dir, "bucket", keys, fmt
        )
        add_empty_buckets(df.sparkSession, staging_dir, n_outputs)


def _target_file_count(n_bytes: int | None, target_bytes: int) -> int:
    return max(1, math.ceil((n_bytes or 0) / target_bytes))
