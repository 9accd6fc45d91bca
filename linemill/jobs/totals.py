"""Totals per phone, updated incrementally as log files arrive.

A *delivery* is a Parquet folder of log rows with one ``file_name=<name>`` partition per log file. Each table
version stores totals together with the names of the files they cover. Both are committed atomically, so a file
is never counted twice, even if it is redelivered or a merge is interrupted.

A merge writes only the phones in the new files, as a delta that is summed with the rest on read. After
``max_deltas`` deltas, the next merge compacts the table into a full version, which bounds the read cost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.paths import unescape_path
from linemill.plans.traffic import parse_traffic
from linemill.plans.usage import PHONE_TOTALS_SCHEMA, add_phone_totals, phone_totals
from linemill.scratch import checkpoint
from linemill.sources.folders import exists, escape_glob
from linemill.sources.text import list_data_files
from linemill.sources.versions import MAX_DELTAS, Version, Versions

FILE_FOLDER_PREFIX = "file_name="
LOG_SCHEMA = "logged_at timestamp_ntz, line string"
# Input paths must be collected to the driver, so larger deliveries are merged in batches of this many log files.
FILES_PER_STEP = 10_000


def merge_delivery(
    spark: SparkSession,
    delivery: str,
    table: str,
    files_per_step: int = FILES_PER_STEP,
    max_deltas: int = MAX_DELTAS,
) -> int:
    """Merge the unprocessed files of ``delivery`` into the table and return the number of files merged."""
    versions = Versions(spark, table)
    delivered_files = _list_delivery_files(spark, delivery)
    n_merged = 0
    while True:
        # Get the version number first, so that a concurrent commit makes this merge fail rather than lose files.
        next_version = versions.next_number()
        current_versions = versions.current()
        merged_files = _read_part(spark, current_versions, "files", "file_name string")
        new_files = checkpoint(
            delivered_files.join(merged_files, "file_name", "left_anti").limit(
                files_per_step
            )
        )
        folders = [
            escape_glob(f"{delivery}/{row.folder}") for row in new_files.collect()
        ]
        if folders or not current_versions:
            totals = phone_totals(
                parse_traffic(spark.read.schema(LOG_SCHEMA).parquet(*folders))
            )
            manifest = new_files.select("file_name")
            is_full = not current_versions or len(current_versions) > max_deltas
            if is_full and current_versions:
                totals = add_phone_totals(
                    totals.union(
                        _read_part(
                            spark, current_versions, "totals", PHONE_TOTALS_SCHEMA
                        )
                    )
                )
                manifest = manifest.union(merged_files).hint("rebalance")
            with versions.publish(is_full, next_version) as staging_dir:
                totals.write.parquet(f"{staging_dir}/totals")
                manifest.write.parquet(f"{staging_dir}/files")
        n_merged += len(folders)
        if len(folders) < files_per_step:
            return n_merged


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Read the current totals per phone."""
    current_versions = Versions(spark, table).current(required=True)
    partial_totals = _read_part(spark, current_versions, "totals", PHONE_TOTALS_SCHEMA)
    return (
        partial_totals
        if len(current_versions) == 1
        else add_phone_totals(partial_totals)
    )


def read_merged_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``file_name`` of every log file included in the current totals."""
    return _read_part(
        spark,
        Versions(spark, table).current(required=True),
        "files",
        "file_name string",
    )


def _read_part(
    spark: SparkSession, versions: list[Version], part: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *[f"{version.path}/{part}" for version in versions]
    )


def _list_delivery_files(spark: SparkSession, delivery: str) -> DataFrame:
    """Return the ``file_name`` and ``folder`` of each log file in a delivery."""
    if not exists(spark, delivery):
        raise FileNotFoundError(f"There is no delivery at {delivery}")
    folder = F.substring_index("file_path", "/", 1).alias("folder")
    folders = checkpoint(list_data_files(spark, delivery).select(folder).distinct())
    if invalid_row := folders.filter(
        ~F.col("folder").startswith(FILE_FOLDER_PREFIX)
    ).first():
        raise ValueError(
            f"{delivery}/{invalid_row.folder} is not a {FILE_FOLDER_PREFIX}<name> folder"
        )
    return folders.withColumn(
        "file_name",
        unescape_path(F.substr("folder", F.lit(len(FILE_FOLDER_PREFIX) + 1))),
    )
