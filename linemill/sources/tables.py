"""Input tables and their schemas. Each table is stored as the Parquet file or folder ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.folders import is_file

SCHEMAS = {
    "text_lines": "file_name string, line_no bigint, line string",
    "traffic_log": (
        "file_name string, line_no bigint, logged_at timestamp_ntz, received_at timestamp_ntz, line string"
    ),
    "phone_prefixes": "phone_prefix string, province string",
    "url_log": "url string",
    "member_lines": "line string",
    "friend_lists": "line string",
    "products": "product_id string, product_name string",
    "product_orders": "order_id string, product_id string, amount int",
    "order_lines": "order_id string, product_id string, price decimal(18,2)",
    "small_files": "file_path string, file_text string",
    "file_changes": "change_id bigint, change_kind string, file_path string, file_text string",
    "file_moves": "move_id bigint, source_path string, target_path string",
    "file_listing": (
        "file_path string, permission string, owner_name string, group_name string, n_bytes bigint, "
        "modified_at timestamp_ntz, replication int, block_size bigint, "
        "blocks array<struct<start_byte: bigint, n_bytes: bigint, hosts: array<string>>>"
    ),
}

MAX_BYTES_PER_BATCH = 64 * 1024**3


def load_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the table ``name`` from the folder ``tables``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    tables: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
    path = f"{tables}/{name}.parquet"
    if is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{tables}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(path)
