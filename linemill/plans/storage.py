"""Reports over file listings: disk usage, ownership, small files and block replication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_divide
from linemill.functions.paths import parent_path, path_and_ancestors

# NameNode memory per file or block, and the target file size for compaction.
METADATA_BYTES_PER_OBJECT = 150
TARGET_FILE_BYTES = 128 * 1024**2
# HDFS defaults.
REPLICATION = 3
BLOCK_SIZE = 128 * 1024**2

UNKNOWN_OWNER = "unknown"


def summarize_direct_children(entries: DataFrame) -> DataFrame:
    """Return the ``kind``, file count and total bytes of each direct child of a directory tree's root."""
    is_file = F.col("kind") == "file"
    child_kind = F.when(F.col("file_path").contains("/"), "directory").otherwise(
        F.col("kind")
    )
    children = entries.groupBy(
        F.substring_index("file_path", "/", 1).alias("child_name"),
        child_kind.alias("kind"),
    )
    return children.agg(
        F.count_if(is_file).alias("n_files"),
        F.sum(F.when(is_file, F.col("n_bytes")).otherwise(0)).alias("n_bytes"),
    )


def to_storage_listing(
    files: DataFrame, replication: int = REPLICATION, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Adapt a directory scan for the storage reports: prefix paths with ``/`` and add replication and block size."""
    if replication < 1 or block_size < 1:
        raise ValueError("replication and block_size must be positive")
    settings = {
        "replication": F.lit(replication),
        "block_size": F.lit(block_size).cast("bigint"),
    }
    return files.withColumns(
        {"file_path": F.concat(F.lit("/"), "file_path"), **settings}
    )


def storage_audit(listing: DataFrame) -> DataFrame:
    """Report usage, NameNode overhead and compaction potential for each directory with files at any depth.

    ``n_dirs`` (including itself), ``n_files``, ``n_bytes``, ``stored_bytes`` and ``metadata_bytes`` are recursive.
    ``n_small`` counts direct child files smaller than a block, and ``n_compacted`` the blocks they would fill.
    """

    def count_blocks(n_bytes: Column, block_size: Column) -> Column:
        return integer_divide(n_bytes + block_size - 1, block_size)

    small_file_size = F.when(F.col("n_bytes") < F.col("block_size"), F.col("n_bytes"))
    min_blocks = F.least(F.count(small_file_size), F.lit(1))
    direct_usage = listing.groupBy(parent_path("file_path").alias("parent")).agg(
        *_usage_aggregates(),
        F.sum(count_blocks(F.col("n_bytes"), F.col("block_size"))).alias("n_blocks"),
        F.count(small_file_size).alias("n_small"),
        F.greatest(
            count_blocks(F.sum(small_file_size), F.max("block_size")), min_blocks
        ).alias("n_compacted"),
    )
    recursive_cols = ["n_files", "n_bytes", "stored_bytes", "n_blocks"]
    direct_cols = ["n_small", "n_compacted"]

    def roll_up(
        directories: DataFrame, sum_cols: list[str], passthrough_cols: list[str]
    ) -> DataFrame:
        is_same_dir = F.col("ancestor") == F.col("parent")
        return (
            directories.withColumn("ancestor", F.explode(path_and_ancestors("parent")))
            .groupBy("ancestor")
            .agg(
                F.count("*").alias("n_dirs"),
                *[F.sum(name).alias(name) for name in sum_cols],
                *[
                    F.sum(F.when(is_same_dir, F.col(name)).otherwise(0)).alias(name)
                    for name in passthrough_cols
                ],
            )
            .withColumnRenamed("ancestor", "parent")
        )

    # The first pass adds rows for directories that contain only subdirectories, so the second pass counts them.
    report = roll_up(
        roll_up(direct_usage, [], recursive_cols + direct_cols),
        recursive_cols,
        direct_cols,
    )
    n_objects = F.col("n_dirs") + F.col("n_files") + F.col("n_blocks")
    metadata_bytes = (n_objects * METADATA_BYTES_PER_OBJECT).alias("metadata_bytes")
    return report.select(
        _root_if_empty(F.col("parent")).alias("dir_path"),
        "n_dirs",
        *recursive_cols[:-1],
        metadata_bytes,
        *direct_cols,
    )


def directory_usage(listing: DataFrame) -> DataFrame:
    """Compute the recursive file count, size and last modification time per directory. Paths must be absolute.

    Files are pre-aggregated by parent, so the explode over ancestors runs per directory rather than per file.
    """
    direct_usage = listing.groupBy(parent_path("file_path").alias("parent")).agg(
        *_usage_aggregates(), F.max("modified_at").alias("last_modified_at")
    )
    return (
        direct_usage.select(
            "*", F.posexplode(path_and_ancestors("parent")).alias("depth", "ancestor")
        )
        .groupBy(_root_if_empty(F.col("ancestor")).alias("dir_path"), "depth")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_files", "n_bytes", "stored_bytes")
            ],
            F.max("last_modified_at").alias("last_modified_at"),
        )
    )


def small_file_report(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report directories that directly contain more than one file smaller than a block.

    ``metadata_bytes`` is the NameNode overhead of those files, and ``n_compacted`` is the number of files
    left after compacting them to ``target_bytes``.
    """
    small_file_size = F.when(F.col("n_bytes") < F.col("block_size"), F.col("n_bytes"))
    n_objects = F.count(small_file_size) + F.count_if(small_file_size > 0)
    files_needed = integer_divide(
        F.sum(small_file_size) + (target_bytes - 1), target_bytes
    )
    return (
        listing.groupBy(_root_if_empty(parent_path("file_path")).alias("dir_path"))
        .agg(
            F.count("*").alias("n_files"),
            F.count(small_file_size).alias("n_small"),
            F.sum(small_file_size).alias("small_bytes"),
            (n_objects * METADATA_BYTES_PER_OBJECT).alias("metadata_bytes"),
            F.greatest(files_needed, F.lit(1)).alias("n_compacted"),
        )
        .filter(F.col("n_small") > 1)
    )


def storage_by_owner(listing: DataFrame) -> DataFrame:
    """Report the file count, bytes, replicated bytes and largest file's path per owner and group."""
    size_desc_key = F.struct(F.bitwise_not("n_bytes"), "file_path")
    return (
        listing.fillna(UNKNOWN_OWNER, ["owner_name", "group_name"])
        .groupBy("owner_name", "group_name")
        .agg(
            *_usage_aggregates(),
            F.min(size_desc_key)["file_path"].alias("largest_file"),
        )
    )


def block_host_report(listing: DataFrame) -> DataFrame:
    """Report blocks and bytes per storage host, with counts of under-replicated and single-replica blocks."""
    blocks = listing.select("replication", F.explode("blocks").alias("block")).select(
        "replication",
        F.coalesce("block.n_bytes", F.lit(0)).alias("n_bytes"),
        F.array_distinct(F.array_compact("block.hosts")).alias("holders"),
    )
    n_replicas = F.size("holders")
    return (
        blocks.withColumn("host", F.explode("holders"))
        .groupBy("host")
        .agg(
            F.count("*").alias("n_blocks"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_if(n_replicas < F.col("replication")).alias("n_under_replicated"),
            F.count_if(n_replicas == 1).alias("n_sole_copies"),
        )
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("n_bytes") * F.col("replication")).alias("stored_bytes"),
    ]


def _root_if_empty(directory: Column) -> Column:
    return F.when(directory == "", "/").otherwise(directory)
