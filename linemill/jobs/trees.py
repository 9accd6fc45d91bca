"""Jobs that audit a live directory tree and sync one tree to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.plans.storage import (
    BLOCK_SIZE,
    REPLICATION,
    to_storage_listing,
    storage_audit,
)
from linemill.scratch import checkpoint
from linemill.sources.folders import exists, is_within_folder, make_folder
from linemill.sources.tree import (
    copy_files,
    file_digest,
    list_files,
    list_tree,
    repartition_by_file_size,
)


def audit_tree(
    spark: SparkSession,
    root: str,
    replication: int = REPLICATION,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Report storage usage per directory from file metadata, without opening any file. See ``storage_audit``."""
    return storage_audit(
        to_storage_listing(list_files(spark, root), replication, block_size)
    )


def sync_tree(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Sync ``source`` to ``target``, copying only the files that are missing or whose contents differ.

    Returns ``(file_path, action, n_bytes)`` per source file, where the action is ``copied``, ``replaced`` or
    ``kept``. Modification times are unreliable, so files of equal size are compared by checksum; no others are read
    for comparison. Each file is committed by an atomic rename, so an interrupted run can be retried. Nothing is
    deleted: files that exist only in the target are preserved, and if a path is a directory in one tree and a file
    in the other, the job fails before writing.
    """
    if not exists(spark, source):
        raise FileNotFoundError(f"{source} does not exist")
    if is_within_folder(spark, source, target) or is_within_folder(
        spark, target, source
    ):
        raise ValueError("Neither of source and target may lie within the other")
    make_folder(spark, target)
    target_df = list_tree(spark, target).select(
        "file_path", F.struct("kind", "n_bytes").alias("there")
    )
    joined_df = checkpoint(
        list_tree(spark, source).join(target_df, "file_path", "left")
    )
    if conflict := joined_df.filter(F.col("kind") != F.col("there.kind")).first():
        raise FileExistsError(
            f"{conflict.file_path} is a {conflict.kind} in {source} but not in {target}"
        )

    same_size_path = F.when(
        F.col("n_bytes") == F.col("there.n_bytes"), F.col("file_path")
    )
    digests_match = file_digest(spark, source, same_size_path) == file_digest(
        spark, target, same_size_path
    )
    action = (
        F.when(F.col("there").isNull(), "copied")
        .when(digests_match, "kept")
        .otherwise("replaced")
    )
    files_df = repartition_by_file_size(joined_df.filter(F.col("kind") == "file"))
    actions_df = checkpoint(
        files_df.select("file_path", action.alias("action"), "n_bytes")
    )
    copy_files(actions_df.filter(F.col("action") != "kept"), source, target)
    return actions_df
