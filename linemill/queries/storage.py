"""Queries on ``file_listing``, and on ``small_files`` with ``file_changes`` or ``file_moves`` applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.file_tables import (
    FileTable,
    compute_checksums,
    packed_files,
    unpack_tree,
    with_content,
    word_index,
)
from linemill.plans import storage
from linemill.scratch import new_scratch_path
from linemill.sources.tables import load_table
from linemill.sources.tree import list_files, read_files

_USAGE_AGGREGATES_SQL = """
    count(*) AS n_files, CAST(sum(n_bytes) AS BIGINT) AS n_bytes,
    CAST(sum(n_bytes * replication) AS BIGINT) AS stored_bytes
"""
DIRECTORY_USAGE_SQL = f"""
    SELECT '/' || array_to_string(names[2:depth + 1], '/') AS dir_path, CAST(depth AS INT) AS depth,
           {_USAGE_AGGREGATES_SQL}, max(modified_at) AS last_modified_at
    FROM (SELECT *, string_split(file_path, '/') AS names, unnest(range(len(names) - 1)) AS depth
          FROM file_listing)
    GROUP BY 1, 2
"""


def directory_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Return the file count, size and last modification time of every directory at every depth."""
    return storage.directory_usage(load_table(spark, tables, "file_listing"))


SMALL_FILE_REPORT_SQL = """
    SELECT coalesce(nullif(regexp_replace(file_path, '/[^/]*$', ''), ''), '/') AS dir_path, count(*) AS n_files,
           count(small) AS n_small, CAST(sum(small) AS BIGINT) AS small_bytes,
           150 * (count(small) + count(*) FILTER (small > 0)) AS metadata_bytes,
           CAST(greatest(1, ceil(sum(small) / 134217728)) AS BIGINT) AS n_compacted
    FROM (SELECT *, CASE WHEN n_bytes < block_size THEN n_bytes END AS small FROM file_listing)
    GROUP BY 1 HAVING n_small >= 2
"""


def small_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the directories worth compacting and the NameNode memory used by their small files."""
    return storage.small_file_report(load_table(spark, tables, "file_listing"))


OWNER_STORAGE_SQL = f"""
    SELECT coalesce(owner_name, 'unknown') AS owner_name, coalesce(group_name, 'unknown') AS group_name,
           {_USAGE_AGGREGATES_SQL}, first(file_path ORDER BY file_listing.n_bytes DESC, file_path) AS largest_file
    FROM file_listing GROUP BY 1, 2
"""


def storage_by_owner(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate storage usage by owner and group, including replication."""
    return storage.storage_by_owner(load_table(spark, tables, "file_listing"))


HOST_BLOCKS_SQL = """
    SELECT host, count(*) AS n_blocks, CAST(sum(coalesce(block.n_bytes, 0)) AS BIGINT) AS n_bytes,
           count(*) FILTER (len(holders) < replication) AS n_under_replicated,
           count(*) FILTER (len(holders) = 1) AS n_sole_copies
    FROM (SELECT *, list_distinct(block.hosts) AS holders, unnest(holders) AS host
          FROM (SELECT replication, unnest(blocks) AS block FROM file_listing))
    GROUP BY host
"""


def block_host_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count blocks, bytes and under-replicated blocks per storage host."""
    return storage.block_host_report(load_table(spark, tables, "file_listing"))


FILE_CHECKSUMS_SQL = "SELECT file_path, strlen(file_text) AS n_bytes, md5(file_text) AS content_md5 FROM small_files"


def whole_file_unpack(spark: SparkSession, tables: str) -> DataFrame:
    """Pack ``small_files``, unpack them to a directory tree, and return each unpacked file's size and checksum."""
    container_path = new_scratch_path(spark, "container")
    root = new_scratch_path(spark, "tree")
    packed_files(spark, container_path).create(
        with_content(load_table(spark, tables, "small_files"))
    )
    unpack_tree(spark, container_path, root)
    return compute_checksums(read_files(list_files(spark, root), root))


CURRENT_FILES_SQL = """
    SELECT * FROM (
        SELECT file_path, file_text, NULL::BIGINT AS change_id FROM small_files
        UNION SELECT file_path, coalesce(file_text, ''), change_id FROM file_changes WHERE change_kind = 'put') f
    WHERE NOT EXISTS (
        FROM file_changes c
        WHERE coalesce(c.change_id > f.change_id, true)
          AND (c.change_kind IN ('put', 'delete') AND c.file_path = f.file_path
               OR c.change_kind = 'delete' AND starts_with(f.file_path, c.file_path || '/')))
"""
MERGED_FILES_SQL = f"""
    SELECT file_path, strlen(file_text) AS n_bytes, md5(file_text) AS content_md5, change_id
    FROM ({CURRENT_FILES_SQL})
"""


def packed_files_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all upserts and deletes into a container and return its files, each with its latest change ID."""
    container = packed_files(spark, new_scratch_path(spark, "container"))
    _create_and_apply_changes(spark, tables, container)
    return compute_checksums(container.read()).join(
        container.catalog().select("file_path", "change_id"), "file_path"
    )


def packed_files_move(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all renames and moves to a container and return its files with their original paths and move counts."""
    container = packed_files(spark, new_scratch_path(spark, "container"))
    container.create(with_content(load_table(spark, tables, "small_files")))
    container.move(load_table(spark, tables, "file_moves"))
    return (
        compute_checksums(container.read())
        .join(container.catalog(), "file_path")
        .select(
            "file_path",
            F.coalesce("journey.original_path", "file_path").alias("original_path"),
            F.coalesce("journey.n_moves", F.lit(0)).alias("n_moves"),
            "content_md5",
        )
    )


UPDATED_INDEX_SQL = rf"""
    SELECT word, file_path, count(*) AS cnt
    FROM (SELECT file_path, unnest(regexp_extract_all(file_text, '[^ \r\n]+')) AS word FROM ({CURRENT_FILES_SQL}))
    GROUP BY ALL
"""


def inverted_index_update(spark: SparkSession, tables: str) -> DataFrame:
    """Return a stored inverted index after applying all upserts and deletes, reindexing only the changed files."""
    index = word_index(spark, new_scratch_path(spark, "word-index"))
    _create_and_apply_changes(spark, tables, index)
    return index.read()


def _create_and_apply_changes(
    spark: SparkSession, tables: str, table: FileTable
) -> None:
    table.create(with_content(load_table(spark, tables, "small_files")))
    table.apply(with_content(load_table(spark, tables, "file_changes")))
