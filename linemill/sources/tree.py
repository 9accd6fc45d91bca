"""Read directory trees into DataFrames of whole files, and write them back.

Spark's file sources skip empty and hidden files, and hold the entire listing on the driver.
This module lists, reads and writes in executor tasks through PyArrow file systems, and includes every file.
"""

import hashlib
import math
import posixpath
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linemill.functions.paths import base_name
from linemill.scratch import checkpoint
from linemill.session import get_shuffle_partitions, get_task_slots
from linemill.sources.folders import make_folder, atomic_output_folder, staging_folder
from linemill.sources.task_files import TaskFolder

FOLDERS_PER_WALK = 32
# Maximum stat calls per walk. Remaining files are returned without metadata and deferred to the next pass.
STATUS_CALLS_PER_WALK = 10_000
CALLS_PER_TASK = 10_000
ENTRIES_PER_BATCH = 10_000
BYTES_PER_TASK = 128 * 1024**2
BYTES_PER_BATCH = 16 * 1024**2
BYTES_PER_READ = 1024**2
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 * 1024

_NOT_ENTERED = "not entered"
_NOT_MEASURED = "not measured"
_ENTRY_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("kind", pa.string()),
        ("n_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)
_FILE_SCHEMA = pa.schema([("file_path", pa.string()), ("content", pa.binary())])


def list_tree(
    spark: SparkSession,
    root: str,
    folders_per_walk: int = FOLDERS_PER_WALK,
    status_calls: int = STATUS_CALLS_PER_WALK,
) -> DataFrame:
    """Recursively list ``root`` as ``(file_path, kind, n_bytes, modified_at)`` without opening any files.

    ``kind`` is ``file`` or ``directory``; size and modification time are null for directories. For each input
    directory, a task visits at most ``folders_per_walk`` directories and makes at most ``status_calls`` stat calls.
    Remaining work is repartitioned for the next pass, which balances skewed trees and very large directories.
    """
    folder = TaskFolder.at(spark, root)

    def process_pending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_entries() -> Iterator[dict]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["kind"] == _NOT_ENTERED:
                    yield from walk(
                        folder, row["file_path"], folders_per_walk, status_calls
                    )
                else:
                    yield from _stat_file(
                        row["file_path"], folder.describe(row["file_path"])
                    )

        entry_iter = iter_entries()
        while chunk := list(islice(entry_iter, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    listings = []
    is_pending = F.col("kind").isin(_NOT_ENTERED, _NOT_MEASURED)
    calls_expr = F.sum(
        F.when(F.col("kind") == _NOT_ENTERED, folders_per_walk).otherwise(1)
    )
    pending = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"), F.lit(_NOT_ENTERED).alias("kind")
    )
    while True:
        entries = checkpoint(
            pending.mapInArrow(process_pending, from_arrow_schema(_ENTRY_SCHEMA)).hint(
                "rebalance"
            )
        )
        listings.append(entries.where(~is_pending))
        pending = entries.where(is_pending).select("file_path", "kind")
        n_pending, n_calls = pending.agg(F.count("*"), calls_expr).first()
        if not n_pending:
            return reduce(DataFrame.unionByName, listings)
        pending = pending.repartition(
            min(n_pending, max(get_task_slots(spark), n_calls // CALLS_PER_TASK))
        )


def walk(
    folder: TaskFolder, start: str, max_folders: int, max_status_calls: int
) -> Iterator[dict]:
    """Yield entries under ``start``, marking work beyond either limit as pending. Only directories are buffered."""
    queue = deque([start])
    n_folders = 1
    n_calls = 0
    prefix = folder.absolute("")
    while queue:
        for info in folder.entries(queue.popleft()):
            path = info.path.removeprefix(prefix).lstrip("/")
            if info.type == fs.FileType.Directory:
                yield {"file_path": path, "kind": "directory"}
                if (n_folders := n_folders + 1) <= max_folders:
                    queue.append(path)
                else:
                    yield {"file_path": path, "kind": _NOT_ENTERED}
            elif info.size is not None:
                yield from _stat_file(path, info)
            elif (n_calls := n_calls + 1) <= max_status_calls:
                yield from _stat_file(path, folder.describe(path))
            else:
                yield {"file_path": path, "kind": _NOT_MEASURED}


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` as ``(file_path, file_name, n_bytes, modified_at)``."""
    files = list_tree(spark, root).where(F.col("kind") == "file")
    return files.select(
        "file_path", base_name("file_path").alias("file_name"), "n_bytes", "modified_at"
    )


def repartition_by_file_size(listing: DataFrame) -> DataFrame:
    """Repartition a materialized file listing, deriving the partition count from ``n_bytes`` and the file open cost."""
    cost = listing.agg(F.sum(F.col("n_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    return listing.repartition(
        max(get_task_slots(listing.sparkSession), math.ceil(cost / BYTES_PER_TASK)),
        "file_path",
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files under ``root`` as binary ``(file_path, content)`` rows. Each file must fit in one row."""
    folder = TaskFolder.at(listing.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, n_bytes = [], 0
        for path in _iter_file_paths(batches):
            with folder.open(path) as file:
                files.append({"file_path": path, "content": file.read()})
            n_bytes += len(files[-1]["content"])
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files, _FILE_SCHEMA)
                files, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(files, _FILE_SCHEMA)

    return (
        repartition_by_file_size(listing)
        .select("file_path")
        .mapInArrow(read_partition, from_arrow_schema(_FILE_SCHEMA))
    )


def file_digest(spark: SparkSession, root: str, path: Column) -> Column:
    """Compute the SHA-256 of each file under ``root``, streaming it to support any size. Null paths return null."""
    folder = TaskFolder.at(spark, root)

    def hash_file(file_path: str) -> bytes:
        hasher = hashlib.sha256()
        for chunk in _read_chunks(folder, file_path):
            hasher.update(chunk)
        return hasher.digest()

    @F.arrow_udf("binary")
    def hash_files(paths: pa.Array) -> pa.Array:
        return pa.array(
            [file_path and hash_file(file_path) for file_path in paths.to_pylist()],
            pa.binary(),
        )

    return hash_files(path)


def write_files(files: DataFrame, root: str, order: str | None = None) -> None:
    """Write ``(file_path, content)`` rows as files in a new directory ``root`` that contains nothing else.

    A file too large for one row can be passed as several chunks, which are streamed to it in ascending ``order``.
    """
    spark = files.sparkSession
    with atomic_output_folder(spark, root, marker=False) as temp_path, staging_folder(
        spark, root
    ) as staging_path:
        target_dir = _create_folder(spark, temp_path)
        staging_dir = _create_folder(spark, staging_path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for path, chunks in groupby(rows, lambda row: row["file_path"]):
                _write_file_atomically(
                    (chunk["content"] for chunk in chunks),
                    staging_dir,
                    target_dir,
                    path,
                )
            return iter(())

        # Fix the partition count because AQE sizes partitions by bytes, whereas the cost here is per file.
        partitioned = files.repartition(get_shuffle_partitions(spark), "file_path")
        sorted_files = partitioned.sortWithinPartitions(
            "file_path", *([order] if order else [])
        )
        _execute_side_effects(
            sorted_files.select("file_path", "content").mapInArrow(
                write_partition, "file_path string"
            )
        )


def copy_files(listing: DataFrame, source: str, target: str) -> None:
    """Stream the listed files from ``source`` to the same relative paths in ``target``, overwriting existing files."""
    spark = listing.sparkSession
    with staging_folder(spark, target) as staging_path:
        source_dir = TaskFolder.at(spark, source)
        target_dir = _create_folder(spark, target)
        staging_dir = _create_folder(spark, staging_path)

        def copy_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path in _iter_file_paths(batches):
                _write_file_atomically(
                    _read_chunks(source_dir, path), staging_dir, target_dir, path
                )
            return iter(())

        _execute_side_effects(
            repartition_by_file_size(listing)
            .select("file_path")
            .mapInArrow(copy_partition, "file_path string")
        )


def _write_file_atomically(
    chunks: Iterable[bytes], staging_dir: TaskFolder, target_dir: TaskFolder, path: str
) -> None:
    """Write to a unique temporary file and rename it, to avoid partial files and conflicts between task attempts."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"Not a plain relative path: {path!r}")
    temp_path = staging_dir.absolute(uuid.uuid4().hex)
    with target_dir.file_system.open_output_stream(
        temp_path, compression=None
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    target_dir.file_system.create_dir(posixpath.dirname(target_dir.absolute(path)))
    target_dir.file_system.move(temp_path, target_dir.absolute(path))


def _read_chunks(folder: TaskFolder, path: str) -> Iterator[bytes]:
    with folder.open(path) as file:
        size = file.size()
        for start in range(0, size, BYTES_PER_READ):
            yield file.read(min(BYTES_PER_READ, size - start))


def _stat_file(path: str, info: fs.FileInfo) -> Iterator[dict]:
    """Yield the listing entry for a file, or nothing if it no longer exists or is not a regular file."""
    if info.type == fs.FileType.File:
        yield {
            "file_path": path,
            "kind": "file",
            "n_bytes": info.size,
            "modified_at": info.mtime,
        }


def _create_folder(spark: SparkSession, path: str) -> TaskFolder:
    make_folder(spark, path)
    return TaskFolder.at(spark, path)


def _iter_file_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch.column("file_path").to_pylist())


def _execute_side_effects(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
