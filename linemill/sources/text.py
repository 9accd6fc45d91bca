"""Read text files into DataFrames.

Every reader accepts a file, a directory or a glob, and searches subdirectories recursively. Spark combines small
files into one task and splits large ones. Files and directories whose names start with ``_`` or ``.`` are skipped.
``file_path`` is relative to the deepest directory in the input path that precedes any glob pattern.

Line content must not depend on position, so a leading U+FEFF is treated as part of a file's first line. Spark's
text source strips it as a byte order mark (BOM). Restoring it requires Python, so it runs only if a BOM is found.
"""

import codecs
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.paths import is_hidden, parent_path, unescape_path
from linemill.functions.text import split_literal, split_lines
from linemill.operators.joins import lookup_join
from linemill.scratch import checkpoint
from linemill.sources.folders import get_base_folder, get_base_uri, read_first_bytes
from linemill.sources.task_files import TaskFolder

MAX_WHOLE_FILE_BYTES = 32 * 1024**2
# Check up to this many files for a BOM on the driver; above that, run a Spark job.
MAX_PEEKS_WITHOUT_JOB = 64
PEEK_BYTES = 64 * 1024
# File extensions that Spark's text source decompresses automatically.
COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_SPLIT_COLUMNS = ["file_path", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``(file_path, line)`` row per line, including blank lines, without a shuffle.

    Lines end at LF, CRLF or a lone CR. Invalid UTF-8 bytes are replaced with U+FFFD. Compressed files are
    decompressed, and are the only files whose leading U+FEFF is not preserved.
    """
    return _scan_lines_preserving_bom(spark, path).select(
        "file_path", F.make_valid_utf8("line").alias("line")
    )


def read_key_values(spark: SparkSession, path: str, separator: str = "\t") -> DataFrame:
    """Split each line at the first separator into ``(file_path, key, value)``. The value is empty if there is none."""
    parts = split_literal("line", separator, limit=2)
    return read_lines(spark, path).select(
        "file_path",
        parts[0].alias("key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"),
    )


def read_tree_lines(
    spark: SparkSession, root: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return ``(file_path, line)`` for a directory tree of plain text files, with each line exactly as stored.

    Files are never decompressed, regardless of extension, and invalid UTF-8 fails the job. Spark combines files
    into tasks. Files larger than ``max_whole_bytes`` are read in splits rather than whole, with the same result.
    """
    is_small = F.col("_metadata.file_size") <= max(
        max_whole_bytes, len(codecs.BOM_UTF8)
    )
    read_whole = is_small | F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
    is_visible = ~is_hidden(_relative_path_column(spark, root))
    files = _load(spark, root, "binaryFile")
    whole_files = files.filter(is_visible & read_whole).select(
        _relative_path_column(spark, root), "content"
    )
    lines = whole_files.select(
        "file_path", F.explode(split_lines(_validate_utf8("content"))).alias("line")
    )
    if files.filter(is_visible & ~read_whole).isEmpty():
        return lines
    large_file_lines = _scan_lines_preserving_bom(
        spark, root, only=is_visible & ~read_whole
    )
    return lines.union(large_file_lines.select("file_path", _validate_utf8("line")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, position, line)``, numbering lines from 1 across each directory's files in name order.

    The files are scanned once. Only one row per split is sorted, to compute that split's starting line number.
    """
    # A single task reads each split sequentially, so its lines get consecutive IDs.
    lines = checkpoint(
        _scan_lines_preserving_bom(spark, path).withColumn(
            "read_order", F.monotonically_increasing_id()
        )
    )
    window = (
        Window.partitionBy(parent_path("file_path"))
        .orderBy(*_SPLIT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    splits = lines.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("n_lines"), F.max("read_order").alias("last")
    )
    offsets = checkpoint(
        splits.select(
            *_SPLIT_COLUMNS,
            (F.sum("n_lines").over(window) - F.col("last")).alias("shift"),
        )
    )
    return lookup_join(lines, offsets, _SPLIT_COLUMNS).select(
        "file_path",
        (F.col("read_order") + F.col("shift")).alias("position"),
        F.make_valid_utf8("line").alias("line"),
    )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, byte_offset, line)`` for uncompressed files, with each line's start offset in its file.

    Uses one scan and no shuffle: each task finds the offset of its split's first line, then accumulates line lengths.
    """
    folder = TaskFolder.at(spark, get_base_folder(spark, path))

    def add_byte_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, first_offset, batch in _slice_batches_by_split(batches, folder):
            if first_offset is not None:
                offset = first_offset
            # Splitting on LF and then on CR makes every delimiter one byte. A CRLF therefore produces a line and
            # an empty segment, which counts towards the offsets and is then filtered out.
            segment_lists = pc.split_pattern(batch["line"], b"\r")
            segments = segment_lists.flatten()
            list_offsets = segment_lists.offsets.to_numpy()
            sizes = pc.binary_length(segments).to_numpy().astype(np.int64) + 1
            after_last_cr = list_offsets[1:][np.diff(list_offsets) > 1] - 1
            is_line = np.ones(len(segments), bool)
            is_line[after_last_cr] = sizes[after_last_cr] > 1
            byte_offsets = offset + sizes.cumsum() - sizes
            offset += sizes.sum()
            columns = {
                "file_path": pa.repeat(file_path, len(segments)),
                "byte_offset": byte_offsets,
                "line": segments,
            }
            yield pa.record_batch(columns).filter(is_line)

    lines = _cast_line_to_binary(
        _scan_lines(_load(spark, path, "text", lineSep="\n"), path)
    )
    with_offsets = lines.mapInArrow(
        add_byte_offsets, "file_path string, byte_offset bigint, line binary"
    )
    return with_offsets.withColumn(
        "line", F.make_valid_utf8(F.col("line").cast("string"))
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` of every file that Spark would read, without opening any of them."""
    return _load(spark, path, "binaryFile").select(_relative_path_column(spark, path))


def _load(spark: SparkSession, path: str, fmt: str, **options: str) -> DataFrame:
    return (
        spark.read.options(recursiveFileLookup="true", **options).format(fmt).load(path)
    )


def _relative_path_column(spark: SparkSession, path: str) -> Column:
    return unescape_path(
        F.substring_index("_metadata.file_path", get_base_uri(spark, path), -1)
    ).alias("file_path")


def _scan_lines(files: DataFrame, path: str) -> DataFrame:
    """Return raw lines with their file path and the start offset of their input split."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return files.select(
        _relative_path_column(files.sparkSession, path),
        split_start,
        F.col("value").alias("line"),
    )


def _scan_lines_preserving_bom(
    spark: SparkSession, path: str, only: Column | None = None
) -> DataFrame:
    """Run ``_scan_lines`` on all files, or those matching the ``only`` predicate, and restore any leading BOM."""
    files = _load(spark, path, "text")
    lines = _scan_lines(files if only is None else files.filter(only), path)
    if not _any_file_has_bom(files, path):
        return lines
    folder = TaskFolder.at(spark, get_base_folder(spark, path))

    def restore_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch_slice
            for _, _, batch_slice in _slice_batches_by_split(batches, folder)
        )

    binary_lines = _cast_line_to_binary(lines)
    return binary_lines.mapInArrow(restore_bom, binary_lines.schema).withColumn(
        "line", F.col("line").cast("string")
    )


def _any_file_has_bom(files: DataFrame, path: str) -> bool:
    spark = files.sparkSession
    n_bytes = len(codecs.BOM_UTF8)
    uris = files._jdf.inputFiles()
    if len(uris) <= MAX_PEEKS_WITHOUT_JOB:
        return codecs.BOM_UTF8 in read_first_bytes(spark, uris, n_bytes)
    folder = TaskFolder.at(spark, get_base_folder(spark, path))

    @F.arrow_udf("boolean")
    def has_bom(paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                _locate_first_line(folder, file_path, 0)[1]
                for file_path in paths.to_pylist()
            ],
            pa.bool_(),
        )

    return (
        list_data_files(spark, path).agg(F.bool_or(has_bom("file_path"))).first()[0]
        is True
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[tuple[str, int | None, pa.RecordBatch]]:
    """Slice record batches at input split boundaries, restoring any BOM stripped from a file's first line.

    Yields each slice's file path, the offset of its first line (``None`` unless it starts a split), and its rows.
    """
    current_split = None
    for batch in filter(len, batches):
        is_same_split = pc.and_(
            *[pc.equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_COLUMNS]
        )
        boundaries = np.flatnonzero(~is_same_split.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows, offset = batch.slice(start, end - start), None
            split = tuple(rows[name][0].as_py() for name in _SPLIT_COLUMNS)
            if split != current_split:
                current_split, (offset, has_bom) = split, _locate_first_line(
                    folder, *split
                )
                if has_bom:
                    lines = pa.concat_arrays(
                        [
                            pa.array([codecs.BOM_UTF8 + rows["line"][0].as_py()]),
                            rows["line"][1:],
                        ]
                    )
                    rows = pa.record_batch(
                        [*rows.columns[:-1], lines], schema=rows.schema
                    )
            yield split[0], offset, rows


def _locate_first_line(
    folder: TaskFolder, file_path: str, split_start: int
) -> tuple[int, bool]:
    """Return the offset of a split's first line and whether it had a BOM. Later splits start after their first LF."""
    with folder.open(file_path) as file:
        if split_start == 0:
            return 0, file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        file.seek(split_start)
        while (chunk := file.read(PEEK_BYTES)) and b"\n" not in chunk:
            split_start += len(chunk)
        return split_start + chunk.find(b"\n") + 1, False


def _cast_line_to_binary(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", F.col("line").cast("binary"))


def _validate_utf8(column: str) -> Column:
    error = F.raise_error(F.concat(F.lit("Not UTF-8 text: "), "file_path"))
    return F.coalesce(F.try_validate_utf8(F.col(column).cast("string")), error)
