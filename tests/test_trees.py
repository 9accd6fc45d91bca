"""Tests for listing, reading, syncing, packing and unpacking directory trees."""

import gzip
import os
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemill.jobs.file_tables import pack_tree, unpack_tree
from linemill.jobs.trees import audit_tree, sync_tree
from linemill.plans.storage import (
    to_storage_listing,
    summarize_direct_children,
    directory_usage,
    small_file_report,
)
from linemill.sources.task_files import TaskFolder
from linemill.sources.text import read_tree_lines
from linemill.sources.tree import list_files, list_tree, walk, write_files
from tests.comparison import sort_rows, collect_sorted
from tests.files import read_tree, write_tree

TEXT_FILES = {
    "top.txt": b"no end",
    "empty": b"",
    "_hidden/.too": b"h",
    "a/_k=v": b"h",
    "a/b/c/d/plain.gz": b"x\r\ny\r\r",
    "a b/名+%41[1]*": b"0123456789\n\n" * 5,
}


def test_list_files_returns_every_file(spark, tmp_path):
    root = write_tree(tmp_path / "the root #1", TEXT_FILES)
    os.utime(f"{root}/top.txt", (0, 1_700_000_000))
    listing_df = list_files(spark, root)
    expected = [
        (path, os.path.basename(path), len(content))
        for path, content in TEXT_FILES.items()
    ]
    assert collect_sorted(listing_df.drop("modified_at")) == sort_rows(expected)
    assert ("top.txt", 1_700_000_000) in collect_sorted(
        listing_df.select("file_path", F.unix_seconds("modified_at"))
    )


def test_direct_children_include_empty_directories_when_traversal_is_split(
    spark, tmp_path
):
    root = write_tree(tmp_path, TEXT_FILES)
    os.makedirs(f"{root}/hollow/inside")
    assert collect_sorted(
        summarize_direct_children(list_tree(spark, root, folders_per_walk=1))
    ) == [
        ("_hidden", "directory", 1, 1),
        ("a", "directory", 2, 7),
        ("a b", "directory", 1, 60),
        ("empty", "file", 1, 0),
        ("hollow", "directory", 0, 0),
        ("top.txt", "file", 1, 6),
    ]


def test_list_files_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "missing"))


def test_listing_large_directory_bounds_memory_and_distributes_status_calls(
    spark, tmp_path
):
    root = write_tree(tmp_path, {f"hot/{i}": "x" * (i % 3) for i in range(3000)})
    folder = TaskFolder.at(spark, root)
    tracemalloc.start()
    kind_counts = Counter(
        entry["kind"] for entry in walk(folder, "", max_folders=4, max_status_calls=100)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        kind_counts["file"] == 100
        and kind_counts.total() == 3001
        and peak_bytes < 100_000
    )
    files_df = list_tree(spark, root, status_calls=100).filter("kind = 'file'")
    assert collect_sorted(files_df.groupBy("n_bytes").count()) == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
    ]


def test_storage_reports_run_on_filesystem_listing(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {
            "top": "x" * 10,
            "a/b/one": "xxx",
            "a/b/two": "xx",
            "a/b/_empty": "",
            "c/big": "xxxx",
        },
    )
    listing_df = to_storage_listing(
        list_files(spark, root), replication=2, block_size=4
    )
    assert ("/a", 1, 3, 5, 10) in collect_sorted(
        directory_usage(listing_df).drop("last_modified_at")
    )
    assert collect_sorted(small_file_report(listing_df, target_bytes=4)) == [
        ("/a/b", 3, 3, 5, 750, 2)
    ]
    assert collect_sorted(audit_tree(spark, root, replication=2, block_size=4)) == [
        ("/", 4, 5, 19, 38, 150 * (4 + 5 + 6), 0, 0),
        ("/a", 2, 3, 5, 10, 150 * (2 + 3 + 2), 0, 0),
        ("/a/b", 1, 3, 5, 10, 150 * (1 + 3 + 2), 3, 2),
        ("/c", 1, 1, 4, 8, 150 * (1 + 1 + 1), 0, 0),
    ]


def test_sync_writes_only_missing_or_changed_files(spark, tmp_path):
    large_content = os.urandom(3 * 1024**2)
    source_files = {
        "same": large_content,
        "same length": large_content + b"a",
        "shorter": b"",
        "new/.deep/er": b"n",
    }
    source = write_tree(tmp_path / "source", source_files)
    target_files = {
        "same": large_content,
        "same length": large_content + b"b",
        "shorter": b"x",
        "extra": b"e",
    }
    target = write_tree(tmp_path / "target", target_files)
    os.utime(f"{target}/same", (0, 0))
    actions = dict(
        sync_tree(spark, source, target).select("file_path", "action").collect()
    )
    assert actions == {
        "same": "kept",
        "same length": "replaced",
        "shorter": "replaced",
        "new/.deep/er": "copied",
    }
    assert read_tree(tmp_path / "source") == source_files and read_tree(
        tmp_path / "target"
    ) == source_files | {"extra": b"e"}
    assert os.stat(f"{target}/same").st_mtime == 0 and sorted(os.listdir(tmp_path)) == [
        "source",
        "target",
    ]
    assert {row.action for row in sync_tree(spark, source, target).collect()} == {
        "kept"
    }


def test_sync_rejects_file_directory_conflict_and_target_inside_source(spark, tmp_path):
    source = write_tree(tmp_path / "source", {"a": "file", "b": "new"})
    with pytest.raises(FileExistsError, match="a is a file"):
        sync_tree(spark, source, write_tree(tmp_path / "target", {"a/inside": "kept"}))
    assert read_tree(tmp_path / "target") == {"a/inside": b"kept"}
    with pytest.raises(ValueError, match="within"):
        sync_tree(spark, source, f"{source}/copy")


@pytest.mark.parametrize("max_whole_bytes", [0, 20, 1000])
def test_whole_file_and_split_reads_return_same_lines(
    spark, tmp_path, configure, max_whole_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 25)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
    files = TEXT_FILES | {"marked": (bom + b"a line\n") * 5, "only a mark": bom}
    visible_files = {
        path: content for path, content in files.items() if "_" not in path
    }
    expected = [
        (path, line.decode())
        for path, content in visible_files.items()
        for line in content.splitlines()
    ]
    assert collect_sorted(
        read_tree_lines(spark, write_tree(tmp_path, files), max_whole_bytes)
    ) == sort_rows(expected)


@pytest.mark.parametrize("max_whole_bytes", [0, 1000])
@pytest.mark.parametrize(
    "name, content",
    [("packed.gz", gzip.compress(b"x", mtime=0)), ("bad", b"good\nb\xffd")],
)
def test_whole_file_and_split_reads_reject_non_utf8_files(
    spark, tmp_path, name, content, max_whole_bytes
):
    # The invalid UTF-8 byte is synthetic test data.
    with pytest.raises(Exception, match=f"Not UTF-8 text: {name}"):
        read_tree_lines(
            spark, write_tree(tmp_path, {name: content}), max_whole_bytes
        ).collect()


def test_pack_unpack_round_trip_is_lossless(spark, tmp_path):
    files = {**TEXT_FILES, "binary": bytes(range(256)), "real.gz": gzip.compress(b"x")}
    pack_tree(spark, write_tree(tmp_path / "in", files), str(tmp_path / "container"))
    unpack_tree(spark, str(tmp_path / "container"), str(tmp_path / "out"))
    assert read_tree(tmp_path / "out") == read_tree(tmp_path / "in") == files
    assert sorted(os.listdir(tmp_path)) == ["container", "in", "out"]


def test_write_files_concatenates_chunks_in_order(spark, tmp_path):
    chunks_df = spark.range(50).selectExpr(
        "'f' AS file_path", "-id AS place", "binary(string(id)) AS content"
    )
    write_files(chunks_df, str(tmp_path / "out"), order="place")
    assert read_tree(tmp_path / "out") == {
        "f": "".join(map(str, reversed(range(50)))).encode()
    }


@pytest.mark.parametrize("path", ["../escape", "/absolute"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    files_df = spark.createDataFrame([(path, b"x")], "file_path string, content binary")
    with pytest.raises(Exception, match="Not a plain relative path"):
        write_files(files_df, str(tmp_path / "out"))
    assert not os.listdir(tmp_path)
