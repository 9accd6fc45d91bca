"""Tests for text readers and writers, verified against the bytes on disk."""

import gzip
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linemill.sources import sinks
from linemill.sources.text import (
    read_key_values,
    read_lines,
    read_lines_with_offsets,
    read_numbered_lines,
)
from linemill.sources.tsv import read_output, read_tsv
from tests.comparison import sort_rows, get_physical_plan, collect_sorted
from tests.files import read_output_text, list_part_files, write_tree


def test_read_lines_accepts_directory_glob_or_file(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    files = {
        "a.txt": b"x\r\n\ry\xff",
        "s 1/b+%41.gz": gzip.compress(b"z\n"),
        "_no": "n",
        ".d/no": "n",
    }
    root = write_tree(tmp_path / "in put é%", files)
    expected_txt_rows = [
        ("a.txt", ""),
        ("a.txt", "x"),
        ("a.txt", "y\N{REPLACEMENT CHARACTER}"),
    ]
    assert collect_sorted(read_lines(spark, root)) == [
        *expected_txt_rows,
        ("s 1/b+%41.gz", "z"),
    ]
    assert (
        collect_sorted(read_lines(spark, f"file://{root}/*.txt")) == expected_txt_rows
    )
    assert collect_sorted(read_lines(spark, f"{root}/a.txt")) == expected_txt_rows


def test_small_files_are_combined_into_few_partitions(spark, tmp_path):
    root = write_tree(tmp_path, {f"{i}.txt": "x" for i in range(200)})
    assert read_lines(spark, root).rdd.getNumPartitions() <= max(
        8, spark.sparkContext.defaultParallelism + 1
    )


def test_read_key_values_splits_on_first_separator(spark, tmp_path):
    root = write_tree(tmp_path, {"f": "k::v::w\n::v\nalone\n\n"})
    pairs_df = read_key_values(spark, root, "::").drop("file_path")
    assert collect_sorted(pairs_df) == [
        ("", ""),
        ("", "v"),
        ("alone", ""),
        ("k", "v::w"),
    ]


@pytest.mark.parametrize("split_bytes", [37, 2**27])
def test_byte_offsets_match_line_starts(spark, tmp_path, configure, split_bytes):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(0)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    files = {
        f"f{i}": "".join(rng.choices(["a", "名", "x" * 50, "\n", "\r", "\r\n"], k=40))
        for i in range(3)
    }
    files |= {
        "marked": f"{bom}one\ntwo\n",
        "marked open": f"{bom}\ntwo",
        "cr": "a\r\r",
        "blank": "\n",
    }
    expected = []
    for name, content in files.items():
        offset = 0
        for line in content.encode().splitlines(keepends=True):
            expected.append((name, offset, line.rstrip(b"\r\n").decode()))
            offset += len(line)
    lines_df = read_lines_with_offsets(spark, write_tree(tmp_path, files))
    assert get_physical_plan(lines_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(lines_df)
    assert collect_sorted(lines_df) == sort_rows(expected)


def test_line_numbers_continue_across_files_within_each_directory(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 20)
    line_ranges = {"a/1": range(1, 40), "a/2": range(40, 60), "b/1": range(1, 9)}
    root = write_tree(
        tmp_path,
        {name: "\n".join(map(str, numbers)) for name, numbers in line_ranges.items()},
    )
    expected = [
        (name, number, str(number))
        for name, numbers in line_ranges.items()
        for number in numbers
    ]
    assert collect_sorted(read_numbered_lines(spark, root)) == expected


def test_read_tsv_fails_on_malformed_lines_unless_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    errors = {
        "": "wrong_field_count",
        "1\ta\t1\t": "wrong_field_count",
        "128\ta\t1": "bad_id",
        "1\ta\tx": "bad_price",
    }
    root = write_tree(
        tmp_path / "in", {"f": "\n".join(['-07\t "a\\ \t1.5', "\t\t", *errors])}
    )
    schema = "id tinyint, name string, price decimal(4,2)"
    quarantine = str(tmp_path / "bad")

    assert collect_sorted(read_tsv(spark, root, schema, quarantine)) == [
        (None,) * 3,
        (-7, ' "a\\ ', Decimal("1.50")),
    ]
    assert collect_sorted(spark.read.parquet(quarantine)) == sort_rows(
        ("f", reason, line) for line, reason in errors.items()
    )
    with pytest.raises(Exception, match="Bad input line.*wrong_field_count"):
        read_tsv(spark, root, schema).count()
    with pytest.raises(ValueError, match="must not use"):
        read_tsv(spark, root, "line string")


def test_text_is_written_without_quoting_or_trimming(spark, tmp_path):
    df = spark.createDataFrame(
        [(' "a" ', None, 1), ("", "\\", None)], "a string, b string, n int"
    )
    sinks.write_sorted(df, str(tmp_path / "out"), ["a"])
    assert read_output_text(tmp_path / "out") == '\t\\\t\n "a" \t\t1\n'


def test_write_rows_rejects_values_with_line_breaks(spark, tmp_path):
    with pytest.raises(Exception, match="line break"):
        sinks.write_rows(
            spark.createDataFrame([("a\rb",)], "a string"), str(tmp_path / "out")
        )


def test_large_partition_stays_sorted_across_multiple_part_files(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).select(
        F.when(F.col("id") < 900, "big").otherwise("small").alias("part"), "id"
    )
    sinks.write_partitioned(df, str(tmp_path / "out"), "part", [F.desc("id")])
    assert len(list_part_files(tmp_path / "out/part=big")) > 4
    assert read_output_text(tmp_path / "out/part=big").split() == [
        str(n) for n in reversed(range(900))
    ]


def test_write_sorted_spreads_skewed_key_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000, numPartitions=20).select(
        F.when(F.col("id") < 900, "hot").otherwise("z").alias("key")
    )
    sinks.write_sorted(df, str(tmp_path / "out"), ["key"])
    assert read_output_text(tmp_path / "out") == "hot\n" * 900 + "z\n" * 100
    assert (
        max(
            len(part_file.read_text().split())
            for part_file in list_part_files(tmp_path / "out")
        )
        <= 250
    )


def test_read_output_rejects_incomplete_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a complete output"):
        read_output(
            spark,
            write_tree(tmp_path, {"part-00000": "a\t1\n"}),
            "word string, cnt bigint",
        )
