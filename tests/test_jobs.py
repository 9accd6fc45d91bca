"""Tests for jobs that maintain stored tables: idempotency, out-of-order batches and failure recovery."""

import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linemill.functions.paths import base_name
from linemill.jobs import datasets, file_tables, index, totals, traffic
from linemill.plans.index import TERM_COUNTS_SCHEMA, format_posting_lists
from linemill.plans.traffic import SUMMARY_SCHEMA
from linemill.sources.tables import SCHEMAS
from tests.awkward import make_traffic_line
from tests.comparison import sort_rows, get_physical_plan, collect_sorted
from tests.files import read_output_text, list_part_files, read_tree, write_tree

NOON = datetime(2025, 3, 1, 12)


def fail_on_evaluation(rows):
    """Return a DataFrame with the same schema that fails when a row with a non-null first column is evaluated."""
    return rows.filter(
        F.assert_true(F.col(rows.columns[0]).isNull(), "stopped").isNull()
    )


def test_bucketed_output_is_sorted_and_complete(spark, tmp_path):
    df = spark.createDataFrame(
        [("b",), (None,), ("é",), ("",), ("aa",), ("B",)], "key string"
    )
    bucket_expr = F.coalesce(F.length("key"), F.lit(0))
    datasets.write_bucketed(df, str(tmp_path / "out"), bucket_expr, 4, ["key"])
    keys_by_bucket = [
        [
            key
            for part in list_part_files(tmp_path / f"out/bucket={n}")
            for key in pq.read_table(part)["key"].to_pylist()
        ]
        for n in range(4)
    ]
    assert keys_by_bucket == [[None, ""], ["B", "b", "é"], ["aa"], []]
    with pytest.raises(FileExistsError):
        datasets.write_bucketed(df, str(tmp_path / "out"), bucket_expr, 4, ["key"])
    with pytest.raises(Exception, match="Bucket 2 is not one of 0 to 1"):
        datasets.write_bucketed(df, str(tmp_path / "other"), bucket_expr, 2, ["key"])


def test_index_build_resumes_from_completed_first_stage(spark, tmp_path, monkeypatch):
    counts_df = spark.createDataFrame(
        [("w--\t", "b--.txt", 1), ("w--\t", "a", 2)], TERM_COUNTS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(index, "build_index", fail_on_evaluation)
        index.store_index(counts_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index.read_index(spark, str(tmp_path))

    index.store_index(fail_on_evaluation(counts_df), str(tmp_path))
    assert collect_sorted(
        format_posting_lists(index.read_index(spark, str(tmp_path)))
    ) == [("w--\t", 2, 3, "a:2,b--.txt:1")]
    with pytest.raises(FileExistsError):
        index.store_index(counts_df, str(tmp_path))


def test_totals_count_each_log_file_exactly_once(spark, tmp_path):
    def write_batch(name, *rows):
        log_df = spark.createDataFrame(
            list(rows), f"file_name string, {totals.LOG_SCHEMA}"
        )
        log_df.write.partitionBy("file_name").parquet(str(tmp_path / name))
        return str(tmp_path / name)

    table_path = str(tmp_path / "table")
    first_batch = write_batch(
        "first",
        ("a", None, make_traffic_line("1", 1, 2)),
        ("a", None, make_traffic_line("1", 1, 2)),
    )
    second_batch = write_batch(
        "second",
        ("b[1]", NOON, make_traffic_line("1", 10, 0)),
        ("b[1]", None, make_traffic_line("2", 5, 5)),
    )
    # Synthetic corrupt files: one is never read because its file name is already merged; the other fails its merge.
    write_tree(
        tmp_path,
        {
            "second/file_name=a/part-0": "not Parquet",
            "broken/file_name=c/part-0": "not Parquet",
        },
    )

    assert totals.merge_delivery(spark, first_batch, table_path) == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        totals.merge_delivery(spark, str(tmp_path / "broken"), table_path)
    assert totals.merge_delivery(spark, second_batch, table_path) == 1
    before = read_tree(tmp_path / "table")
    assert [
        totals.merge_delivery(spark, batch, table_path)
        for batch in (second_batch, first_batch)
    ] == [0, 0]
    assert read_tree(tmp_path / "table") == before
    assert collect_sorted(totals.read_totals(spark, table_path)) == [
        ("1", 3, 12, 4, 16, NOON),
        ("2", 1, 5, 5, 10, None),
    ]
    assert collect_sorted(totals.read_merged_files(spark, table_path)) == [
        ("a",),
        ("b[1]",),
    ]


def test_same_file_name_in_different_directories_is_counted_separately(spark, tmp_path):
    counts_df = index.count_terms(
        spark, write_tree(tmp_path, {"2024/part-0": "a b", "2025/part-0": "a"})
    )
    assert collect_sorted(counts_df) == [
        ("a", "2024/part-0", 1),
        ("a", "2025/part-0", 1),
        ("b", "2024/part-0", 1),
    ]


def test_file_parts_are_aggregated_in_single_shuffle(spark, tmp_path):
    parts = {
        "0/long": "a b\na b\n\n  \n",
        "1/long": " a  A",
        "0/short": "a",
        "0/empty": "",
    }
    counts_df = index.count_terms(
        spark, write_tree(tmp_path, parts), file_name=base_name("file_path")
    )
    assert get_physical_plan(counts_df).count("- Exchange ") == 1
    assert collect_sorted(counts_df) == [
        ("A", "long", 1),
        ("a", "long", 3),
        ("a", "short", 1),
        ("b", "long", 2),
    ]


def test_compaction_reruns_when_size_estimate_is_wrong(spark, tmp_path):
    source = write_tree(
        tmp_path / "in", {"_logs/huge": "x" * 7000, "data": "line\n" * 300}
    )
    datasets.compact_text(spark, source, str(tmp_path / "out"), target_bytes=1000)
    assert (
        len(list_part_files(tmp_path / "out")) == 2
        and read_output_text(tmp_path / "out") == "line\n" * 300
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def test_log_audit_quarantines_every_malformed_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    rows = [
        ("a", 1, make_traffic_line("136", 1, 2)),
        ("a", 2, "cut"),
        ("a", 3, "cut"),
        ("b", 1, make_traffic_line("13", 1, 2)),
    ]
    log_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string"
    )
    traffic.audit_traffic_log(log_df, str(tmp_path / "bad"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "bad"))) == [
        ("a", 2, "too_few_fields", "cut"),
        ("a", 3, "too_few_fields", "cut"),
        ("b", 1, "short_phone", rows[3][2]),
    ]


def test_province_partitions_are_sorted_by_phone(spark, tmp_path):
    phones = random.Random(0).sample([f"13{suffix}" for suffix in range(600, 800)], 200)
    summary_df = spark.createDataFrame(
        [(phone, 1, 2, 3) for phone in phones], SUMMARY_SCHEMA
    )
    prefixes_df = spark.createDataFrame(
        [("136", "North"), ("137", "South")], SCHEMAS["phone_prefixes"]
    )
    traffic.split_by_province(summary_df, prefixes_df, str(tmp_path / "out"))
    for province, start in [("North", 600), ("South", 700)]:
        expected = "".join(
            f"13{suffix}\t1\t2\t3\n" for suffix in range(start, start + 100)
        )
        assert read_output_text(tmp_path / f"out/province={province}") == expected


def test_merge_rejects_input_not_partitioned_by_file_name(spark, tmp_path):
    with pytest.raises(ValueError, match="is not a file_name="):
        totals.merge_delivery(
            spark,
            write_tree(tmp_path / "in", {"gateway.log": "x"}),
            str(tmp_path / "table"),
        )


ORIGINAL_FILES = {
    "a/x": "old one",
    "a/y": "old\r\ntwo",
    "ab/x": "kept kept",
    "b/c/x": "old",
    "e": "",
}


def generate_random_changes(seed):
    rng = random.Random(seed)
    changes = []
    for change_id in range(-3, 15):
        if rng.random() < 0.3:
            changes.append(
                (
                    change_id,
                    "delete",
                    rng.choice(["a", "b/c", "a/x", "b", "none"]),
                    None,
                )
            )
        else:
            path = rng.choice(["a/x", "a/z", "b/c/x", "b/d", "new"])
            changes.append((change_id, "put", path, f"text {change_id}"))
    return changes


def replay_changes(changes):
    files = dict(ORIGINAL_FILES)
    for _, operation, path, text in sorted(changes):
        if operation == "put":
            files[path] = text
        else:
            files = {
                name: content
                for name, content in files.items()
                if not f"{name}/".startswith(f"{path}/")
            }
    return files


def make_files_df(spark, rows, table_name):
    return file_tables.with_content(
        spark.createDataFrame(list(rows), SCHEMAS[table_name]).coalesce(1)
    )


def test_container_updates_are_order_independent_and_idempotent(spark, tmp_path):
    changes = generate_random_changes(seed=1)
    random.Random(0).shuffle(changes)
    container = file_tables.packed_files(spark, str(tmp_path))
    container.create(make_files_df(spark, ORIGINAL_FILES.items(), "small_files"))
    for start, end in [(0, 7), (4, 13), (11, 18)]:
        container.apply(make_files_df(spark, changes[start:end], "file_changes"))
        assert collect_sorted(container.read()) == sorted(
            (path, text.encode())
            for path, text in replay_changes(changes[:end]).items()
        )

    before = read_tree(tmp_path)
    assert not container.apply(make_files_df(spark, changes, "file_changes"))
    assert read_tree(tmp_path) == before


def test_index_update_is_incremental_and_recovers_from_failure(spark, tmp_path):
    def expected_rows(changes):
        counts_by_path = {
            path: Counter(text.split())
            for path, text in replay_changes(changes).items()
        }
        return sort_rows(
            (word, path, count)
            for path, counts in counts_by_path.items()
            for word, count in counts.items()
        )

    changes = generate_random_changes(seed=2)
    index_table = file_tables.word_index(spark, str(tmp_path))
    index_table.create(make_files_df(spark, ORIGINAL_FILES.items(), "small_files"))
    with pytest.raises(Exception, match="stopped"):
        file_tables.FileTable(
            index_table.versions, index_table.schema, fail_on_evaluation
        ).apply(make_files_df(spark, changes, "file_changes"))
    assert collect_sorted(index_table.read()) == expected_rows([])

    assert index_table.apply(make_files_df(spark, changes[:9], "file_changes"))
    delta_df = spark.read.parquet(f"{index_table.versions.latest().path}/rows")
    assert delta_df.filter("file_path = 'ab/x'").isEmpty()
    index_table.compact()
    assert len(index_table.versions.current()) == 1
    assert index_table.apply(make_files_df(spark, changes, "file_changes"))
    assert collect_sorted(index_table.read()) == expected_rows(changes)
