"""Tests for user-defined mappers and reducers, and for the map-side heavy hitters sketch."""

from collections import Counter
from dataclasses import replace
from operator import add

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemill.jobs.custom import anagram_job
from linemill.operators.combiners import find_heavy_hitters
from linemill.operators.custom import BatchFold, BatchMap, Fold, flat_map, reduce_groups
from linemill.queries import traffic, words
from tests.comparison import get_physical_plan, collect_sorted
from tests.files import read_output_text, write_tree


def test_flat_map_emits_zero_or_many_rows(spark):
    def expand_row(row):
        return ((row["id"], [i]) for i in range(row["id"] * 12_000))

    result_df = flat_map(
        spark.range(3, numPartitions=1), expand_row, "id bigint, numbers array<int>"
    )
    assert collect_sorted(result_df.groupBy("id").agg(F.count_distinct("numbers"))) == [
        (1, 12_000),
        (2, 24_000),
    ]


def test_values_round_trip_through_flat_map(spark):
    df = spark.range(2, numPartitions=1).selectExpr(
        f"nullif(id, 0) + {2**62}",
        "string(nullif(id, 0))",
        "id / 3.0",
        "date'2025-03-09'",
        "binary('x')",
        "id > 0",
    )
    df = df.toDF(*"abcdef")
    assert collect_sorted(
        flat_map(df, lambda row: [tuple(row.values())], df.schema)
    ) == collect_sorted(df)


def test_user_function_errors_fail_the_job(spark):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        flat_map(spark.range(3), lambda row: [(1 // row["id"],)], "n bigint").collect()
    failing_fold = Fold(
        start=int,
        add=lambda state, row: 1 // state,
        merge=add,
        finish=lambda state: [state],
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        reduce_groups(spark.range(3), ["id"], failing_fold, "n bigint").collect()


@pytest.mark.parametrize("max_open_states", [2, 1000])
def test_fold_processes_each_row_in_group_exactly_once(spark, max_open_states):
    df = spark.range(200, numPartitions=5).selectExpr(
        "nullif(id % 3, 0) AS a", "string(id % 2) AS b", "id"
    )
    collect_ids = Fold(
        start=list,
        add=lambda ids, row: [*ids, row["id"]],
        merge=add,
        finish=lambda ids: [sorted(ids)],
    )
    result_df = reduce_groups(
        df, ["a", "b"], collect_ids, "ids array<bigint>", max_open_states
    )
    assert collect_sorted(result_df) == collect_sorted(
        df.groupBy("a", "b").agg(F.sort_array(F.collect_list("id")))
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_heavy_hitters_error_bounds_hold_regardless_of_row_order(
    spark, configure, clustered
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    value = F.floor(
        F.pow(50_000, F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6)
    ).cast("string")
    df = spark.range(30_000, numPartitions=3).select(
        F.when(F.col("id") > 99, value).alias("value")
    )
    counts = Counter(row.value for row in df.dropna().collect())
    threshold = counts.total() * 0.02

    estimates = dict(
        find_heavy_hitters(
            df.orderBy("value") if clustered else df, "value", 0.02
        ).collect()
    )
    assert {value for value, count in counts.items() if count >= threshold} <= set(
        estimates
    )
    assert all(counts[value] >= threshold / 2 for value in estimates)
    assert all(
        0 <= counts[value] - estimate < threshold / 4
        for value, estimate in estimates.items()
    )


def make_anagram_job_variants():
    """Return the anagram job implemented with column expressions, Arrow batch functions and row functions."""

    def map_row(row):
        return [
            ("".join(sorted(word)), word) for word in row["line"].split(" ") if word
        ]

    def map_batch(batch):
        pairs = [pair for row in batch.to_pylist() for pair in map_row(row)]
        return pa.table(
            {"key": [key for key, _ in pairs], "word": [word for _, word in pairs]}
        )

    batch_reducer = BatchFold(
        combine=lambda batch: pa.table(batch)
        .group_by(["letters", "word"])
        .aggregate([([], "count_all")]),
        partial_schema="letters string, word string, n bigint",
        merge=[F.sum("n"), F.count_distinct("word")],
    )
    row_reducer = Fold(
        Counter,
        lambda acc, row: acc + Counter([row["word"]]),
        add,
        lambda acc: (acc.total(), len(acc)),
    )
    job = anagram_job(n_outputs=3)
    return (
        job,
        replace(job, mapper=BatchMap(map_batch), reducer=batch_reducer),
        replace(job, mapper=map_row, reducer=row_reducer),
    )


def test_job_variants_write_identical_output(spark, tmp_path):
    source = write_tree(
        tmp_path / "in", {"a": "tea eat  ate tea\n\nEat 😀é é😀", "b/c": "a\tb b\ta"}
    )
    for i, job in enumerate(make_anagram_job_variants()):
        job.run(spark, source, str(tmp_path / f"out{i}"))
        outputs = [
            read_output_text(tmp_path / f"out{i}/bucket={bucket}")
            for bucket in range(3)
        ]
        assert outputs == ["\tab\t2\t2\nEat\t1\t1\naet\t4\t3\n", "", "é😀\t2\t2\n"]


def test_failed_job_leaves_no_output(spark, tmp_path):
    source = write_tree(tmp_path / "in", {"a": "word"})
    job = anagram_job()
    jobs_by_error = {
        "no mapping": replace(
            job,
            mapper=F.array(
                F.struct(F.raise_error("no mapping").cast("string"), "line")
            ),
        ),
        "ZeroDivisionError": replace(job, mapper=BatchMap(lambda batch: 1 // 0)),
        "REMAINDER_BY_ZERO": replace(job, reducer=[F.count("*") % 0, F.count("*")]),
        "Bucket 4 is not one of 0 to 1": replace(job, n_outputs=2),
    }
    for message, failing_job in jobs_by_error.items():
        with pytest.raises(Exception, match=message):
            failing_job.run(spark, source, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize("query", [words.custom_flat_map, traffic.custom_reduce])
def test_column_expressions_run_in_jvm(spark, tiny_tables, query):
    assert "Arrow" not in get_physical_plan(query(spark, tiny_tables))
