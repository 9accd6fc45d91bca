"""Tests that results are unchanged when tasks fail partway through and are retried."""

import itertools
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from linemill.operators.joins import grid_join, salted_join
from linemill.operators.ordered import add_row_numbers
from linemill.sources.sinks import write_partitioned
from linemill.sources.tree import write_files
from tests.comparison import collect_sorted
from tests.files import read_output_text, read_tree


def inject_task_failures(df):
    """Return the same rows, but make tasks for odd partitions fail once and reverse each batch on retry."""

    def fail_first_attempt(batches):
        context = TaskContext.get()
        for batch in batches:
            yield (
                batch.take(list(reversed(range(len(batch)))))
                if context.attemptNumber()
                else batch
            )
        if context.partitionId() % 2 and not context.attemptNumber():
            raise OSError("Made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_joins_row_numbers_and_sorted_output_tolerate_retries(
    spark, tmp_path, as_if_large
):
    df = spark.range(60, numPartitions=4).select(
        F.least(F.col("id") % 10, F.lit(2)).alias("key"), "id"
    )
    names_df = spark.range(6).select(
        (F.col("id") % 3).alias("key"), F.col("id").alias("name")
    )
    for join_fn in (salted_join, grid_join):
        assert collect_sorted(
            join_fn(inject_task_failures(df), names_df, ["key"])
        ) == collect_sorted(df.join(names_df, "key"))

    numbered = add_row_numbers(inject_task_failures(df), [], ["id"])
    assert collect_sorted(numbered.select("id", "position")) == [
        (n, n + 1) for n in range(60)
    ]

    write_partitioned(inject_task_failures(df), str(tmp_path / "out"), "key", ["id"])
    assert read_output_text(tmp_path / "out/key=2").split() == [
        str(n) for n in range(60) if n % 10 >= 2
    ]


def test_partially_written_files_are_not_committed(spark, tmp_path, monkeypatch):
    def fail_after_first_chunk(chunks):
        yield next(chunks)
        if not TaskContext.get().attemptNumber():
            raise OSError("Made-up loss of an executor")
        yield from chunks

    def flaky_groupby(rows, key):
        return (
            (path, fail_after_first_chunk(chunks))
            for path, chunks in itertools.groupby(rows, key)
        )

    monkeypatch.setattr("linemill.sources.tree.groupby", flaky_groupby)
    chunks_df = spark.range(6).selectExpr(
        "string(id % 2) AS file_path", "id", "binary(string(id)) AS content"
    )
    write_files(chunks_df, str(tmp_path / "out"), order="id")
    assert read_tree(tmp_path / "out") == {"0": b"024", "1": b"135"}
    assert os.listdir(tmp_path) == ["out"]
