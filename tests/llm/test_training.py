"""Test training data sampling against a full sort of all document IDs by hash."""

import pytest
from pyspark.sql import functions as F

from linemill.llm import training
from linemill.operators.ranking import top_per_group
from tests.comparison import collect_sorted


@pytest.mark.parametrize("max_examples", [1, 50])
def test_skewed_label_is_sampled_exactly_without_ranking_all_ids(
    spark, monkeypatch, max_examples
):
    label = F.when(F.col("id") < 30, "rare").when(F.col("id") % 100 > 0, "hot")
    distinct_df = spark.range(30_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), label.alias("label")
    )
    duplicates_df = spark.range(10_000, numPartitions=2).select(F.lit(7), F.lit("rare"))
    docs = distinct_df.union(duplicates_df).withColumn(
        "text", F.col("doc_id").cast("string")
    )
    ranked_row_counts = []

    def top_per_group_spy(df, *args):
        ranked_row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(training, "top_per_group", top_per_group_spy)
    sample = training.labelled_sample(docs, docs, max_examples, per_label=True)
    sorted_rows = distinct_df.orderBy(F.xxhash64("doc_id")).collect()
    expected = [
        (position, label_name, str(row.doc_id))
        for label_name in ("hot", "rare")
        for position, row in enumerate(
            [row for row in sorted_rows if row.label == label_name][:max_examples], 1
        )
    ]
    assert collect_sorted(sample) == sorted(expected)
    assert ranked_row_counts[0] < 300
