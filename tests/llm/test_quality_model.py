"""Test the FTRL update against its objective function, and the classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.quality_model import (
    FtrlConfig,
    ngram_features,
    score_quality,
    train_quality_model,
)
from linemill.llm.training import labelled_sample
from tests.comparison import get_physical_plan, collect_sorted
from tests.llm.texts import (
    assert_passed_through,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def corrupt_text(text: str, variant: int) -> str:
    """Return one of three synthetic low-quality variants of the text."""
    words = text.split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:6] * 10)][
        variant % 3
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_text(60, i) if i % 4 else corrupt_text(generate_text(60, i), i)
        for i in range(400)
    ]
    return documents(spark, texts), spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )


def test_weights_minimize_ftrl_objective():
    ftrl, (z, n) = FtrlConfig(alpha=0.5, beta=1.0, l1=0.3, l2=0.1), np.zeros((2, 1))
    grid = np.linspace(-3, 3, 600_001)
    objective = (
        ftrl.l1 * np.abs(grid) + (ftrl.l2 + ftrl.beta / ftrl.alpha) / 2 * grid**2
    )
    grad_sq_sum = 0.0
    for value, label in [(0.5, 1), (1.0, 1), (2.0, 1), (1.0, 0), (3.0, 0), (2.0, 0)]:
        best_weight = grid[objective.argmin()]
        assert ftrl.weights(z, n)[0] == pytest.approx(best_weight, abs=1e-4)
        gradient = (1 / (1 + np.exp(-best_weight * value)) - label) * value
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / ftrl.alpha
        objective = objective + gradient * grid + sigma / 2 * (grid - best_weight) ** 2
        grad_sq_sum = grad_sq_sum + gradient**2
        ftrl.learn(z, n, (np.array([0]), np.array([value])), label)


def test_features_have_unit_norm_and_include_end_of_long_text():
    indices, values = ngram_features(generate_text(30_000, 0))
    assert np.linalg.norm(values[:-1]) == pytest.approx(1, abs=1e-4)
    assert not np.array_equal(
        values, ngram_features(generate_text(30_000, 0) + " !!")[1]
    )


def test_distributed_training_classifies_unseen_documents(corpus, monkeypatch):
    monkeypatch.setattr("linemill.llm.quality_model.EXAMPLES_PER_TASK", 100)
    docs, labels = corpus
    model = train_quality_model(docs, labels)
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in score_quality(docs, model).collect()
    )
    assert np.allclose(
        model.weights,
        train_quality_model(docs.repartition(5), labels.repartition(3)).weights,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    scores = queries.quality_scores(spark, sample_tables)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert "Exchange" not in get_physical_plan(scores)
    rows = (
        scores.filter("held_out")
        .join(load_corpus_table(spark, sample_tables, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
    training_ids = {
        row.doc_id for row in queries.quality_labels(spark, sample_tables).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in rows)


def test_training_sample_is_bounded_and_skips_invalid_labels(
    spark, corpus, without_broadcasts
):
    docs, labels = corpus
    labels = labels.union(labels).union(
        spark.createDataFrame([(None, 1), (7, None), (9999, 1)], LABELS_SCHEMA)
    )
    assert [
        row[0] for row in collect_sorted(labelled_sample(docs.union(docs), labels, 20))
    ] == list(range(1, 21))
    assert collect_sorted(
        labelled_sample(docs, labels, 100, per_label=True).groupBy("label").count()
    ) == [(0, 75), (1, 100)]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn("score", F.lit("replaced"))
    labels = spark.createDataFrame(
        [(1, 0), (2, 0), (4, 1), (4, 1), (3, 7), (None, 1), (2**63 - 1, 1)],
        LABELS_SCHEMA,
    )
    rows = assert_passed_through(score_quality(docs, train_quality_model(docs, labels)))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_empty_training_set_scores_one_half(spark):
    model = train_quality_model(
        make_empty_documents(spark), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted(score_quality(documents(spark, ["text"]), model)) == [
        (0, "text", 0.5, 1)
    ]
    assert score_quality(make_empty_documents(spark), model).count() == 0
