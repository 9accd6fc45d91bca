"""Bounded, deterministic samples of labelled texts for training the classifiers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.corpus import text_or_empty
from linemill.llm.hashing import SparseVector
from linemill.operators.joins import hint_hash_join, lookup_join
from linemill.operators.ranking import top_per_group
from linemill.scratch import checkpoint

# The prefilter keeps about twice the ids each label needs, plus this margin, so sampling variance can't leave too few.
OVERSAMPLE_MARGIN = 64


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, per_label: bool = False
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``(position, label, text)``, in total or per label.

    ``labels`` has ``doc_id`` and ``label``, and may be ``docs`` itself. The sample takes the ids with the lowest
    hashes, so it is independent of the input partitioning, and ``position`` is the 1-based rank in that order.
    Sampling uses only the ids, so only the selected texts are shuffled. Null ids, null labels and labels without a
    matching document are skipped. If an id has several texts, the first in byte order is used.
    """
    labelled_ids = labels.select("doc_id", "label").dropna()
    if labels is docs:
        labelled_ids = _prefilter_sample_ids(labelled_ids, max_examples).distinct()
    else:
        labelled_ids = labelled_ids.distinct().join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    order_by = [F.xxhash64("doc_id"), "doc_id", "label"]
    sampled_ids = checkpoint(
        top_per_group(
            labelled_ids, ["label"] if per_label else [], order_by, max_examples
        )
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        hint_hash_join(sampled_ids), "doc_id"
    )
    return texts.groupBy("position", "label").agg(F.min("text").alias("text"))


def sparse_vectors(column: pa.StructArray) -> Iterator[SparseVector]:
    """Yield zero-copy views of the vectors in an Arrow column of type ``SPARSE_VECTOR``."""
    for indices, values in zip(*column.flatten()):
        yield indices.values.to_numpy(), values.values.to_numpy()


def _prefilter_sample_ids(labelled_ids: DataFrame, max_examples: int) -> DataFrame:
    """Keep ids whose hash is low enough for their label's sample, to avoid shuffling and sorting the rest."""
    label_counts = checkpoint(
        labelled_ids.groupBy("label").agg(
            F.approx_count_distinct("doc_id").alias("n_ids")
        )
    )
    expected_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("n_ids")
    return (
        lookup_join(labelled_ids, label_counts, ["label"])
        .filter(expected_rank <= 2 * max_examples + OVERSAMPLE_MARGIN)
        .drop("n_ids")
    )
