"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Training is
distributed by iterative parameter mixing: in each epoch, every task starts from the shared state and trains on its
own partition of the examples, and the resulting deltas are averaged.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.hashing import (
    SPARSE_VECTOR,
    SparseVector,
    hash_ngrams,
    hash_words,
    unit_vector,
)
from linemill.llm.tasks import apply_text_udf
from linemill.llm.training import labelled_sample, sparse_vectors
from linemill.scratch import checkpoint

FEATURE_BITS = 18
MAX_EXAMPLES = 20_000
EXAMPLES_PER_TASK = 2_500
KEEP_THRESHOLD = 0.3

# Treat each run of punctuation as a separate unigram, so that "buy!!" and "now!!" share a feature.
PUNCTUATION = string.punctuation.encode()
WORDS_ONLY_TABLE = bytes(
    ord(" ") if byte in PUNCTUATION else byte for byte in range(256)
)
PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in PUNCTUATION else ord(" ") for byte in range(256)
)
REPEATED_BIGRAM_HASH = hash_words(["<repeated bigram>"])[0]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(n))``, L1/L2 penalties and iteration counts."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    n_epochs: int = 3
    passes_per_epoch: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, example: SparseVector, label: int
    ) -> None:
        """Update ``z`` and ``n`` in place, only at the example's feature indices."""
        indices, values = example
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature, followed by the intercept. Model size is independent of the corpus."""

    weights: np.ndarray

    def probability(self, text: str) -> float:
        """Return the predicted probability that the text has label 1."""
        indices, values = ngram_features(text)
        return _sigmoid(self.weights[indices] @ values)


def ngram_features(text: str) -> SparseVector:
    """Return the case-sensitive hashed unigrams and bigrams of the full text, plus a constant intercept feature.

    Consecutive duplicate words, and every occurrence of a bigram after its first, map to one shared feature. The
    model therefore learns a single weight for repetition instead of one per repeated word.
    """
    encoded = text.encode()
    words, punct = (
        hash_words(encoded.translate(table).split())
        for table in (WORDS_ONLY_TABLE, PUNCTUATION_ONLY_TABLE)
    )
    bigrams = np.sort(
        np.where(words[1:] == words[:-1], REPEATED_BIGRAM_HASH, hash_ngrams(words, 2))
    )
    bigrams[1:][bigrams[1:] == bigrams[:-1]] = REPEATED_BIGRAM_HASH
    indices, values = unit_vector(np.concatenate([words, punct, bigrams]), FEATURE_BITS)
    return np.append(indices, np.int32(2**FEATURE_BITS)), np.append(
        values, np.float32(1)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on at most ``max_examples`` documents labelled 0 or 1 in ``labels``, a ``(doc_id, label)`` table.

    Other label values are ignored; see ``labelled_sample`` for null and duplicate handling. With no training
    examples, all weights are zero and every text scores 0.5.
    """
    sample = checkpoint(
        labelled_sample(docs, labels.filter(F.col("label").isin(0, 1)), max_examples)
    )
    n_tasks = math.ceil(sample.count() / EXAMPLES_PER_TASK)
    state = np.zeros((2, 2**FEATURE_BITS + 1))
    if n_tasks:
        partitioned = sample.repartitionById(
            n_tasks, F.col("position").cast("int")
        ).sortWithinPartitions("position")
        examples = checkpoint(
            partitioned.select(
                "label", apply_text_udf(ngram_features, SPARSE_VECTOR).alias("features")
            )
        )
        for _ in range(ftrl.n_epochs):
            state = state + _compute_epoch_delta(examples, state, ftrl) / n_tasks
    return QualityModel(ftrl.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Each row is scored independently on its full text, without a shuffle. Null and empty texts are scored on the
    intercept alone.
    """
    scored = docs.withColumn("score", apply_text_udf(model.probability, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_epoch_delta(
    examples: DataFrame, state: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Train each partition for one epoch starting from ``state``, and return the sum of the state deltas."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            pair
            for batch in batches
            for pair in zip(sparse_vectors(batch["features"]), batch["label"].tolist())
        ]
        local_state = state.copy()
        for example, label in rows * ftrl.passes_per_epoch:
            ftrl.learn(local_state[0], local_state[1], example, label)
        delta = local_state - state
        updated_indices = np.flatnonzero(delta.any(axis=0))
        yield pa.record_batch(
            {
                "feature": updated_indices,
                "z": delta[0, updated_indices],
                "n": delta[1, updated_indices],
            }
        )

    deltas = examples.mapInArrow(train_partition, "feature bigint, z double, n double")
    features, z, n = (
        column.to_numpy()
        for column in deltas.groupBy("feature").sum("z", "n").toArrow().columns
    )
    total_delta = np.zeros_like(state)
    total_delta[:, features] = z, n
    return total_delta


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
