"""Topic modelling of text files by non-negative matrix factorization (NMF) of their TF-IDF matrix.

File and word weights are fitted by alternating least squares and clipped at zero (Berry et al., "Algorithms and
applications for approximate nonnegative matrix factorization", 2007). Every iteration uses the full matrix, without
sampling. Word weights are fitted within their partitions (see the ``word_blocks`` module), so an iteration shuffles
only file weights. Only a topic-by-topic matrix is collected to the driver.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.models.word_blocks import (
    MIN_WEIGHT,
    WordBlocks,
    choose_block_count,
    build_word_blocks,
)
from linemill.operators.joins import SPLITS_PER_PARTITION, lookup_join
from linemill.operators.ranking import top_per_group
from linemill.scratch import checkpoint, release_spools, spool, track_spools
from linemill.session import hot_key_rows

# Added to the diagonal of the topic correlation matrix so it stays invertible when two topics are identical.
RIDGE_PENALTY = 0.01
# Block id for hot words, which occur in too many files for one task. They are fitted with joins instead.
HOT_BLOCK_ID = -1


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: top ``words`` as ``(topic, position, word)`` and ``mixes`` as ``(file_name, topic, share)``."""

    words: DataFrame
    mixes: DataFrame

    def described_mixes(self) -> DataFrame:
        """Return ``mixes`` with ``topic_words``: each topic's top words, space-separated, highest weight first."""
        sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        topic_labels = self.words.groupBy("topic").agg(
            F.array_join(sorted_words, " ").alias("topic_words")
        )
        # Safe to broadcast: one row per topic.
        return self.mixes.join(F.broadcast(topic_labels), "topic").select(
            *self.mixes.columns, "topic_words"
        )


def fit_topic_model(
    counts: DataFrame,
    n_topics: int = 16,
    n_words: int = 10,
    iterations: int = 8,
    seed: int = 0,
) -> TopicModel:
    """Fit topics to ``(word, file_name, cnt)`` rows. Each file gets a share of every topic, summing to 1."""
    if n_topics < 1 or iterations < 1:
        raise ValueError("There must be a topic and an iteration")
    with track_spools() as spools:
        counts = spool(counts.select("word", "file_name", "cnt"))
        vocabulary, n_blocks = _build_vocabulary(counts, n_topics)
        hot_words = vocabulary.filter(F.col("block") == HOT_BLOCK_ID)
        hot_cells = (
            None if hot_words.isEmpty() else spool(_compute_tf_idf(counts, hot_words))
        )
        with build_word_blocks(
            _compute_tf_idf(counts, vocabulary.filter(F.col("block") != HOT_BLOCK_ID)),
            n_blocks,
        ) as blocks:
            word_weights, file_weights = _factorize(
                blocks, hot_cells, n_topics, n_words, iterations, seed
            )
            word_topic_weights = vocabulary.join(
                word_weights, ["block", "slot"]
            ).select("word", F.posexplode("weights").alias("topic", "weight"))
            top_words = checkpoint(
                top_per_group(
                    word_topic_weights, ["topic"], [F.desc("weight"), "word"], n_words
                )
            )
            file_weights = checkpoint(file_weights)
    release_spools(*spools)

    file_topic_weights = file_weights.withColumn("total", _sum_array("weights")).select(
        "*", F.posexplode("weights").alias("topic", "weight")
    )
    return TopicModel(
        top_words.select("topic", "position", "word"),
        file_topic_weights.select(
            "file_name", "topic", (F.col("weight") / F.col("total")).alias("share")
        ),
    )


def _build_vocabulary(counts: DataFrame, n_topics: int) -> tuple[DataFrame, int]:
    """Return ``(word, rarity, block, slot)`` for every word, and the number of blocks. ``rarity`` is the IDF.

    A hot word has over a quarter of an average block's cells, so there are at most four hot words per block.
    """
    spark = counts.sparkSession
    n_files = counts.select("file_name").distinct().count()
    doc_freqs = counts.groupBy("word").agg(
        F.count("*").alias("n_cells"), F.count("file_name").alias("n_named")
    )
    doc_freqs = spool(
        doc_freqs.filter("word IS NOT NULL AND n_named > 0").drop("n_named")
    )
    n_cells = counts.count()
    n_blocks = choose_block_count(spark, n_cells, doc_freqs.count(), n_files, n_topics)
    is_hot = F.col("n_cells") > max(
        hot_key_rows(spark), n_cells / (SPLITS_PER_PARTITION * n_blocks)
    )
    block = F.when(is_hot, HOT_BLOCK_ID).otherwise(
        F.pmod(F.xxhash64("word"), F.lit(n_blocks)).cast("int")
    )
    vocabulary = doc_freqs.select(
        "word",
        F.ln((n_files + 1) / F.col("n_cells")).alias("rarity"),
        block.alias("block"),
    )
    slot = F.row_number().over(Window.partitionBy("block").orderBy("word")) - 1
    return spool(vocabulary.withColumn("slot", slot)), n_blocks


def _compute_tf_idf(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return TF-IDF cells as ``(block, slot, file_name, value)`` for the words in ``vocabulary``."""
    tf_idf = F.coalesce(F.log1p("cnt") * F.col("rarity"), F.lit(0.0))
    cells = lookup_join(counts.filter("file_name IS NOT NULL"), vocabulary, ["word"])
    return cells.select("block", "slot", "file_name", tf_idf.alias("value"))


def _factorize(
    blocks: WordBlocks,
    hot_cells: DataFrame | None,
    n_topics: int,
    n_words: int,
    iterations: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return the ``weights`` of the candidates for each topic's top ``n_words``, and of every file."""
    file_metadata = spool(_compute_file_metadata(blocks, hot_cells))
    initial_weights = [
        F.pmod(F.xxhash64("file_name", F.lit(topic), F.lit(seed)), F.lit(1000)) + 1.0
        for topic in range(n_topics)
    ]
    file_weights = file_metadata.withColumn("weights", F.array(*initial_weights))
    for _ in range(iterations):
        solver = _build_solver_matrix(
            _compute_gram_matrix(file_weights, n_topics), n_topics
        )
        scaled_weights = file_weights.withColumn(
            "weights", _scale_array("weights", "scale")
        )
        partial_sums = blocks.partial_sums(scaled_weights, solver)
        if hot_cells is not None:
            hot_sums = (
                hot_cells.join(scaled_weights, "file_name")
                .groupBy("block", "slot")
                .agg(_sums("value", n_topics))
            )
            hot_word_weights = spool(
                hot_sums.select("block", "slot", _solve_weights(solver))
            )
            hot_file_sums = (
                lookup_join(hot_cells, hot_word_weights, ["slot"])
                .groupBy("file_name")
                .agg(_sums("value", n_topics))
            )
            for hot_partial in (
                hot_file_sums,
                _compute_gram_matrix(hot_word_weights, n_topics),
            ):
                partial_sums = partial_sums.unionByName(
                    hot_partial, allowMissingColumns=True
                )
        elementwise_sum = F.array(
            *[F.sum(F.col("sums")[topic]) for topic in range(n_topics)]
        )
        totals = spool(
            partial_sums.groupBy("file_name", "topic").agg(
                elementwise_sum.alias("sums")
            )
        )
        file_sums = totals.join(file_metadata, "file_name").withColumn(
            "sums", _scale_array("sums", "scale")
        )
        file_weights = spool(
            file_sums.select(
                *file_metadata.columns,
                _solve_weights(
                    _build_solver_matrix(totals.filter("topic IS NOT NULL"), n_topics)
                )
            )
        )
        release_spools(totals)

    word_weights = blocks.leading_words(scaled_weights, solver, n_words)
    return (
        word_weights
        if hot_cells is None
        else word_weights.unionByName(hot_word_weights)
    ), file_weights.select("file_name", "weights")


def _compute_file_metadata(
    blocks: WordBlocks, hot_cells: DataFrame | None
) -> DataFrame:
    """Return each file's ``blocks`` and the ``scale`` that L2-normalizes it, so large files don't dominate topics."""
    sum_of_squares = _sum_array(F.transform("values", lambda value: value * value))
    partial_squares = blocks.rows.select(
        "file_name", "block", sum_of_squares.alias("squares")
    )
    if hot_cells is not None:
        hot_squares = hot_cells.select(
            "file_name", (F.col("value") ** 2).alias("squares")
        )
        partial_squares = partial_squares.unionByName(
            hot_squares, allowMissingColumns=True
        )
    scale = F.when(F.sum("squares") > 0, 1 / F.sqrt(F.sum("squares"))).otherwise(0.0)
    return partial_squares.groupBy("file_name").agg(
        F.collect_list("block").alias("blocks"), scale.alias("scale")
    )


def _compute_gram_matrix(weights_df: DataFrame, n_topics: int) -> DataFrame:
    """Return the topic-by-topic Gram matrix of the word or file ``weights`` as ``(topic, sums)`` rows."""
    by_topic = weights_df.select(
        "weights", F.posexplode("weights").alias("topic", "weight")
    ).groupBy("topic")
    return by_topic.agg(_sums("weight", n_topics))


def _build_solver_matrix(gram_df: DataFrame, n_topics: int) -> np.ndarray:
    """Build the matrix that maps ``sums`` to least-squares weights, given the Gram matrix of the fixed factor.

    Each topic of the fixed factor is treated as normalized to unit length, which keeps the topics comparable.
    """
    gram = np.eye(n_topics)
    for topic, row in gram_df.select("topic", "sums").collect():
        gram[topic] = row
    norms = np.sqrt(gram.diagonal())
    return (
        np.linalg.inv(gram / np.outer(norms, norms) + RIDGE_PENALTY * np.eye(n_topics))
        / norms
    )


def _solve_weights(solver: np.ndarray) -> Column:
    def clipped_dot_product(row: Column) -> Column:
        return F.greatest(
            _sum_array(F.zip_with(row, "sums", lambda coef, total: coef * total)),
            F.lit(MIN_WEIGHT),
        )

    solver_rows = F.from_json(
        F.lit(json.dumps(solver.tolist())), "array<array<double>>"
    )
    return F.transform(solver_rows, clipped_dot_product).alias("weights")


def _sums(multiplier_col: str, n_topics: int) -> Column:
    return F.array(
        *[
            F.sum(F.col(multiplier_col) * F.col("weights")[topic])
            for topic in range(n_topics)
        ]
    ).alias("sums")


def _scale_array(array_col: str, scale_col: str) -> Column:
    return F.transform(array_col, lambda x: x * F.col(scale_col))


def _sum_array(array_col: Column | str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
