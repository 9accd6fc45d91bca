"""A sparse word-by-file matrix, partitioned once into blocks by word.

A block holds all cells for its words, so the task that fits a word's weights also computes their contribution to the
file sums, and word weights are never shuffled or stored. Only file weights are shuffled, once to each block that
contains one of the file's words.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.session import choose_partition_count

# Lower bound on weights. Stops unused topics from collapsing to zero and gives every file a topic distribution.
MIN_WEIGHT = 1e-12
# Limit on cells plus weights. Stored as doubles, they fill a typical 128 MiB partition.
MAX_VALUES_PER_BLOCK = 2**24
CELLS_PER_BATCH = 2**16


def choose_block_count(
    spark: SparkSession, n_cells: int, n_words: int, n_files: int, n_topics: int
) -> int:
    """Return the fewest blocks that saturate the cluster and bound task size, as each replicates the file weights."""
    # A block needs weights for at most min(number of files, number of its cells) files.
    block_capacity = max(
        MAX_VALUES_PER_BLOCK - n_topics * n_files,
        MAX_VALUES_PER_BLOCK // (n_topics + 1),
    )
    return choose_partition_count(spark, n_cells + n_topics * n_words, block_capacity)


@contextmanager
def build_word_blocks(cells: DataFrame, n_blocks: int) -> Iterator["WordBlocks"]:
    """Partition ``(block, slot, file_name, value)`` rows by block. ``slot`` is a word's 0-based index in its block.

    The result is cached, and Spark recomputes it from ``cells`` if an executor is lost. It is unpersisted on exit.
    """
    blocks_df = (
        cells.repartitionById(n_blocks, "block")
        .groupBy("block", "file_name")
        .agg(F.collect_list(F.struct("slot", "value")).alias("cells"))
        .select(
            "block",
            "file_name",
            F.col("cells.slot").alias("slots"),
            F.col("cells.value").alias("values"),
        )
        .sortWithinPartitions("block", "file_name")
        .persist()
    )
    try:
        yield WordBlocks(blocks_df, n_blocks)
    finally:
        blocks_df.unpersist()


@dataclass(frozen=True)
class WordBlocks:
    """A block-partitioned matrix with ``rows`` of ``(block, file_name, slots, values)``, one partition per block.

    Both public methods take ``file_weights`` as ``(file_name, weights, blocks)``. They fit each word by taking a
    weighted sum of its files' weights, multiplying by ``solver`` and clipping at ``MIN_WEIGHT``.
    """

    rows: DataFrame
    n_blocks: int

    def partial_sums(self, file_weights: DataFrame, solver: np.ndarray) -> DataFrame:
        """Return each block's weighted ``sums`` of word weights, keyed by either ``file_name`` or ``topic``.

        Each word is weighted by its value in that file, or by its own weight in that topic.
        """

        def compute_block_sums(block_table: pa.Table, file_table: pa.Table) -> pa.Table:
            block = _Block(block_table, file_table)
            word_weights = block.fit_words(solver)
            by_file = {
                "file_name": file_table["file_name"],
                "sums": _to_list_array(block.sum_by_file(word_weights)),
            }
            by_topic = {
                "topic": np.arange(len(word_weights), dtype=np.int32),
                "sums": _to_list_array(word_weights @ word_weights.T),
            }
            return pa.concat_tables(
                [pa.table(by_file), pa.table(by_topic)], promote_options="default"
            )

        file_name_type = dict(file_weights.dtypes)["file_name"]
        return self._for_each_block(
            file_weights,
            compute_block_sums,
            f"file_name {file_name_type}, sums array<double>, topic int",
        )

    def leading_words(
        self, file_weights: DataFrame, solver: np.ndarray, n_words: int
    ) -> DataFrame:
        """Return ``(block, slot, weights)`` for each block's top ``n_words`` words per topic, including ties."""

        def select_top_words(block_table: pa.Table, file_table: pa.Table) -> pa.Table:
            word_weights = _Block(block_table, file_table).fit_words(solver)
            slots = np.flatnonzero(
                np.any(
                    [
                        topic_weights >= np.sort(topic_weights)[-n_words:][0]
                        for topic_weights in word_weights
                    ],
                    axis=0,
                )
            )
            block_ids = pa.repeat(block_table["block"][0], len(slots))
            return pa.table(
                {
                    "block": block_ids,
                    "slot": slots.astype(np.int32),
                    "weights": _to_list_array(word_weights[:, slots]),
                }
            )

        return self._for_each_block(
            file_weights, select_top_words, "block int, slot int, weights array<double>"
        )

    def _for_each_block(
        self,
        file_weights: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        replicated_weights = file_weights.select(
            F.explode("blocks").alias("block"), "file_name", "weights"
        )
        by_block = replicated_weights.repartitionById(self.n_blocks, "block").groupBy(
            "block"
        )
        return self.rows.groupBy("block").cogroup(by_block).applyInArrow(func, schema)


class _Block:
    """In-memory representation of one block within a task. Weights and sums are matrices with one row per topic."""

    def __init__(self, block_table: pa.Table, file_table: pa.Table) -> None:
        file_indices = pc.index_in(
            block_table["file_name"], file_table["file_name"]
        ).to_numpy()
        self.files = np.repeat(
            file_indices, pc.list_value_length(block_table["slots"]).to_numpy()
        )
        self.slots = pc.list_flatten(block_table["slots"]).to_numpy()
        self.values = pc.list_flatten(block_table["values"]).to_numpy()
        self.file_weights = (
            pc.list_flatten(file_table["weights"])
            .to_numpy()
            .reshape(len(file_table), -1)
            .T
        )

    def fit_words(self, solver: np.ndarray) -> np.ndarray:
        sums = self._sums(self.file_weights, self.files, self.slots)
        word_weights = np.empty_like(sums)
        # Unlike a matrix multiplication, this rounds every word the same way, so words with identical cells stay tied.
        for topic, row in enumerate(solver):
            word_weights[topic] = np.maximum(
                sum(coef * total for coef, total in zip(row, sums)), MIN_WEIGHT
            )
        return word_weights

    def sum_by_file(self, word_weights: np.ndarray) -> np.ndarray:
        return self._sums(word_weights, self.slots, self.files)

    def _sums(
        self,
        weights: np.ndarray,
        source_indices: np.ndarray,
        target_indices: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros((len(weights), target_indices.max() + 1))
        for topic_sums, topic_weights in zip(sums, weights):
            for start in range(0, len(self.values), CELLS_PER_BATCH):
                batch = slice(start, start + CELLS_PER_BATCH)
                np.add.at(
                    topic_sums,
                    target_indices[batch],
                    self.values[batch] * topic_weights[source_indices[batch]],
                )
        return sums


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32), matrix.T.ravel()
    )
