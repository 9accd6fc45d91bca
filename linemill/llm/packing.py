"""Pack token sequences into training batches using optimal length bucketing and a per-batch token budget.

Each sequence is padded to its bucket length, so the trainer sees only one tensor shape per bucket. Bucket lengths
are chosen by dynamic programming over the sequence length histogram to minimise padding. The histogram has at most
``max_length`` entries regardless of corpus size, and is the only data collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_divide
from linemill.llm.tasks import apply_text_udf
from linemill.llm.tokens import Tokenizer
from linemill.operators.ordered import add_row_numbers
from linemill.scratch import spool
from linemill.session import ROWS_PER_PARTITION

MAX_LENGTH = 4_096
N_BUCKETS = 16
TOKEN_BUDGET = 65_536
TOKENS_PER_TASK = 100_000_000


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    with_tokens: bool = False,
) -> DataFrame:
    """Split documents into token sequences and assign each one to a batch. Return one row per sequence.

    ``doc_id``, ``piece_no``, ``token_start`` and ``n_tokens`` identify the sequence's token range, and ``tokens``
    holds the token ids if ``with_tokens`` is set. ``bucket`` and ``padded_length`` give its shape. ``batch_id`` and
    ``slot`` give its position, and are both contiguous from 0. A batch holds at most ``token_budget`` tokens
    including padding, and only the last batch of a bucket can be partial.

    Every document ends with one end-of-text token, so a null or empty text yields only that token. Documents longer
    than ``max_length`` are split into several sequences, never truncated. Sequences are assigned to batches in a
    pseudo-random order determined by ``seed`` and the ids. Duplicate rows and null ids are packed like any other
    row, extra columns are ignored, and an empty input returns no rows.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and max_length must be from 1 to token_budget"
        )
    sequences = spool(_split_into_sequences(docs, tokenizer, max_length, with_tokens))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    lengths = optimal_bucket_lengths(histogram, n_buckets) or [max_length]
    batch_sizes = [token_budget // length for length in lengths]
    bucket_counts = np.zeros(len(lengths), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(lengths, list(histogram)),
        list(histogram.values()),
    )
    n_batches = [
        -(-count // batch_size)
        for count, batch_size in zip(bucket_counts.tolist(), batch_sizes)
    ]

    def lookup_by_bucket(values: Sequence[int]) -> Column:
        return F.array(*map(F.lit, values))[F.col("bucket")]

    bucket = sum(
        ((F.col("n_tokens") > length).cast("int") for length in lengths[:-1]), F.lit(0)
    )
    order_by = [F.xxhash64("doc_id", "piece_no", F.lit(seed)), "n_tokens"]
    rows_per_task = (
        max(TOKENS_PER_TASK // max_length, 1) if with_tokens else ROWS_PER_PARTITION
    )
    numbered = add_row_numbers(
        sequences.withColumn("bucket", bucket),
        ["bucket"],
        order_by,
        "position",
        rows_per_task,
    )
    row_index = F.col("position") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    return numbered.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(lengths).alias("padded_length"),
        (
            lookup_by_bucket(list(accumulate(n_batches, initial=0)))
            + integer_divide(row_index, batch_size)
        ).alias("batch_id"),
        (row_index % batch_size).cast("int").alias("slot"),
    )


def collate_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Collate the output of ``pack_sequences(..., with_tokens=True)`` into one row per training batch.

    ``input_ids`` is the padded token matrix in slot order, ``lengths`` holds the unpadded sequence lengths and
    ``doc_ids`` the source documents. Row size is bounded by the token budget.
    """
    members = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", "tokens"))
    ).alias("members")

    def pad_tokens(member: Column) -> Column:
        return F.concat(
            member["tokens"],
            F.array_repeat(F.lit(pad_id), F.col("padded_length") - member["n_tokens"]),
        )

    return (
        sequences.groupBy("batch_id", "padded_length")
        .agg(members)
        .select(
            "batch_id",
            "padded_length",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.n_tokens").alias("lengths"),
            F.transform("members", pad_tokens).alias("input_ids"),
        )
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimise padding for a sequence length histogram.

    The minimum padded token count for the ``end`` shortest lengths with ``b`` buckets is the minimum, over ``start``,
    of the cost of the ``start`` shortest lengths with ``b - 1`` buckets plus the cost of one bucket for the rest.
    The optimal ``start`` is non-decreasing in ``end``, so each DP layer is computed by divide and conquer in
    O(n log n). Ties are broken by the smallest ``start``.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = prefix_counts * np.array([0, *lengths])
    best_starts = [np.zeros_like(cost)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost, cost, starts = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    prev_cost[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                cost[end], start = totals.min(), min_start + int(totals.argmin())
                starts[end] = start
                stack += [
                    (min_end, end - 1, min_start, start),
                    (end + 1, max_end, start, max_start),
                ]
        best_starts.append(starts)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = best_starts.pop()[end]
    return bucket_lengths[::-1]


def _split_into_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int, with_tokens: bool
) -> DataFrame:
    if with_tokens:
        encoded = docs.select(
            "doc_id", apply_text_udf(tokenizer.encode, "array<int>").alias("ids")
        )
        encoded = encoded.withColumn("total", F.size("ids"))
    else:
        encoded = docs.select(
            "doc_id",
            apply_text_udf(lambda text: len(tokenizer.encode(text)), "int").alias(
                "total"
            ),
        )

    def build_sequence(start: Column, piece_no: Column) -> Column:
        n_tokens = F.least(F.col("total") - start, F.lit(max_length))
        tokens = (
            [F.slice("ids", start + 1, max_length).alias("tokens")]
            if with_tokens
            else []
        )
        return F.struct(
            piece_no.alias("piece_no"),
            start.alias("token_start"),
            n_tokens.alias("n_tokens"),
            *tokens,
        )

    starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))
    return encoded.select("doc_id", F.inline(F.transform(starts, build_sequence)))
