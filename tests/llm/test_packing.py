"""Test bucket lengths against exhaustive search, and that batches decode to the original documents."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.packing import (
    TOKEN_BUDGET,
    collate_batches,
    optimal_bucket_lengths,
    pack_sequences,
)
from linemill.llm.tokens import Tokenizer
from tests.comparison import max_partition_fraction, collect_sorted
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENT_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def assert_valid_batches(rows: list, token_budget: int) -> None:
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    lengths = sorted({row.padded_length for row in rows})
    assert sorted(batches) == list(range(len(batches)))
    assert all(
        row.padded_length == min(length for length in lengths if length >= row.n_tokens)
        for row in rows
    )
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        (length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * length <= token_budget
        partial_batch_counts[length] += (len(batch_rows) + 1) * length <= token_budget
    assert max(partial_batch_counts.values()) <= 1


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(lengths) -> int:
        return sum(
            count * min(bound for bound in lengths if bound >= length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    min_tokens = min(
        count_padded_tokens([*bounds, max_length])
        for bounds in combinations(
            shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
        )
    )
    bucket_lengths = optimal_bucket_lengths(histogram, n_buckets)
    assert len(bucket_lengths) <= n_buckets and bucket_lengths == sorted(
        set(bucket_lengths)
    )
    assert count_padded_tokens(bucket_lengths) == min_tokens


def test_long_text_tokens_match_single_encode_call(tokenizer):
    assert tokenizer.encode(LONG_TEXT)[:-1] == tokenizer.encoding.encode_ordinary(
        LONG_TEXT
    )
    for text in ("x" * 100_000, " " * 100_000, "<|endoftext|>"):
        assert tokenizer.encoding.decode(tokenizer.encode(text)[:-1]) == text


def test_batches_decode_to_original_documents(spark, tokenizer):
    texts = [generate_text(i * i % 97, i) + " é😀" for i in range(200)]
    sequences = pack_sequences(
        documents(spark, texts), tokenizer, 64, 4, 256, with_tokens=True
    )
    rows = sequences.collect()
    assert_valid_batches(rows, 256)
    batches = {
        batch.batch_id: batch
        for batch in collate_batches(sequences, pad_id=-1).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece_no):
        batch = batches[row.batch_id]
        assert (batch.doc_ids[row.slot], batch.lengths[row.slot]) == (
            row.doc_id,
            row.n_tokens,
        )
        assert batch.input_ids[row.slot][row.n_tokens :] == [-1] * (
            row.padded_length - row.n_tokens
        )
        assert row.token_start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += batch.input_ids[row.slot][: row.n_tokens]
    assert {ids[-1] for ids in tokens_by_doc.values()} == {tokenizer.end_of_text}
    assert [
        tokenizer.encoding.decode(tokens_by_doc[doc_id][:-1]) for doc_id in range(200)
    ] == texts
    without_tokens = pack_sequences(
        documents(spark, texts).repartition(5), tokenizer, 64, 4, 256
    )
    assert collect_sorted(without_tokens) == collect_sorted(sequences.drop("tokens"))


def test_query_packs_every_token_in_sample_data(spark, sample_tables, tokenizer):
    rows = queries.packed_sequences(spark, sample_tables).collect()
    assert_valid_batches(rows, TOKEN_BUDGET)
    docs = load_corpus_table(spark, sample_tables, "documents").collect()
    n_tokens = sum(len(tokenizer.encode(doc.text)) for doc in docs)
    assert (
        sum(row.n_tokens for row in rows)
        == n_tokens
        > 0.88 * sum(row.padded_length for row in rows)
    )


def test_skewed_bucket_is_numbered_across_partitions(spark, tokenizer, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        max_partition_fraction(
            pack_sequences(documents(spark, ["same"] * 3000), tokenizer)
        )
        < 0.7
    )


def test_edge_case_rows(spark, tokenizer):
    rows = pack_sequences(make_edge_case_documents(spark), tokenizer).collect()
    assert_valid_batches(rows, TOKEN_BUDGET)
    assert sum(row.n_tokens for row in rows) == sum(
        len(tokenizer.encode(row[1] or "")) for row in EDGE_CASE_DOCUMENT_ROWS
    )
    assert Counter(row.doc_id for row in rows if row.piece_no == 0) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENT_ROWS
    )
    assert pack_sequences(make_empty_documents(spark), tokenizer).count() == 0
    with pytest.raises(ValueError, match="token_budget"):
        pack_sequences(
            make_empty_documents(spark), tokenizer, max_length=10, token_budget=9
        )
