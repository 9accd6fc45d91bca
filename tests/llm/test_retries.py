"""Test that results are unchanged when tasks fail midway and emit rows in a different order on retry."""

from linemill.llm.near_duplicates import find_duplicate_clusters
from linemill.llm.packing import pack_sequences
from linemill.llm.sharding import ShardTree, assign_shards
from linemill.llm.tokens import Tokenizer
from tests.comparison import collect_sorted
from tests.llm.texts import documents, replace_words, generate_text
from tests.test_retries import inject_task_failures

TEXTS = [replace_words(generate_text(150, i % 20), i // 40, i) for i in range(60)]


def test_duplicate_clusters_are_deterministic_under_retries(spark):
    clusters = find_duplicate_clusters(inject_task_failures(documents(spark, TEXTS)))
    assert collect_sorted(clusters) == [
        (doc_id, doc_id % 20, 3, doc_id < 20) for doc_id in range(60)
    ]


def test_batch_and_shard_slots_are_deterministic_under_retries(spark):
    docs = documents(spark, TEXTS)
    tokenizer = Tokenizer.load()
    tree = ShardTree.regular(3)
    assert collect_sorted(
        pack_sequences(inject_task_failures(docs), tokenizer)
    ) == collect_sorted(pack_sequences(docs, tokenizer))
    assert collect_sorted(
        assign_shards(inject_task_failures(docs), tree)
    ) == collect_sorted(assign_shards(docs, tree))
