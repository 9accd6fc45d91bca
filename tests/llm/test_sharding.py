"""Test weighted shard assignment, minimal data movement on rebalancing, and exactly-once shard output."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linemill.llm import queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparison import assert_same_rows, max_partition_fraction, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_DOCUMENT_ROWS,
    assert_passed_through,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)

N_KEYS = 60_000
SHARD_TREE = ShardTree.regular(24)


def moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> list:
    placements = spark.range(N_KEYS).select(
        old_tree.place("id").alias("old"), new_tree.place("id").alias("new")
    )
    return placements.filter(F.col("old") != F.col("new")).collect()


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        [
            Shard(0, 0, 0),
            Shard(0, 0, 1, 3),
            Shard(0, 1, 2, 0.5),
            Shard(7, 0, 3, 5.5),
            Shard(8, 0, 4, 0),
        ]
    )
    counts = dict(
        spark.range(N_KEYS).groupBy(tree.place("id")["shard"]).count().collect()
    )
    assert counts == pytest.approx({0: 6_000, 1: 18_000, 2: 3_000, 3: 33_000}, rel=0.06)


@pytest.mark.parametrize("n_shards", [1, 13, 24])
def test_adding_a_shard_moves_only_its_share_of_rows(spark, n_shards):
    tree = ShardTree.regular(n_shards)
    moved_rows = moves(spark, tree, tree.grown())
    assert {row.new.shard for row in moved_rows} == {n_shards}
    assert len(moved_rows) == pytest.approx(N_KEYS / (n_shards + 1), rel=0.08)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    reweighted_path = (1, 2, 9)
    moved_rows = moves(spark, SHARD_TREE, SHARD_TREE.reweighted(9, 2.0))
    assert moved_rows
    for row in moved_rows:
        level = next(level for level in range(3) if row.old[level] != row.new[level])
        assert tuple(row.new)[: level + 1] == reweighted_path[: level + 1]


def test_rebalancing_within_a_rack_does_not_affect_other_racks(spark):
    moved_rows = moves(
        spark, SHARD_TREE, SHARD_TREE.reweighted(8, 0.0).reweighted(9, 2.0)
    )
    assert {(row.old.rack, row.new.rack) for row in moved_rows} == {(2, 2)}
    assert all(row.old.shard == 8 or row.new.shard == 9 for row in moved_rows)


def test_duplicate_keys_share_a_shard_and_are_numbered_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(spark, ["same"] * 3000)
    assigned = assign_shards(docs, SHARD_TREE, key="text", rows_per_file=300)
    rows = assigned.collect()
    assert (
        len({row.shard for row in rows}) == 1 and max_partition_fraction(assigned) < 0.2
    )
    assert_contiguous_slots(rows)
    assert collect_sorted(
        assign_shards(docs.repartition(5), SHARD_TREE, key="text")
    ) == collect_sorted(assigned)


def test_manifest_describes_every_sample_document(spark, sample_tables):
    rows = queries.shard_manifest(spark, sample_tables).collect()
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in load_corpus_table(spark, sample_tables, "documents").collect()
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert_contiguous_slots(rows)
    assert set(Counter(row.shard for row in rows)) == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert SHARD_TREE.grown() == ShardTree.regular(25)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = make_edge_case_documents(spark).withColumn("Shard", F.lit("replaced"))
    rows = assert_passed_through(write_shards(docs, SHARD_TREE, f"{tmp_path}/shards"))
    assert_same_rows([row[:5] for row in rows], EDGE_CASE_DOCUMENT_ROWS)
    assert_contiguous_slots(rows)
    assert all(
        (
            tmp_path / f"shards/region={row.region}/rack={row.rack}/shard={row.shard}"
        ).is_dir()
        for row in rows
    )
    assert (
        write_shards(
            make_empty_documents(spark), SHARD_TREE, f"{tmp_path}/none"
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_shards(docs, SHARD_TREE, f"{tmp_path}/shards")


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 1, 1)]],
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
