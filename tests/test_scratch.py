"""Tests that releasing spooled intermediate tables deletes them and leaves other data intact."""

from pathlib import Path
from urllib.parse import urlsplit

from linemill.graph.components import connected_components
from linemill.scratch import release_spools, get_shared_folder, spool, track_spools
from tests.test_graph import make_edges_df, make_chain_edges


def list_spool_paths(spark):
    return set(Path(urlsplit(get_shared_folder(spark)).path).glob("spool-*"))


def test_release_spools_removes_only_spooled_tables(spark, tmp_path):
    paths_before = list_spool_paths(spark)
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    spooled_df = spool(source_df)
    release_spools(source_df, spooled_df.select("id"))
    assert spooled_df.count() == source_df.count() == 3
    release_spools(spooled_df, spooled_df)
    assert list_spool_paths(spark) == paths_before


def test_track_spools_records_only_spools_created_in_context(spark):
    existing_df = spool(spark.range(2))
    paths_before = list_spool_paths(spark)
    with track_spools() as tracked_spools:
        spool(spool(existing_df).limit(1))
    release_spools(*tracked_spools)
    assert len(tracked_spools) == 2 and list_spool_paths(spark) == paths_before


def test_connected_components_cleans_up_spools(spark, as_if_large):
    paths_before = list_spool_paths(spark)
    assert {
        row.n_members
        for row in connected_components(
            make_edges_df(spark, make_chain_edges("c", 20))
        ).collect()
    } == {20}
    assert list_spool_paths(spark) == paths_before
