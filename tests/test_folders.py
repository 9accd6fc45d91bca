"""Tests for atomic outputs, versioned tables and the shared scratch directory."""

import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from linemill.scratch import new_scratch_path, get_shared_folder
from linemill.sources.folders import is_complete, make_folder, atomic_output_folder
from tests.files import read_tree, write_tree


def test_output_is_visible_only_after_commit(spark, tmp_path):
    output_path = str(tmp_path / "deep/out")
    with atomic_output_folder(spark, output_path) as staging_path:
        spark.range(3).write.parquet(staging_path)
        assert not os.path.exists(output_path)
    assert is_complete(spark, output_path)
    assert spark.read.parquet(output_path).count() == 3


def test_failed_run_removes_staging_directory(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), atomic_output_folder(
        spark, str(tmp_path / "out")
    ) as staging_path:
        make_folder(spark, staging_path)
        raise KeyboardInterrupt
    assert not os.listdir(tmp_path)


def test_concurrently_created_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError), atomic_output_folder(
        spark, str(tmp_path / "out")
    ):
        write_tree(tmp_path, {"out/theirs": "x"})
    assert read_tree(tmp_path) == {"out/theirs": b"x"}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "x")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def mock_session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": configured_dir,
        }
    )
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoints("yarn", None))
    session = mock_session_without_checkpoints("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    ("current", "n_changes"), [("file:/elsewhere/1", 1), ("hdfs://nn/shared/1", 0)]
)
def test_config_overrides_existing_checkpoint_dir(current, n_changes):
    session = mock_session_without_checkpoints("yarn", "hdfs:///shared/")
    session.sparkContext.getCheckpointDir.return_value = current
    get_shared_folder(session)
    assert session.sparkContext.setCheckpointDir.call_count == n_changes


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_checkpoints("local[2]", None)
    get_shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
