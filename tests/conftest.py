"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from linemill.session import build_session
from tests.awkward import LARGE_DATA_CONF, EDGE_CASE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        # Retry failed tasks once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # DST skips from 02:00 to 03:00 on 2025-03-09 in this zone, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("linemill tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for name, value in LARGE_DATA_CONF.items():
        configure(name, value)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def filled_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
