"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random

import pytest
from linemill.queries.traffic import LOG_QUALITY_SQL, REGIONAL_SUMMARY_SQL
from linemill.queries.urls import DEFAULT_ROUTE, ROUTED_URLS_SQL, ROUTES
from linemill.queries.words import WORD_COUNT_SQL
from linemill.sources.tables import stream_table
from linemill.streaming import text
from linemill.streaming.sinks import CHECKPOINT_FOLDER, STATE_STORE_SETTING, await_all
from tests.awkward import EDGE_CASE_ROWS, write_table
from tests.comparison import assert_matches_sql


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def feed(spark, tmp_path, configure):
    """Return a function that streams a table's rows in random order from three files.

    It deletes the second micro-batch's commit before restarting, to simulate a stop just before that commit.
    """
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_restart(table_name, start_queries):
        rows = random.Random(0).sample(
            EDGE_CASE_ROWS[table_name], len(EDGE_CASE_ROWS[table_name])
        )
        for i in range(2):
            write_table(
                tmp_path / f"{table_name}.parquet/{i}.parquet", table_name, rows[i::3]
            )
        await_all(
            *start_queries(
                stream_table(spark, str(tmp_path), table_name, max_bytes_per_batch=1)
            )
        )
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "table" / CHECKPOINT_FOLDER / "commits" / commit_file).unlink()
        write_table(
            tmp_path / f"{table_name}.parquet/2.parquet", table_name, rows[2::3]
        )
        await_all(
            *start_queries(
                stream_table(spark, str(tmp_path), table_name, max_bytes_per_batch=1)
            )
        )

    return run_with_restart


def test_word_count_stream_matches_batch(spark, feed, path, awkward_tables):
    feed("text_lines", lambda lines: [text.start_word_count_stream(lines, path)])
    assert_matches_sql(
        text.word_count_table(spark, path).read(), WORD_COUNT_SQL, awkward_tables
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_route_stream_matches_batch(spark, feed, path, awkward_tables):
    feed(
        "url_log",
        lambda urls: [text.route_stream(urls, path, ROUTES, DEFAULT_ROUTE, "url")],
    )
    routed = text.read_routed(spark, path).selectExpr("route", "line AS url")
    assert_matches_sql(routed, ROUTED_URLS_SQL, awkward_tables)
