"""Tests of reports on small inputs against hand-computed expected results."""

import math
from datetime import datetime

from linemill.graph.propagation import communities, pagerank
from linemill.plans import storage
from linemill.plans.index import TERM_COUNTS_SCHEMA, extract_file_keywords
from linemill.plans.words import find_phrase
from linemill.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, collect_sorted
from tests.test_graph import make_edges_df

RECORDS_SCHEMA = (
    "file_name string, line_no bigint, phone string, logged_at timestamp_ntz, "
    "up_flow bigint, down_flow bigint, sum_flow bigint"
)


def at(day, hour=0, minute=0, second=0, month=3):
    return datetime(2025, month, day, hour, minute, second)


def make_records_df(spark, *events):
    """Build traffic records from ``(phone, logged_at, total_bytes)`` tuples, each with an ``up_flow`` of one byte."""
    rows = [
        ("f", line_no, phone, time, 1, size - 1, size)
        for line_no, (phone, time, size) in enumerate(events)
    ]
    return spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1)


def test_pagerank_after_two_iterations(spark):
    # Both start at 0.5. Each iteration, a gets 0.25 from teleportation plus a quarter of b's score,
    # because b is a dangling node whose score is redistributed over all nodes.
    scores = pagerank(make_edges_df(spark, {("a", "b")}), iterations=2, damping=0.5)
    assert_same_rows(scores.collect(), [("a", 0.40625), ("b", 0.59375)])


def test_bridged_triangles_form_two_communities(spark):
    edges = {
        ("a", "b"),
        ("b", "z"),
        ("z", "a"),
        ("c", "d"),
        ("d", "y"),
        ("y", "c"),
        ("y", "z"),
    }
    actual = communities(make_edges_df(spark, edges), iterations=3)
    assert collect_sorted(actual) == [
        (person, "a" if person in "abz" else "c", 3) for person in "abcdyz"
    ]


def test_word_in_every_file_has_zero_tf_idf(spark):
    counts = spark.createDataFrame(
        [("the", "a", 9), ("the", "b", 1), ("cat", "a", 2)], TERM_COUNTS_SCHEMA
    )
    expected = [
        ("a", 1, "cat", 2, 1, 2 * math.log(2)),
        ("a", 2, "the", 9, 2, 0.0),
        ("b", 1, "the", 1, 2, 0.0),
    ]
    assert_same_rows(extract_file_keywords(counts).collect(), expected)


def test_find_phrase_allows_overlaps_and_matches_whole_words_only(spark):
    lines = spark.createDataFrame(
        [(1, " a  a a b"), (2, "aa a"), (3, None)], "line_no int, line string"
    )
    assert collect_sorted(find_phrase(lines, ["a", "a"])) == [(1, 1), (1, 2)]


def test_storage_reports(spark):
    rows = [
        ("/d/small", "rw", "ann", "g", 3, at(1), 2, 10, [(0, 3, ["h1", "h2"])]),
        ("/d/empty", "rw", None, "g", 0, at(3), 2, 10, None),
        (
            "/d/e/big",
            "rw",
            "ann",
            "g",
            14,
            at(2),
            3,
            10,
            [(0, 10, ["h1", "h2", "h3"]), (10, 4, ["h1"])],
        ),
    ]
    listing = spark.createDataFrame(rows, SCHEMAS["file_listing"]).coalesce(1)
    assert collect_sorted(storage.directory_usage(listing)) == [
        ("/", 0, 3, 17, 48, at(3)),
        ("/d", 1, 3, 17, 48, at(3)),
        ("/d/e", 2, 1, 14, 42, at(2)),
    ]
    assert collect_sorted(storage.small_file_report(listing)) == [
        ("/d", 2, 2, 3, 450, 1)
    ]
    assert collect_sorted(storage.storage_by_owner(listing)) == [
        ("ann", "g", 2, 17, 48, "/d/e/big"),
        ("unknown", "g", 1, 0, 0, "/d/empty"),
    ]
    hosts = storage.block_host_report(listing)
    assert collect_sorted(hosts) == [
        ("h1", 3, 17, 1, 1),
        ("h2", 2, 13, 0, 0),
        ("h3", 1, 10, 0, 0),
    ]
