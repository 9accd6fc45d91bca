"""Streaming word counts and routing of text and URL lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linemill.plans.urls import route_lines
from linemill.plans.words import COUNTS_SCHEMA, word_count
from linemill.sources.sinks import to_tsv_lines
from linemill.sources.text import read_lines
from linemill.sources.tsv import extract_partition_value
from linemill.sources.versions import UpsertTable, Versions
from linemill.streaming.sinks import append_stream, upsert_stream


def word_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that ``start_word_count_stream`` maintains."""
    return UpsertTable(Versions(spark, path), COUNTS_SCHEMA, ("word",))


def start_word_count_stream(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains a running count for each word."""
    return upsert_stream(
        word_count(lines), word_count_table(lines.sparkSession, path), interval
    )


def route_stream(
    lines: DataFrame,
    path: str,
    rules: Iterable[tuple[str, str]],
    default: str,
    column: str = "line",
    interval: str | None = None,
) -> StreamingQuery:
    """Append each line as text to the ``route=<name>`` partition of the first matching rule."""
    routed = to_tsv_lines(route_lines(lines, column, rules, default), keep=["route"])
    return append_stream(routed, path, "text", interval, partition_by=["route"])


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(line, route)`` for every line that ``route_stream`` has committed."""
    return read_lines(spark, path).select(
        "line", extract_partition_value("route string")
    )
