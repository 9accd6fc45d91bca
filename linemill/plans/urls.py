"""Aggregation and routing of URL visit logs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.buckets import first_route
from linemill.functions.urls import url_host


def count_visits_by_host(visits: DataFrame) -> DataFrame:
    """Count visits and distinct URLs per host. Visits are pre-aggregated by URL so each URL is parsed only once."""
    url_counts = (
        visits.filter(F.col("url").isNotNull())
        .groupBy(F.trim("url").alias("url"))
        .count()
    )
    return url_counts.groupBy(url_host("url").alias("host")).agg(
        F.sum("count").alias("n_visits"), F.count("*").alias("n_urls")
    )


def route_lines(
    lines: DataFrame, column: str, rules: Iterable[tuple[str, str]], default: str
) -> DataFrame:
    """Return ``(route, <column>)`` for each non-null line, using the first matching ``(route, substring)`` rule."""
    non_null_lines = lines.filter(F.col(column).isNotNull())
    return non_null_lines.select(
        first_route(column, rules, default).alias("route"), column
    )
