"""Queries on ``url_log``."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.datasets import write_routed
from linemill.plans.urls import count_visits_by_host
from linemill.scratch import new_scratch_path
from linemill.sources.tables import load_table
from linemill.sources.tsv import read_output

# (route, URL substring) pairs, evaluated in order.
ROUTES = (("shop", "shop"), ("news", "news"))
DEFAULT_ROUTE = "other"

HOST_COUNTS_SQL = """
    SELECT url.regexp_replace('^[A-Za-z]+://', '').regexp_replace('[/?#].*', '')
              .regexp_replace('.*@', '').regexp_replace(':[0-9]+$', '')
              .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           count(*) AS n_visits, count(DISTINCT url) AS n_urls
    FROM (SELECT trim(url, ' ') AS url FROM url_log WHERE url IS NOT NULL) GROUP BY host
"""


def url_host_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count visits and distinct URLs per host."""
    return count_visits_by_host(load_table(spark, tables, "url_log"))


ROUTED_URLS_SQL = """
    SELECT CASE WHEN contains(url, 'shop') THEN 'shop' WHEN contains(url, 'news') THEN 'news' ELSE 'other' END
               AS route,
           url
    FROM url_log WHERE url IS NOT NULL
"""


def routed_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write each URL to the partition of its first matching route and read the output back."""
    output_path = new_scratch_path(spark, "routes")
    write_routed(
        load_table(spark, tables, "url_log"),
        output_path,
        ROUTES,
        DEFAULT_ROUTE,
        column="url",
    )
    return read_output(
        spark, output_path, "url string", partition="route string"
    ).select("route", "url")
