"""Time-based queries on ``traffic_log``."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.traffic import estimate_active_phones, store_daily_sketches
from linemill.plans import usage
from linemill.plans.sketches import estimate_flow_quantiles
from linemill.plans.traffic import parse_traffic, parse_regional_records
from linemill.queries.traffic import RECORDS_SQL, REGIONAL_RECORDS_SQL
from linemill.scratch import new_scratch_path
from linemill.sources.tables import load_table

TIMESTAMPED_RECORDS_SQL = f"SELECT * FROM ({RECORDS_SQL}) WHERE logged_at IS NOT NULL"

DAILY_ROLLUP_SQL = f"""
    SELECT coalesce(day, 'all') AS log_day, coalesce(bucket, -1) AS bucket,
           count(*) AS n_records, count(DISTINCT phone) AS n_phones,
           CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
    FROM (SELECT *, coalesce(strftime(logged_at, '%Y-%m-%d'), 'unknown') AS day FROM ({REGIONAL_RECORDS_SQL}))
    GROUP BY ROLLUP (day, bucket) HAVING count(*) > 0
"""


def traffic_daily_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up traffic and active phones by day and regional bucket, with daily subtotals and a grand total."""
    return usage.daily_rollup(parse_regional_records(_load_traffic_log(spark, tables)))


SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY phone ORDER BY logged_at) AS gap
        FROM ({TIMESTAMPED_RECORDS_SQL})),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY phone ORDER BY logged_at) AS n
        FROM gaps)
    SELECT phone, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_records,
           CAST(sum(sum_flow) AS BIGINT) AS sum_flow
    FROM numbered GROUP BY phone, n
"""


def traffic_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each phone's records, ending a session after more than 30 minutes of inactivity."""
    return usage.sessions(
        parse_traffic(_load_traffic_log(spark, tables)), gap_minutes=30
    )


RUNNING_USAGE_SQL = f"""
    SELECT file_name, line_no, phone, sum_flow,
           CAST(sum(sum_flow) OVER (PARTITION BY phone, date_trunc('month', logged_at)
                                    ORDER BY logged_at, file_name, line_no) AS BIGINT) AS running_flow
    FROM ({TIMESTAMPED_RECORDS_SQL})
"""


def traffic_running_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record with its phone's month-to-date running total."""
    return usage.running_usage(parse_traffic(_load_traffic_log(spark, tables)))


DAILY_SPIKES_SQL = f"""
    SELECT *, CAST(count(*) OVER week_before AS INT) AS prior_days,
           CAST(sum(sum_flow) OVER week_before AS BIGINT) AS prior_flow
    FROM (SELECT phone, CAST(logged_at AS DATE) AS log_day, CAST(sum(sum_flow) AS BIGINT) AS sum_flow
          FROM ({TIMESTAMPED_RECORDS_SQL}) GROUP BY ALL)
    WINDOW week_before AS (PARTITION BY phone ORDER BY log_day
                           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY prior_days >= 3 AND sum_flow::HUGEINT * prior_days > 5 * prior_flow::HUGEINT
"""


def traffic_daily_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the days on which a phone's usage exceeded five times its daily mean over the previous seven days."""
    return usage.daily_spikes(parse_traffic(_load_traffic_log(spark, tables)))


def approx_active_phones(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily and seven-day active phones from stored daily sketches."""
    sketches_path = new_scratch_path(spark, "daily-sketches")
    store_daily_sketches(parse_traffic(_load_traffic_log(spark, tables)), sketches_path)
    return estimate_active_phones(spark, sketches_path)


def approx_traffic_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of traffic per record in each regional bucket."""
    return estimate_flow_quantiles(
        parse_regional_records(_load_traffic_log(spark, tables))
    )


def _load_traffic_log(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "traffic_log")
