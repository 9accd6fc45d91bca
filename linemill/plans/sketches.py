"""Approximate traffic statistics from mergeable sketches. Raw records are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.times import day_of
from linemill.plans.traffic import region_bucket
from linemill.plans.usage import timed

DAILY_SKETCH_SCHEMA = "log_day date, n_records bigint, phones binary"

# A theta sketch with 2**14 entries is exact up to that many distinct phones, with a 0.8% standard error above that.
THETA_LG_NOM_ENTRIES = 14
# A KLL sketch is exact up to k records, with a rank error of about 0.04% above that.
KLL_K = 8192
SKETCH_MERGE_BUCKETS = 512


def build_daily_phone_sketches(records: DataFrame) -> DataFrame:
    """Compute each day's record count and a theta sketch of its distinct ``phones``.

    A theta sketch retains the smallest hashes, so unlike HyperLogLog its estimate is independent of
    input order. Phones are hashed first because the sketch ignores empty strings.
    """
    return (
        timed(records)
        .groupBy(day_of("logged_at").alias("log_day"), _merge_bucket())
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg(F.xxhash64("phone"), THETA_LG_NOM_ENTRIES).alias("part"),
        )
        .groupBy("log_day")
        .agg(
            F.sum("n").alias("n_records"),
            F.theta_union_agg("part", THETA_LG_NOM_ENTRIES).alias("phones"),
        )
    )


def active_phones(sketches: DataFrame) -> DataFrame:
    """Estimate distinct phones per day and per trailing seven-day window from daily sketches."""
    is_current_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("log_day", "days_later").alias("log_day"))
        .agg(
            F.max(F.when(is_current_day, F.col("n_records"))).alias("n_records"),
            F.max(F.when(is_current_day, F.theta_sketch_estimate("phones"))).alias(
                "est_day_phones"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("phones", THETA_LG_NOM_ENTRIES)
            ).alias("est_week_phones"),
        )
        .filter(F.col("n_records").isNotNull())
    )


def estimate_flow_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``sum_flow`` per region bucket, returned as ``est_flow``."""
    ranks = F.lit([pct / 100 for pct in percentiles])
    return (
        records.groupBy(region_bucket().alias("bucket"), _merge_bucket())
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("sum_flow", KLL_K).alias("part"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("n_records"),
            F.kll_merge_agg_bigint("part", KLL_K).alias("sizes"),
        )
        .select(
            "*",
            F.posexplode(F.kll_sketch_get_quantile_bigint("sizes", ranks)).alias(
                "index", "est_flow"
            ),
        )
        .select(
            "bucket",
            F.get(F.lit(list(percentiles)), "index").alias("pct"),
            "n_records",
            "est_flow",
        )
    )


def _merge_bucket() -> Column:
    """Return the first-stage grouping key, so that no single task merges the sketches of every input partition."""
    return (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane")
