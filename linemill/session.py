"""SparkSession setup and the settings that jobs use to size shuffles and joins."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.linemill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_KEYS_CONF = "spark.linemill.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 500_000

ROWS_PER_PARTITION = 2_000_000
# Part file numbers have five digits, so with more partitions the file names would not sort in order.
MAX_PARTITIONS = 100_000

SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "linemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_partition_count(
    spark: SparkSession, n_rows: float, rows_per_partition: int = ROWS_PER_PARTITION
) -> int:
    """Choose a partition count that fills all task slots and bounds rows per task, for shuffles AQE cannot size."""
    return min(
        max(2, get_task_slots(spark), math.ceil(n_rows / rows_per_partition)),
        MAX_PARTITIONS,
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table with a few fixed-width columns."""
    return int(spark.conf.get(BROADCAST_KEYS_CONF, str(DEFAULT_BROADCAST_KEYS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
