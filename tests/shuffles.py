"""Test helper for measuring shuffle write records."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write records of its Spark jobs, including checkpoint jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
