"""Shuffle metrics for Spark jobs."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total shuffle records written across all of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = (sid for sid in stage_ids if tracker.getStageInfo(sid))
    return sum(
        scala_sc.statusStore().lastStageAttempt(sid).shuffleWriteRecords()
        for sid in tracked_ids
    )
