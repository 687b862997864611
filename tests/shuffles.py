"""Collect shuffle read and write metrics for Spark jobs."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows_written: int
    rows_read: int
    bytes_written: int


def measure_shuffle(spark: SparkSession, action: Callable[[], Any]) -> ShuffleMetrics:
    """Run ``action`` and return the total shuffle metrics of all jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = list(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleReadRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )
