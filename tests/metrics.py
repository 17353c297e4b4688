"""Helpers for counting the input, output and shuffle rows of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class RowCounts:
    read: int = 0
    written: int = 0
    shuffled: int = 0


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[RowCounts]:
    """Yield row counts, populated on exit from the task metrics of the jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = RowCounts()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session the status store evicts skipped stages first; they processed no rows.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.read += stage.inputRecords()
        counts.written += stage.outputRecords()
        counts.shuffled += stage.shuffleWriteRecords()
