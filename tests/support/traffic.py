"""Capture Spark shuffle and task memory metrics for a block of test code."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_task_memory: int = 0


@contextmanager
def capture_execution_metrics(spark):
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            memory_per_task = stage.peakExecutionMemory() // info.numCompletedTasks
            metrics.most_task_memory = max(metrics.most_task_memory, memory_per_task)
