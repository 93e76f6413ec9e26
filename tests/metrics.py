"""Helpers for capturing query plans and Spark's input, output and shuffle metrics."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    bytes_held_to_write: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for all stages started in the block. Values are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    metrics = ExecutionMetrics()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    metrics.jobs = jvm_context.dagScheduler().nextJobId() - first_job_id
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # Skipped stages may already have been evicted from the status store.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        if stage.outputRecords():
            metrics.bytes_held_to_write += stage.peakExecutionMemory()
