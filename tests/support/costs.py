"""Helpers for collecting shuffle and memory metrics from Spark stages."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Total shuffled rows, plus per-task maximums of memory bytes and shuffle rows read/written."""

    shuffled_rows: int = 0
    task_memory: int = 0
    task_rows: int = 0
    task_sent_rows: int = 0


@contextmanager
def costs_of_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for all stages run in the block. The result is populated on exit."""
    metrics = ExecutionMetrics()
    start_stage_id = _get_next_stage_id(spark)
    yield metrics
    end_stage_id = _get_next_stage_id(spark)
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    quantiles = gateway.new_array(gateway.jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in range(start_stage_id, end_stage_id):
        if (summary := store.taskSummary(stage_id, 0, quantiles)).isDefined():
            peak_memory = summary.get().peakExecutionMemory().head()
            rows_read = summary.get().shuffleReadMetrics().readRecords().head()
            rows_written = summary.get().shuffleWriteMetrics().writeRecords().head()
            metrics.shuffled_rows += store.lastStageAttempt(
                stage_id
            ).shuffleWriteRecords()
            metrics.task_memory = max(metrics.task_memory, int(peak_memory))
            metrics.task_rows = max(metrics.task_rows, int(rows_read))
            metrics.task_sent_rows = max(metrics.task_sent_rows, int(rows_written))


def _get_next_stage_id(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().nextStageId()
