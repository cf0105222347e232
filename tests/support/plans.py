"""Helpers for inspecting physical plans and shuffle metrics."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list filled on exit with the physical plans executed in the block, including writes."""

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= last_id:
            break
        plans.append(execution.physicalPlanDescription())


def capture_shuffle_reads(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list filled on exit with the shuffle read record count of each task in the block."""
    return _capture_task_metric(
        spark, lambda metrics: metrics.shuffleReadMetrics().recordsRead()
    )


def capture_shuffle_writes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list filled on exit with the shuffle write record count of each task in the block."""
    return _capture_task_metric(
        spark, lambda metrics: metrics.shuffleWriteMetrics().recordsWritten()
    )


@contextmanager
def _capture_task_metric(
    spark: SparkSession, figure: Callable[..., int]
) -> Iterator[list[int]]:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    counts, tag = [], uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield counts
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = context.statusStore().taskList(stage_id, 0, 2**31 - 1)
        metrics = (tasks.apply(index).taskMetrics() for index in range(tasks.size()))
        counts += (figure(m.get()) for m in metrics if m.isDefined())
