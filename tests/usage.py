"""Collect task metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def usage(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield a metrics object that is populated when the block exits.

    `tasks` is the task count, `shuffled_rows` is the total number of shuffle records written,
    and `most_rows` is the maximum number of shuffle records read by a single task.
    """
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    shuffle_counts = []
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 2**31 - 1)
        for task_metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if task_metrics.isDefined():
                records_read = task_metrics.get().shuffleReadMetrics().recordsRead()
                shuffle_counts.append(
                    (
                        records_read,
                        task_metrics.get().shuffleWriteMetrics().recordsWritten(),
                    )
                )
    metrics.tasks = len(shuffle_counts)
    metrics.shuffled_rows = sum(
        records_written for _, records_written in shuffle_counts
    )
    metrics.most_rows = max(records_read for records_read, _ in shuffle_counts)
