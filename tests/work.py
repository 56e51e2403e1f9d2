"""Test helper that collects Spark stage metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the summed stage metrics of the jobs run in the block.

    ``read``, ``shuffled`` and ``wrote`` are input, shuffle write and output record counts. ``shuffles``,
    ``results`` and ``memory`` are shuffle write size, task result size and peak execution memory, in bytes.
    """
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job in tracker.getJobIdsForGroup(group_id)
        for sid in tracker.getJobInfo(job).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )
        metrics.update(
            shuffles=stage.shuffleWriteBytes(),
            results=stage.resultSize(),
            memory=stage.peakExecutionMemory(),
        )
