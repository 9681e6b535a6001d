"""Simulate executor loss in a local session by dropping shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job observed mid-stage. Yield the ids of retried stages."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = Event()
    faulted_job_ids = set()
    retried_stage_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            active_job_ids = set(tracker.getActiveJobsIds())
            stages = [
                stage
                for stage in map(tracker.getStageInfo, tracker.getActiveStageIds())
                if stage
            ]
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            if active_job_ids - faulted_job_ids and any(
                0 < stage.numCompletedTasks < stage.numTasks for stage in stages
            ):
                faulted_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()
