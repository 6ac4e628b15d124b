"""Fault injection helpers that simulate executor loss in a local session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tests.support import override_conf

# With more tasks than cores, some of a stage's tasks have yet to fetch their input when it is lost.
_MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 9,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _inject_shuffle_loss(spark: SparkSession, done: Event) -> set[int]:
    """Unregister all shuffle output, at most once per job, until ``done`` is set. Return the affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    while not done.wait(0.005):
        active_job_ids = set(status_tracker.getActiveJobsIds())
        if active_job_ids and not active_job_ids & affected_job_ids:
            map_output_tracker.removeOutputsOnHost(
                spark._jsc.sc().env().blockManager().blockManagerId().host()
            )
            affected_job_ids |= active_job_ids | set(status_tracker.getActiveJobsIds())
    return affected_job_ids


def collect_with_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> Counter:
    """Collect the rows of ``job`` while injecting shuffle loss, and assert that at least one stage was retried."""
    done = Event()
    status_tracker = spark.sparkContext.statusTracker()
    with override_conf(spark, _MULTI_PARTITION_CONF), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(_inject_shuffle_loss, spark, done)
        try:
            row_counts = collect_row_counts(job())
        finally:
            done.set()
    stage_ids = [
        stage_id
        for info in map(status_tracker.getJobInfo, injection_future.result())
        if info
        for stage_id in info.stageIds
    ]
    assert any(
        info.currentAttemptId > 0
        for info in map(status_tracker.getStageInfo, stage_ids)
        if info
    )
    return row_counts


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(repr, df.collect()))
