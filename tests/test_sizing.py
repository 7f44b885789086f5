"""Test that inputs above the per-task size target get more partitions without changing results."""

import pytest
from pyspark.sql import SparkSession

from macroloom.jobs import JOBS
from macroloom.operators import sizing
from tests.tables import write_tables, make_version

TASK_COUNT = 11


def get_stage_task_counts(spark: SparkSession, job_group: str) -> set[int]:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return {stage.numTasks for stage in stages if stage}


def test_partition_count_scales_for_backfill_among_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 50_000)
    monkeypatch.setattr(sizing, "_MOST_TASKS", TASK_COUNT)
    batches = [
        [make_version(-n, "DAILY", f"2024-01-{n:02}", n, "2024-02-01")]
        for n in range(1, 21)
    ]
    batches[1] = [
        make_version(n, f"S{n}", "2020-01-01", n, "2020-02-01") for n in range(20_000)
    ]
    for rows in batches:
        data_dir = write_tables(tmp_path, observations=rows)
    resampled_df = JOBS["resample_calendar"](spark, data_dir)
    assert resampled_df.rdd.getNumPartitions() == TASK_COUNT
    assert resampled_df.count() == 4 * 20_001
