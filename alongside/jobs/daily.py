"""The production pipeline: encounter detection followed by merging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from alongside.days import ALL_TIME, DateRange
from alongside.jobs.detect import DetectJob
from alongside.jobs.merge import MergeJob
from alongside.sources.table import MonthlyTable


def detect_and_merge(
    spark: SparkSession,
    detect_job: DetectJob,
    merge_job: MergeJob,
    days: DateRange = ALL_TIME,
) -> MonthlyTable:
    """Overwrite the raw encounters for `days`, then merge the raw table through the end of that range.

    The merge starts only after detection succeeds. Both stages are idempotent, so the whole call can be
    retried after a failure at any point.
    """
    if merge_job.raw != detect_job.target:
        raise ValueError(
            f"the merge reads {merge_job.raw}, but detection writes {detect_job.target}"
        )
    detect_job.run(spark, days)
    return merge_job.run(spark, DateRange(last=days.last))


def run_day(
    spark: SparkSession, detect_job: DetectJob, merge_job: MergeJob, day: date
) -> MonthlyTable:
    """Run the pipeline for one day. Raw encounters for later days are preserved but not merged."""
    return detect_and_merge(spark, detect_job, merge_job, DateRange.single(day))
