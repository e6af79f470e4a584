"""Merge and sessionize overlapping or nearly adjacent intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.times import micros_between, period_index
from alongside.sources.scratch import materialize


def with_span_id(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    gap: int | Column,
) -> DataFrame:
    """Add a `span` id that increments when an interval starts at least `gap` after all earlier ones ended.

    All rows for a key are processed in one task, so their count must be bounded. `with_sessions` has no such limit.
    """
    window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("span_start", start)
        .withColumn("opens", F.col("span_start") - max_previous_end >= gap)
        .withColumn("span", F.count_if("opens").over(window))
        .drop("span_start", "opens")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int | Column = 1
) -> DataFrame:
    """Merge each key's intervals into disjoint (start_time, end_time) intervals.

    Intervals less than `gap` microseconds apart are also merged. Shuffles one row per key and start time.
    """
    longest_per_start = intervals.groupBy(*keys, "start_time").agg(
        F.max("end_time").alias("end_time")
    )
    return (
        with_span_id(
            longest_per_start,
            keys,
            F.unix_micros("start_time"),
            F.unix_micros("end_time"),
            gap,
        )
        .groupBy(*keys, "span")
        .agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
        )
        .drop("span")
    )


def with_sessions_single_shuffle(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add a `session` id with the same grouping as `with_sessions`. The result is partitioned by key.

    Needs only one shuffle, but all rows for a key are processed in one task, so their count must be bounded.
    """
    window = Window.partitionBy(*keys).orderBy("bin")
    min_start_in_bin = F.min("start_time").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    max_previous_end = F.max("end_time").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("bin", period_index("start_time", max(gap, 1)))
        .withColumn("opens", micros_between(max_previous_end, min_start_in_bin) >= gap)
        .withColumn("session", F.count_if("opens").over(window))
        .dropna(subset=[*keys, "bin"])
        .drop("bin", "opens")
    )


def with_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> tuple[DataFrame, int]:
    """Return the intervals with `session` and `session_rows` added, and the row count of the largest session.

    A gap of at least `gap` microseconds between a key's intervals ends a session. Intervals starting in the
    same time bin of that width always share a session, so sessions are computed from one aggregated row per
    key and bin. This avoids sorting all rows of a hot key in a single task.
    """
    binned = intervals.withColumn("bin", period_index("start_time", max(gap, 1)))
    bin_stats = binned.groupBy(*keys, "bin").agg(
        F.min("start_time").alias("first"),
        F.max("end_time").alias("last"),
        F.count("*").alias("rows"),
    )
    session_rows = (
        F.sum("rows").over(Window.partitionBy(*keys, "span")).alias("session_rows")
    )
    spans = with_span_id(
        bin_stats, keys, F.unix_micros("first"), F.unix_micros("last"), gap
    )
    sessions = materialize(
        spans.select(*keys, "bin", F.col("span").alias("session"), session_rows)
    )
    largest_session_rows = sessions.agg(F.max("session_rows")).first()[0] or 0
    return binned.join(sessions, [*keys, "bin"]).drop("bin"), largest_session_rows
