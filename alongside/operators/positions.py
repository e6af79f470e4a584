"""Aggregate raw position *reports* into *fixes*: one position per segment and timestamp."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import valid_coordinates
from alongside.functions.times import HOUR, period_index, truncate_to_millisecond
from alongside.operators.medians import medians_by, median_of_sorted
from alongside.operators.ordered import HOUR_KEYS, with_hour
from alongside.operators.skew import find_hot_keys
from alongside.sources.scratch import materialize

# At or below this speed a vessel is considered stationary, so a report needs no course.
STATIONARY_KNOTS = 0.35
# Sentinel value that a transmitter sends when speed is unavailable.
SPEED_NOT_AVAILABLE = 102.3
# A leg with a higher implied speed indicates a position outlier rather than real movement.
MAX_PLAUSIBLE_KNOTS = 50
# No working transmitter sends this many reports in a day, but a stuck clock or a looping relay can.
HOT_KEY_REPORTS = 200_000
# Maximum number of hot segment-day keys to broadcast. Larger sets are materialized and joined.
MAX_BROADCAST_FLOODS = 100_000

# The timestamp comes first because Spark's sorts resolve most comparisons on the first key alone.
_INSTANT_KEYS = ["ts", "seg_id", *HOUR_KEYS]
_SEGMENT_DAY_KEYS = ["seg_id", "day"]
_READING_COLUMNS = ["lat", "lon", "speed", "course"]
_COURSE_COMPONENTS = {"east": F.sin, "north": F.cos}
_MEASURE_COLUMNS = ["lat", "lon", "speed", *_COURSE_COMPONENTS]


def filter_usable_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have a segment id, a timestamp and valid coordinates.

    Timestamps are truncated to the millisecond, and non-finite speeds and courses become null.
    """
    is_usable = (
        F.col("seg_id").isNotNull() & F.col("ts").isNotNull() & valid_coordinates()
    )
    return reports.filter(is_usable).withColumns(
        {
            "ts": truncate_to_millisecond("ts"),
            "speed": _finite_or_null("speed"),
            "course": _finite_or_null("course"),
        }
    )


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that `filter_usable_reports` drops, unchanged except for an added `reason` column."""
    reason = (
        F.when(F.col("seg_id").isNull(), "no_segment")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "no_position")
        .when(~valid_coordinates(), "position_out_of_range")
    )
    return reports.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def known_speed() -> Column:
    """Return the speed, or null for the "not available" sentinel. Detection uses the sentinel as is; models must not."""
    return F.when(F.abs("speed") < SPEED_NOT_AVAILABLE, F.col("speed"))


def to_fixes(reports: DataFrame, flood: int = HOT_KEY_REPORTS) -> DataFrame:
    """Aggregate usable reports into one fix per segment and timestamp, using medians.

    Returns seg_id, day, hour, ts, lat, lon, speed and course_rad. `course_rad` is the direction of the
    (median cosine, median sine) vector. A timestamp yields no fix if it has no speed, or if it has no course
    while the vessel is moving.

    Data is partitioned by segment and day. Hot segment-days, estimated from a small sample to exceed about
    `flood` reports, are partitioned by timestamp instead, and even a single timestamp of that size is never
    collected in one task. Sampling affects only the execution plan, not the result.
    """
    return map_fixes(reports, lambda fixes: fixes, flood)


def map_fixes(
    reports: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    flood: int = HOT_KEY_REPORTS,
) -> DataFrame:
    """Compute `transform(to_fixes(reports))` for a per-segment-day transform, such as resampling.

    Hot segment-days are transformed separately, so the remaining rows keep their partitioning and
    are shuffled only once.
    """
    readings = with_hour(reports).select(
        *_INSTANT_KEYS, "lat", "lon", "speed", "course"
    )
    parts = [
        transform(_select_complete_fixes(medians))
        for medians in _medians_split_by_skew(readings, flood)
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def split_off_floods(
    rows: DataFrame, flood: int = HOT_KEY_REPORTS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into normal and hot segment-days (over about `flood` rows). The latter is None if none are hot."""
    hot_keys = find_hot_keys(rows, _SEGMENT_DAY_KEYS, flood)
    collected_keys = hot_keys.limit(MAX_BROADCAST_FLOODS + 1).toArrow()
    if not collected_keys.num_rows:
        return rows, None

    can_broadcast = collected_keys.num_rows <= MAX_BROADCAST_FLOODS
    hot_keys = (
        F.broadcast(rows.sparkSession.createDataFrame(collected_keys))
        if can_broadcast
        else materialize(hot_keys)
    )
    return rows.join(hot_keys, _SEGMENT_DAY_KEYS, "left_anti"), rows.join(
        hot_keys, _SEGMENT_DAY_KEYS, "left_semi"
    )


def _medians_split_by_skew(readings: DataFrame, flood: int) -> list[DataFrame]:
    """Compute per-timestamp medians: one DataFrame for normal segment-days and another for hot ones, if any."""
    normal_readings, hot_readings = split_off_floods(readings, flood)
    parts = [_medians_in_memory(_collect_readings_per_instant(normal_readings))]
    if hot_readings is not None:
        parts.append(
            _medians_for_hot_keys(materialize(hot_readings, codec="zstd"), flood)
        )
    return parts


def _collect_readings_per_instant(readings: DataFrame) -> DataFrame:
    """Collect each timestamp's readings into `heard`, partitioned by segment and day. The input must have no hot keys.

    Feeds arrive in time order, with segments interleaved. Each task pre-aggregates its readings for a segment-day
    into one array, so the long id is not shuffled with every reading. The larger the fleet, the fewer readings a
    task has per segment, so the overhead of one array per column would soon exceed the data. The array is then
    sliced by timestamp, which uses far less memory than a second aggregation over all of a task's readings.
    """
    track, starts = F.col("track"), F.col("starts")

    def is_new_timestamp(index: Column) -> Column:
        return (index == 0) | (track[index].ts > F.get(track, index - 1).ts)

    def slice_readings(start: Column, group_index: Column) -> Column:
        return F.slice(
            track,
            start + 1,
            F.coalesce(F.get(starts, group_index + 1), F.size(track)) - start,
        )

    return (
        _encode_nulls_as_infinity(readings)
        .groupBy(_SEGMENT_DAY_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", *_READING_COLUMNS))).alias(
                "track"
            )
        )
        .withColumn(
            "starts",
            F.filter(F.sequence(F.lit(0), F.size(track) - 1), is_new_timestamp),
        )
        .select(
            *_SEGMENT_DAY_KEYS,
            F.explode(F.transform(starts, slice_readings)).alias("heard"),
        )
        .withColumn("ts", F.col("heard")[0].ts)
        .withColumn("hour", period_index("ts", HOUR))
    )


def _medians_for_hot_keys(readings: DataFrame, flood: int) -> DataFrame:
    def aggregate_in_memory(rows: DataFrame) -> DataFrame:
        grouped = (
            _encode_nulls_as_infinity(rows)
            .repartition("ts", "seg_id")
            .groupBy(_INSTANT_KEYS)
        )
        return _medians_in_memory(
            grouped.agg(F.collect_list(F.struct(_READING_COLUMNS)).alias("heard"))
        )

    hot_keys = materialize(find_hot_keys(readings, _INSTANT_KEYS, flood))
    if hot_keys.isEmpty():
        return aggregate_in_memory(readings)
    with_components = readings.withColumns(
        {
            name: trig_fn(F.radians("course"))
            for name, trig_fn in _COURSE_COMPONENTS.items()
        }
    )
    hot_medians = medians_by(
        with_components.join(hot_keys, _INSTANT_KEYS, "left_semi"),
        _INSTANT_KEYS,
        _MEASURE_COLUMNS,
        copies=F.lit(1),
    )
    return aggregate_in_memory(
        readings.join(hot_keys, _INSTANT_KEYS, "left_anti")
    ).unionByName(hot_medians)


def _encode_nulls_as_infinity(readings: DataFrame) -> DataFrame:
    """Replace nulls with infinity, because `array_remove` cannot remove nulls from an array."""
    return readings.withColumns(
        {name: F.coalesce(name, F.lit(math.inf)) for name in _READING_COLUMNS}
    )


def _select_complete_fixes(medians: DataFrame) -> DataFrame:
    is_complete = F.col("speed").isNotNull() & (
        F.col("east").isNotNull() | (F.col("speed") <= STATIONARY_KNOTS)
    )
    course_rad = F.coalesce(F.atan2("east", "north"), F.lit(0.0)).alias("course_rad")
    return medians.filter(is_complete).select(
        "seg_id", *HOUR_KEYS, "ts", "lat", "lon", "speed", course_rad
    )


def _medians_in_memory(grouped_readings: DataFrame) -> DataFrame:
    """Compute medians by sorting each timestamp's `heard` array: several times faster than five `median` aggregates."""
    null_sentinel = F.lit(math.inf)
    readings = F.col("heard")
    non_null_values = {
        name: F.array_remove(readings[name], null_sentinel) for name in _READING_COLUMNS
    }
    single_reading = {
        name: F.nullif(f"only.{name}", null_sentinel) for name in _READING_COLUMNS
    }
    for name, trig_fn in _COURSE_COMPONENTS.items():
        non_null_values[name] = F.transform(
            F.transform(non_null_values["course"], F.radians), trig_fn
        )
        single_reading[name] = trig_fn(F.radians(single_reading["course"]))
    # Nearly all timestamps have a single reading and need no sorting.
    sorted_values = [
        F.when(F.size(readings) > 1, F.sort_array(non_null_values[name])).alias(name)
        for name in _MEASURE_COLUMNS
    ]
    medians = [
        F.nvl2(name, median_of_sorted(name), single_reading[name])
        for name in _MEASURE_COLUMNS
    ]
    return (
        grouped_readings.select(
            *_INSTANT_KEYS, readings[0].alias("only"), *sorted_values
        )
        # `inline` blocks predicate pushdown, which would duplicate these expressions in downstream filters.
        .select(
            *_INSTANT_KEYS,
            F.inline(F.array(F.struct(medians))).alias(*_MEASURE_COLUMNS),
        )
    )


def _finite_or_null(name: str) -> Column:
    return F.when(F.abs(name) < math.inf, F.col(name))
