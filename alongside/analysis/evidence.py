"""Measure how many observed reports support an encounter, as opposed to interpolated and extrapolated points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.times import (
    HOUR,
    SECOND,
    ceil_div,
    period_index,
    seconds_between,
)
from alongside.operators.merging import explode_sides
from alongside.operators.ordered import with_hour
from alongside.operators.resample import Grid
from alongside.schemas import ENCOUNTER_KEY
from alongside.sources.scratch import materialize


def measure_evidence(
    encounters: DataFrame, fixes: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Compute the fix count, speed statistics and longest reporting gap for each side of an encounter.

    The most active vessels have both the most fixes and the most encounters, so a direct join would fan out.
    Instead, the fixes of each distinct segment list are pre-aggregated into time grid slots. Encounters start
    and end on the grid, so each slot is entirely inside or entirely outside an encounter.
    """
    side_keys = [*ENCOUNTER_KEY, "side"]
    sides = materialize(
        explode_sides(encounters).select(*side_keys, "end_time", "seg_ids")
    )
    side_hours = sides.withColumn(
        "track", F.unhex(F.md5(F.to_json("seg_ids")))
    ).withColumn(
        "hour",
        F.explode(
            F.sequence(period_index("start_time", HOUR), period_index("end_time", HOUR))
        ),
    )
    track_segments = side_hours.select(
        "track", "hour", F.explode("seg_ids").alias("seg_id")
    ).distinct()
    # Partition by track and hour so the summaries need no extra shuffle for the join to encounters.
    track_fixes = (
        with_hour(fixes)
        .join(track_segments, ["seg_id", "hour"])
        .repartition("track", "hour")
    )
    slot_summaries = _summarize_slots(track_fixes, grid.step_seconds * SECOND)

    join_conditions = [
        F.col("track") == F.col("slot_track"),
        F.col("hour") == F.col("slot_hour"),
        F.col("first_ts").between(F.col("start_time"), F.col("end_time")),
    ]
    previous_ts = F.coalesce(
        F.lag("last_ts").over(Window.partitionBy(*side_keys).orderBy("first_ts")),
        "start_time",
    )
    trailing_gap = seconds_between(
        F.coalesce(F.max("last_ts"), "start_time"), "end_time"
    )
    return (
        side_hours.join(slot_summaries, join_conditions, "left")
        .withColumn(
            "silence", F.greatest("silence", seconds_between(previous_ts, "first_ts"))
        )
        .groupBy(*side_keys, "end_time")
        .agg(
            F.coalesce(F.sum("fixes"), F.lit(0)).alias("fixes"),
            (F.sum("speed_total") / F.sum("fixes")).alias("mean_speed"),
            F.max("max_speed").alias("max_speed"),
            F.greatest(F.max("silence"), trailing_gap).alias("longest_silence_seconds"),
        )
        .drop("end_time")
    )


def _summarize_slots(fixes: DataFrame, step_micros: int) -> DataFrame:
    slot_keys = ["track", "hour", "slot"]
    previous_ts = F.lag("ts").over(Window.partitionBy(*slot_keys).orderBy("ts"))
    return (
        fixes.withColumn("slot", _slot_index(step_micros))
        .withColumn("silence", seconds_between(previous_ts, "ts"))
        .groupBy(*slot_keys)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("fixes"),
            F.sum("speed").alias("speed_total"),
            F.max("speed").alias("max_speed"),
            F.max("silence").alias("silence"),
        )
        .withColumnsRenamed({"track": "slot_track", "hour": "slot_hour"})
    )


def _slot_index(step_micros: int) -> Column:
    """Return the slot index of `ts`: even for grid timestamps, odd for the open intervals between them."""
    return period_index("ts", step_micros) + ceil_div(F.unix_micros("ts"), step_micros)
