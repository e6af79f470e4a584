"""Parameter sweeps for threshold sensitivity analysis. Each sweep evaluates all its settings in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.functions.times import HOUR, whole_minutes
from alongside.operators.detection import PAIR_DAY_KEYS, with_point_number, with_runs
from alongside.operators.intervals import merge_intervals
from alongside.operators.merging import PAIR_KEYS, with_pair_keys
from alongside.operators.neighbors import nearest_neighbors


def sweep_detection(
    points: DataFrame,
    radii_m: Sequence[int] = (250, 500, 1000),
    min_durations_minutes: Sequence[int] = (30, 60, 120),
    max_neighbors: int = 100,
) -> DataFrame:
    """Count the raw encounters, segment pairs and minutes detected for each radius and minimum duration.

    A point's nearest neighbours within a smaller radius are a prefix of those within the largest radius, so a
    single neighbour search covers all radii.
    """
    numbered_points = with_point_number(points).drop("speed", "point_density")
    neighbors = (
        nearest_neighbors(numbered_points, max(radii_m) / 1000, max_neighbors)
        .withColumn("radius_m", F.explode(F.lit(list(radii_m))))
        .filter(F.col("distance_km") <= F.col("radius_m") / 1000)
    )
    runs = (
        with_runs(neighbors, "radius_m")
        .groupBy(*PAIR_DAY_KEYS, "radius_m", "run")
        .agg(
            whole_minutes(F.min("ts"), F.max("ts")).alias("minutes"),
            F.count("*").alias("points"),
        )
        .filter(F.col("points") > 1)
    )
    segment_id_cols = ("seg_id", "near_seg_id")
    totals = (
        _explode_by_min_duration(runs, min_durations_minutes)
        .groupBy("radius_m", "min_minutes")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct(
                F.least(*segment_id_cols), F.greatest(*segment_id_cols)
            ).alias("segment_pairs"),
            F.sum("minutes").alias("total_minutes"),
        )
    )
    return _fill_missing_settings(
        totals, {"radius_m": radii_m, "min_minutes": min_durations_minutes}
    )


def sweep_merging(
    eligible_encounters: DataFrame,
    gaps_hours: Sequence[int] = (1, 4, 24),
    min_durations_minutes: Sequence[int] = (0, 120, 480),
) -> DataFrame:
    """Count the merged encounters, vessel pairs and minutes for each merge gap and minimum duration."""
    premerged = merge_intervals(
        with_pair_keys(eligible_encounters), PAIR_KEYS, min(gaps_hours) * HOUR
    )
    intervals_by_gap = premerged.withColumn(
        "gap_hours", F.explode(F.lit(list(gaps_hours)))
    )
    merged = merge_intervals(
        intervals_by_gap, [*PAIR_KEYS, "gap_hours"], F.col("gap_hours") * HOUR
    ).withColumn("minutes", whole_minutes())
    totals = (
        _explode_by_min_duration(merged, min_durations_minutes)
        .groupBy("gap_hours", "min_minutes")
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct(*PAIR_KEYS).alias("vessel_pairs"),
            F.sum("minutes").alias("total_minutes"),
            F.max("minutes").alias("longest_minutes"),
        )
    )
    return _fill_missing_settings(
        totals, {"gap_hours": gaps_hours, "min_minutes": min_durations_minutes}
    )


def _explode_by_min_duration(
    df: DataFrame, min_durations_minutes: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per `min_minutes` threshold that its `minutes` value meets."""
    exploded = df.withColumn(
        "min_minutes", F.explode(F.lit(list(min_durations_minutes)))
    )
    return exploded.filter(F.col("minutes") >= F.col("min_minutes"))


def _fill_missing_settings(
    totals: DataFrame, param_grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add a zero-filled row for each combination in `param_grid` that is missing from `totals`."""
    combinations = totals.sparkSession.range(1, numPartitions=1)
    for name, values in param_grid.items():
        combinations = combinations.withColumn(name, F.explode(F.lit(list(values))))
    return combinations.drop("id").join(totals, list(param_grid), "left").fillna(0)
