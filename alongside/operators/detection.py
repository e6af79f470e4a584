"""Detect *raw encounters* in position reports: intervals within one day during which two segments stay close."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.geo import circular_mean, haversine_km, knots
from alongside.functions.ids import encounter_id
from alongside.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    period_index,
    seconds_between,
)
from alongside.operators.bundles import repartition_in_batches
from alongside.operators.medians import median_of_sorted
from alongside.operators.neighbors import nearest_neighbors
from alongside.operators.ordered import with_hour
from alongside.operators.positions import (
    map_fixes,
    split_off_floods,
    filter_usable_reports,
)
from alongside.operators.resample import Grid, resample
from alongside.schemas import RAW_ENCOUNTERS

# A group with this key has at most one row per grid timestamp in a day.
PAIR_DAY_KEYS = ("seg_id", "day", "near_seg_id")


@dataclass(frozen=True)
class DetectionConfig:
    """Thresholds and settings for raw encounter detection."""

    max_distance_km: float = 0.5
    min_minutes: float = 60
    #: Number of nearest neighbours considered per point. With 1, a third vessel coming closer ends a run.
    max_neighbors: int = 100
    grid: Grid = Grid()
    #: Prepended to the hash input of each id, to avoid id collisions between data products.
    id_prefix: str = ""

    def __post_init__(self) -> None:
        if self.max_distance_km <= 0 or self.max_neighbors < 1:
            raise ValueError(
                "the distance and the number of neighbours must be positive"
            )


def detect_encounters(
    reports: DataFrame, config: DetectionConfig = DetectionConfig()
) -> DataFrame:
    """Detect raw encounters in position reports, returning each once from the perspective of each segment."""
    points = map_fixes(
        filter_usable_reports(reports),
        lambda fixes: with_point_number(resample(fixes, config.grid)),
    )
    return _detect_in_points(points, config)


def detect_in_fixes(
    fixes: DataFrame, config: DetectionConfig = DetectionConfig()
) -> DataFrame:
    """Like `detect_encounters`, for reports that have already been converted to fixes.

    Only oversized segment-days are downsampled hour by hour first. All others are resampled with a single shuffle.
    """
    regular, oversized = split_off_floods(with_hour(fixes))
    partitioned = repartition_in_batches(
        regular.drop("hour"), ["seg_id", "day"]
    ).withColumn("hour", period_index("ts", HOUR))
    points = with_point_number(resample(partitioned, config.grid))
    if oversized is not None:
        points = points.unionByName(with_point_number(resample(oversized, config.grid)))
    return _detect_in_points(points, config)


def _detect_in_points(points: DataFrame, config: DetectionConfig) -> DataFrame:
    neighbors = nearest_neighbors(
        points.drop("speed"), config.max_distance_km, config.max_neighbors
    )
    return summarize_runs(with_runs(neighbors), config.min_minutes, config.id_prefix)


def with_point_number(points: DataFrame) -> DataFrame:
    """Add `point_number`, the row number by time within each segment-day, including points without neighbours."""
    return points.withColumn(
        "point_number",
        F.row_number().over(Window.partitionBy("seg_id", "day").orderBy("ts")),
    )


def with_runs(neighbors: DataFrame, *extra_keys: str) -> DataFrame:
    """Add `run`, a gaps-and-islands id shared by consecutive points of a segment that have the same neighbour.

    Runs use point numbers rather than grid timestamps, so a gap in the segment's own track does not end a run,
    while a gap in the neighbour's does. Rows that differ in the `extra_keys` columns are numbered separately.
    """
    pair_window = Window.partitionBy(*PAIR_DAY_KEYS, *extra_keys).orderBy("ts")
    return neighbors.withColumn(
        "run", F.col("point_number") - F.row_number().over(pair_window)
    )


def summarize_runs(
    runs: DataFrame, min_minutes: float, id_prefix: str = ""
) -> DataFrame:
    """Return one raw encounter per run that has at least two points and lasts at least `min_minutes`."""
    pair_window = Window.partitionBy(*PAIR_DAY_KEYS).orderBy("ts")
    previous = {
        name: F.lag(name).over(pair_window)
        for name in ("point_number", "ts", "lat", "lon")
    }
    leg_knots = F.when(
        previous["point_number"] == F.col("point_number") - 1,
        knots(
            haversine_km(previous["lat"], previous["lon"], "lat", "lon"),
            seconds_between(previous["ts"], "ts"),
        ),
    )
    return (
        runs.withColumn("leg_knots", leg_knots)
        .groupBy(*PAIR_DAY_KEYS, "run")
        .agg(
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
            F.avg("lat").alias("mean_latitude"),
            circular_mean("lon").alias("mean_longitude"),
            _median("distance_km").alias("median_distance_km"),
            _median("leg_knots").alias("median_speed_knots"),
            F.min_by("lat", "ts").alias("start_lat"),
            F.min_by("lon", "ts").alias("start_lon"),
            F.max_by("lat", "ts").alias("end_lat"),
            F.max_by("lon", "ts").alias("end_lon"),
            _point_count("point_density").alias("vessel_1_point_count"),
            _point_count("near_point_density").alias("vessel_2_point_count"),
        )
        .filter(
            micros_between("start_time", "end_time") >= max(min_minutes * MINUTE, 1)
        )
        .withColumn(
            "encounter_id",
            encounter_id("seg_id", "near_seg_id", "start_time", id_prefix),
        )
        .withColumnsRenamed(
            {"seg_id": "vessel_1_seg_id", "near_seg_id": "vessel_2_seg_id"}
        )
        .select(RAW_ENCOUNTERS.names)
    )


def _median(name: str) -> Column:
    """Compute the median from a sorted array, which is faster than the built-in aggregate for a run's few points."""
    return median_of_sorted(F.sort_array(F.collect_list(name)))


def _point_count(density_col: str) -> Column:
    """Sum the two-decimal densities as whole hundredths, so the total does not depend on row order."""
    return F.rint(F.sum(F.rint(F.col(density_col) * 100)) / 100).cast("long")
