"""Standalone queries for each pipeline stage, from position reports to nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.days import ALL_TIME, DateRange
from alongside.jobs.positions import quarantine_invalid_reports, write_neighbor_counts
from alongside.operators import neighbors
from alongside.operators.resample import CORRECTED_GRID, Grid
from alongside.operators.spatial import self_join_within
from alongside.plans import inputs
from alongside.sources.scratch import materialize, new_output_path


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that are valid for detection, and quarantine the rest with a rejection reason."""
    return quarantine_invalid_reports(
        inputs.load(spark, data_dir, "ais_positions"),
        new_output_path(spark, "rejected_reports"),
    )


def dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports across receivers to one fix per segment and timestamp."""
    return inputs.load_fixes(spark, data_dir).drop("day", "hour")


def interpolate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate tracks onto the 10-minute grid, only between fixes that are less than an hour apart."""
    return inputs.load_grid_points(spark, data_dir, Grid(extrapolate=False)).drop("day")


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to the detection grid, extrapolating each day's track by up to an hour at both ends."""
    return inputs.load_grid_points(spark, data_dir).drop("day")


def resample_tracks_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks, extrapolating along the true course and taking the shortest path across the antimeridian."""
    return inputs.load_grid_points(spark, data_dir, CORRECTED_GRID).drop("day")


def proximity_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return each unordered pair of segments within `radius_km` of each other at a grid timestamp."""
    points = inputs.load_grid_points(spark, data_dir).select(
        "seg_id", "ts", "lat", "lon"
    )
    return self_join_within(points, radius_km, "seg_id", ["ts"]).select(
        "ts",
        F.col("seg_id").alias("seg_id_1"),
        F.col("near_seg_id").alias("seg_id_2"),
        "distance_km",
    )


def nearest_neighbors(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5, limit: int = 100
) -> DataFrame:
    """Return each grid point's nearest neighbouring segments within `radius_km`, ranked from 1."""
    points = inputs.load_grid_points(spark, data_dir).drop("speed")
    return neighbors.nearest_neighbors(points, radius_km, limit).select(
        "seg_id",
        "ts",
        F.col("near_seg_id").alias("neighbor_seg_id"),
        F.col("rank").alias("neighbor_rank"),
        "distance_km",
        F.col("near_lat").alias("neighbor_lat"),
        F.col("near_lon").alias("neighbor_lon"),
        F.col("near_point_density").alias("neighbor_density"),
    )


def annotated_points(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, limit: int = 100
) -> DataFrame:
    """Add arrays of nearest-neighbour ids and distances to every grid point, including points with no neighbours."""
    points = materialize(inputs.load_grid_points(spark, data_dir), codec="zstd")
    neighbor_pairs = neighbors.nearest_neighbors(
        points.drop("speed", "point_density"), radius_km, limit
    )
    array_cols = {
        "neighbor_seg_ids": F.col("neighbors.seg_id"),
        "neighbor_distances_km": F.col("neighbors.distance_km"),
    }
    return (
        neighbors.nest_neighbors(points, neighbor_pairs)
        .withColumns(array_cols)
        .drop("day", "neighbors")
    )


def neighbor_counts(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_TIME
) -> DataFrame:
    """Write and return the count of other segments within 0.5 km of each grid point, including zero counts."""
    sources = [inputs.get_table_path(data_dir, "ais_positions")]
    return write_neighbor_counts(
        spark, sources, new_output_path(spark, "neighbor_counts"), days
    ).read()
