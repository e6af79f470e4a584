"""Loaders for dataset tables and the derived views shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alongside import schemas
from alongside.operators.detection import detect_in_fixes
from alongside.operators.merging import (
    MergeConfig,
    filter_eligible_encounters,
    merge_encounters,
)
from alongside.operators.positions import map_fixes, to_fixes, filter_usable_reports
from alongside.operators.resample import Grid, resample
from alongside.operators.voyages import build_vessel_tracks
from alongside.sources.readers import segment_map
from alongside.sources.scratch import materialize

TABLES = {
    "ais_positions": schemas.BROADCAST_POSITIONS,
    "vms_positions": schemas.RECEIVED_POSITIONS,
    "position_lines": schemas.POSITION_LINES,
    "raw_encounters": schemas.RAW_ENCOUNTERS,
    "segment_info": schemas.SEGMENT_INFO,
    "segment_changes": schemas.SEGMENT_CHANGES,
    "bad_segments": schemas.BAD_SEGMENTS,
    "spatial_measures": schemas.SPATIAL_MEASURES,
    "raster_strips": schemas.RASTER_STRIPS,
    "vessel_registry": schemas.VESSEL_REGISTRY,
    "ports": schemas.PORTS,
    "sea_zones": schemas.SEA_ZONES,
}

# The published table only includes encounters of at least two hours.
PUBLISHED_MERGE_CONFIG = MergeConfig(min_minutes=120)


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def load_reports(
    spark: SparkSession, data_dir: str, table_name: str = "ais_positions"
) -> DataFrame:
    """Load a feed's usable position reports."""
    return filter_usable_reports(load(spark, data_dir, table_name))


def load_fixes(
    spark: SparkSession, data_dir: str, table_name: str = "ais_positions"
) -> DataFrame:
    """Load positions deduplicated by segment and timestamp."""
    return to_fixes(load_reports(spark, data_dir, table_name))


def materialize_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize fixes for reuse. Sorting by segment and time improves compression on disk and in later shuffles."""
    return materialize(
        load_fixes(spark, data_dir).sortWithinPartitions("seg_id", "ts"), codec="zstd"
    )


def load_grid_points(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = Grid(),
    table_name: str = "ais_positions",
) -> DataFrame:
    """Load segment tracks resampled to the time grid."""
    return map_fixes(
        load_reports(spark, data_dir, table_name), lambda fixes: resample(fixes, grid)
    )


def load_tracks(
    spark: SparkSession, data_dir: str, fixes: DataFrame | None = None
) -> DataFrame:
    """Load one position per vessel and timestamp. Pass `fixes` to reuse fixes that are already loaded."""
    return build_vessel_tracks(
        load_fixes(spark, data_dir) if fixes is None else fixes,
        segment_map(load(spark, data_dir, "segment_info")),
        load(spark, data_dir, "bad_segments"),
    )


def load_eligible_encounters(
    spark: SparkSession,
    data_dir: str,
    raw_encounters: DataFrame | None = None,
    assignments: DataFrame | None = None,
) -> DataFrame:
    """Load raw encounters eligible for merging. `raw_encounters` and `assignments` override the stored tables."""
    return filter_eligible_encounters(
        (
            load(spark, data_dir, "raw_encounters")
            if raw_encounters is None
            else raw_encounters
        ),
        segment_map(
            load(spark, data_dir, "segment_info")
            if assignments is None
            else assignments
        ),
        load(spark, data_dir, "spatial_measures"),
        load(spark, data_dir, "bad_segments"),
    )


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published encounters, merged from the existing raw table."""
    return merge_encounters(
        load_eligible_encounters(spark, data_dir), PUBLISHED_MERGE_CONFIG
    )


def load_detected_encounters(
    spark: SparkSession, data_dir: str, fixes: DataFrame
) -> DataFrame:
    """Detect and merge encounters from `fixes`, for queries that relate encounters back to those fixes."""
    raw_encounters = materialize(detect_in_fixes(fixes))
    return merge_encounters(
        load_eligible_encounters(spark, data_dir, raw_encounters),
        PUBLISHED_MERGE_CONFIG,
    )
