"""Queries that run the detection and merge jobs on a dataset and return their output tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from alongside.jobs.daily import detect_and_merge
from alongside.jobs.detect import DetectJob
from alongside.jobs.merge import MergeJob
from alongside.jobs.reassign import segment_map_table, update_segment_map
from alongside.operators.detection import DetectionConfig, detect_encounters
from alongside.operators.merging import MergeConfig, explode_copies
from alongside.operators.resample import Grid
from alongside.plans import inputs
from alongside.sources.scratch import new_output_path


def detect_job(spark: SparkSession, data_dir: str) -> DetectJob:
    """Build the default detection job, which reads the dataset's AIS feed and writes to a new table."""
    return DetectJob(
        [inputs.get_table_path(data_dir, "ais_positions")],
        new_output_path(spark, "raw_encounters"),
    )


def merge_job(spark: SparkSession, data_dir: str) -> MergeJob:
    """Build the default merge job, which reads the dataset's raw encounters and writes to a new table."""
    return MergeJob(
        raw=inputs.get_table_path(data_dir, "raw_encounters"),
        segment_maps=[f"{inputs.get_table_path(data_dir, 'segment_info')}#ais"],
        spatial_measures=inputs.get_table_path(data_dir, "spatial_measures"),
        bad_segments=inputs.get_table_path(data_dir, "bad_segments"),
        target=new_output_path(spark, "encounters"),
        merging=inputs.PUBLISHED_MERGE_CONFIG,
    )


def create_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect raw encounters: intervals in which two segments stay within 0.5 km for an hour, recorded per side."""
    return detect_job(spark, data_dir).run(spark).read()


def create_raw_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect raw encounters within and across the AIS and VMS feeds. VMS segment ids are prefixed with 'vms:'."""
    sources = [
        inputs.get_table_path(data_dir, "ais_positions"),
        f"vms::{inputs.get_table_path(data_dir, 'vms_positions')}",
    ]
    return replace(detect_job(spark, data_dir), sources=sources).run(spark).read()


def create_raw_ssvid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect raw encounters among transmitters that have ever been watchlisted in the registry."""
    watchlist_query = f"SELECT ssvid FROM parquet.`{inputs.get_table_path(data_dir, 'vessel_registry')}` WHERE watchlisted"
    return (
        replace(detect_job(spark, data_dir), transmitters=watchlist_query)
        .run(spark)
        .read()
    )


def closest_partner_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters of at least 30 minutes with the same nearest neighbour, without extrapolation."""
    strict_config = DetectionConfig(
        min_minutes=30, max_neighbors=1, grid=Grid(extrapolate=False)
    )
    return detect_encounters(
        inputs.load(spark, data_dir, "ais_positions"), strict_config
    )


def eligible_raw_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw encounters that are at sea, away from port and involve no bad segments, with their vessel ids."""
    return explode_copies(inputs.load_eligible_encounters(spark, data_dir))


def merge_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published table: one row per encounter of at least two hours, merged across gaps under four hours."""
    return merge_job(spark, data_dir).run(spark).read()


def merge_encounters_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge encounters using both feeds' segment maps, with no minimum duration or bad-segment filter."""
    segment_info_path = inputs.get_table_path(data_dir, "segment_info")
    segment_maps = [f"{segment_info_path}#ais", f"vms::{segment_info_path}#vms"]
    job = replace(
        merge_job(spark, data_dir),
        segment_maps=segment_maps,
        bad_segments=None,
        merging=MergeConfig(),
    )
    return job.run(spark).read()


def merge_encounters_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published table with normalized grid codes.

    This retains encounters on the equator and at longitudes 0 and 180 that are otherwise dropped.
    """
    merge_config = replace(inputs.PUBLISHED_MERGE_CONFIG, normalize_gridcodes=True)
    return replace(merge_job(spark, data_dir), merging=merge_config).run(spark).read()


def encounters_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job on position reports, then the merge job on the raw table it writes."""
    detection_job = detect_job(spark, data_dir)
    return detect_and_merge(
        spark,
        detection_job,
        replace(merge_job(spark, data_dir), raw=detection_job.target),
    ).read()


def segment_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reassignment change log into the segment map and return the updated table."""
    changes = inputs.load(spark, data_dir, "segment_changes")
    initial_map = inputs.load(spark, data_dir, "segment_info")
    table = update_segment_map(
        spark, new_output_path(spark, "segment_map"), changes, initial_map
    )
    return table.read().select("feed", "seg_id", "vessel_id")


def remerge_after_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table with the original segment map, then apply the segment changes and rerun the merge."""
    map_table = segment_map_table(spark, new_output_path(spark, "segment_map"))
    map_table.overwrite(inputs.load(spark, data_dir, "segment_info"))
    job = replace(merge_job(spark, data_dir), segment_maps=[f"{map_table.path}#ais"])
    job.run(spark)
    update_segment_map(
        spark, map_table.path, inputs.load(spark, data_dir, "segment_changes")
    )
    return job.run(spark).read()
