"""Queries that analyze vessel movement and relate encounters to tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.analysis import proximity
from alongside.analysis.evidence import measure_evidence
from alongside.functions.times import DAY, period_index
from alongside.operators import voyages
from alongside.operators.passes import find_close_passes
from alongside.operators.resample import CORRECTED_GRID
from alongside.operators.similarity import find_similar_sets
from alongside.operators.simplify import simplify
from alongside.plans import inputs


def vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one track per vessel from its valid segments, with the distance and duration of each step."""
    steps = voyages.with_steps(inputs.load_tracks(spark, data_dir))
    return steps.select(
        "vessel_id", "ts", "seg_id", "lat", "lon", "speed", "step_km", "step_seconds"
    )


def port_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visits in which a vessel spends at least an hour within 3 km of a port."""
    return voyages.port_visits(
        inputs.load_tracks(spark, data_dir), inputs.load(spark, data_dir, "ports")
    )


def loitering_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loitering at sea for at least two hours, which may indicate an encounter with a non-transmitting vessel."""
    return voyages.detect_loitering(
        inputs.load_tracks(spark, data_dir), inputs.load(spark, data_dir, "ports")
    )


def transmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vessel's transmission gaps of at least four hours, during which encounters cannot be detected."""
    return voyages.detect_transmission_gaps(inputs.load_tracks(spark, data_dir))


def dark_meeting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs whose transmission gaps overlap by at least two hours and both start and end within 10 km."""
    return voyages.find_overlapping_gaps(transmission_gaps(spark, data_dir))


def encounter_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed reports on each side of an encounter, to identify those that rely on extrapolation."""
    fixes = inputs.materialize_fixes(spark, data_dir)
    return measure_evidence(
        inputs.load_detected_encounters(spark, data_dir, fixes), fixes
    )


def voyage_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and next port for each vessel in an encounter."""
    fixes = inputs.materialize_fixes(spark, data_dir)
    visits = voyages.port_visits(
        inputs.load_tracks(spark, data_dir, fixes),
        inputs.load(spark, data_dir, "ports"),
    )
    return voyages.with_voyage_ports(
        inputs.load_detected_encounters(spark, data_dir, fixes), visits
    )


def closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passes within 0.5 km that the proximity search misses because they occur between grid timestamps."""
    return find_close_passes(inputs.load_grid_points(spark, data_dir, CORRECTED_GRID))


def cross_feed_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each VMS segment to the AIS segment with the closest track."""
    vms_points = inputs.load_grid_points(
        spark, data_dir, CORRECTED_GRID, "vms_positions"
    )
    matches = proximity.match_tracks(
        vms_points, inputs.load_grid_points(spark, data_dir, CORRECTED_GRID)
    )
    return matches.withColumnsRenamed(
        {"seg_id": "vms_seg_id", "match_id": "ais_seg_id"}
    )


def vessel_rafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of three or more nearby segments at the same grid timestamp."""
    return proximity.find_rafts(inputs.load_grid_points(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and display, with at most 100 m of position error at each original timestamp."""
    return simplify(inputs.load_fixes(spark, data_dir))


def similar_range_vessels(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_cells: int = 10
) -> DataFrame:
    """Find vessel pairs that visit mostly the same 0.1-degree cells on the same days, suggesting a shared fleet."""
    # Cell indices span less than 4096 on either axis, so this key is unique per cell and day.
    cell_day_key = (
        period_index("ts", DAY) * 4096 + F.floor(F.col("lat") * 10)
    ) * 4096 + F.floor(F.col("lon") * 10)
    visited_cells = inputs.load_tracks(spark, data_dir).select(
        F.col("vessel_id").alias("owner"), cell_day_key.alias("item")
    )
    return find_similar_sets(visited_cells, threshold, min_cells).toDF(
        "vessel_1_id", "vessel_2_id", "shared_cells", "similarity"
    )
