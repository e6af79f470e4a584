"""Data quality checks for the feeds and encounter tables, and threshold sensitivity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alongside.analysis import audits, feed_quality, sketches, sweeps
from alongside.jobs.reassign import apply_changes
from alongside.operators.detection import DetectionConfig, detect_encounters
from alongside.operators.merging import merge_encounters
from alongside.operators.resample import CORRECTED_GRID
from alongside.plans import inputs
from alongside.sources.readers import read_location, segment_map
from alongside.sources.scratch import new_output_path
from alongside.sources.table import Table


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw table by day for duplicate loads, conflicting or incorrect ids and invalid coordinates."""
    return audits.audit_raw_table(
        read_location(spark, inputs.get_table_path(data_dir, "raw_encounters"))
    )


def merge_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which raw encounters the merge keeps or drops, with the drop reasons."""
    return audits.summarize_drop_reasons(
        inputs.load(spark, data_dir, "raw_encounters"),
        segment_map(inputs.load(spark, data_dir, "segment_info")),
        inputs.load(spark, data_dir, "spatial_measures"),
        inputs.load(spark, data_dir, "bad_segments"),
    )


def direction_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw encounters with a partial or missing match in the reverse direction."""
    return audits.find_unconfirmed(inputs.load(spark, data_dir, "raw_encounters"))


def encounter_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters added, removed or changed by applying the pending segment reassignments."""
    changes = inputs.load(spark, data_dir, "segment_changes")
    updated_map = apply_changes(inputs.load(spark, data_dir, "segment_info"), changes)
    new_release = merge_encounters(
        inputs.load_eligible_encounters(spark, data_dir, assignments=updated_map),
        inputs.PUBLISHED_MERGE_CONFIG,
    )
    return audits.compare_releases(inputs.load_encounters(spark, data_dir), new_release)


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment, flagging short and overlapping segments."""
    return feed_quality.summarize_segments(inputs.load_reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive fixes more than 1 km apart with an implied speed above 50 knots."""
    return feed_quality.find_jumps(inputs.load_fixes(spark, data_dir))


def shared_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transmitter ids that report positions over 100 km apart within one hour."""
    return feed_quality.find_shared_transmitters(inputs.load_reports(spark, data_dir))


def reception_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report density and latency by location, since uneven reception biases encounter counts."""
    return feed_quality.summarize_reception(inputs.load_reports(spark, data_dir))


def detection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep detection over radii of 250, 500 and 1000 metres and minimum durations of 30, 60 and 120 minutes."""
    return sweeps.sweep_detection(inputs.load_grid_points(spark, data_dir))


def grid_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw encounters that the heading and antimeridian corrections would add, remove or change."""
    # Materialized fixes would lose their partitioning, so recomputing them per grid shuffles less data.
    reports = inputs.load(spark, data_dir, "ais_positions")
    corrected = detect_encounters(reports, DetectionConfig(grid=CORRECTED_GRID))
    return audits.compare_raw_tables(detect_encounters(reports), corrected)


def merge_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the merge over gaps of 1, 4 and 24 hours and minimum durations of 0, 120 and 480 minutes."""
    return sweeps.sweep_merging(inputs.load_eligible_encounters(spark, data_dir))


def approx_cell_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transmitters per 1-degree and 30-degree cell from sketches stored per cell and day."""
    table = Table(
        spark, new_output_path(spark, "cell_sketches"), sketches.CELL_SKETCHES_SCHEMA
    )
    table.overwrite(sketches.sketch_cells(inputs.load_reports(spark, data_dir)))
    return sketches.roll_up_cells(table.read())


def approx_report_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the reporting interval, to evaluate the 10-minute grid and one-hour gap limit."""
    return sketches.interval_percentiles(inputs.load_reports(spark, data_dir))


def approx_busy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transmitters that account for at least 0.5% of all reports, including invalid ones."""
    return sketches.find_frequent_transmitters(
        inputs.load(spark, data_dir, "ais_positions")
    )
