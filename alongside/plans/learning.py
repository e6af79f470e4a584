"""Train models on a dataset. Each is saved with an evaluation report, and the saved model is used for inference."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from alongside.analysis.events import to_events
from alongside.models.anomalies import score_anomalies
from alongside.models.bad_segments import score_segments
from alongside.models.encounter_types import cluster_encounters
from alongside.models.forecast import backtest_forecast
from alongside.models.partners import backtest_partners
from alongside.models.stitching import stitch_segments
from alongside.models.vessel_classes import classify_vessels
from alongside.plans import inputs
from alongside.sources.readers import segment_map
from alongside.sources.scratch import new_output_path


def vessel_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's class from its track and return it with the registered class."""
    registry = inputs.load(spark, data_dir, "vessel_registry")
    return classify_vessels(
        inputs.load_tracks(spark, data_dir),
        registry,
        new_output_path(spark, "vessel_class_model"),
    )


def bad_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each segment is to be noise, using the bad-segment list as training labels."""
    bad_segments = inputs.load(spark, data_dir, "bad_segments")
    return score_segments(
        inputs.load_reports(spark, data_dir),
        bad_segments,
        new_output_path(spark, "bad_segment_model"),
    )


def position_forecast_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Backtest next-fix forecasts from `cutoff` onward, using a model trained only on earlier data."""
    return backtest_forecast(
        inputs.load_fixes(spark, data_dir),
        cutoff,
        new_output_path(spark, "forecast_model"),
    )


def partner_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict five new partners for each vessel seen before `cutoff`, and flag the pairs that met after it."""
    return backtest_partners(
        inputs.load_encounters(spark, data_dir),
        cutoff,
        new_output_path(spark, "partner_model"),
    )


def encounter_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster encounters into four types by duration, distance and speed."""
    return cluster_encounters(
        inputs.load_encounters(spark, data_dir),
        new_output_path(spark, "encounter_types"),
    )


def encounter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's anomaly score and top contributing factor, to prioritize analyst review."""
    registry = inputs.load(spark, data_dir, "vessel_registry")
    return score_anomalies(to_events(inputs.load_encounters(spark, data_dir), registry))


def segment_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link segments whose movement indicates the same vessel into chains, and infer the vessel id for each."""
    assignments = segment_map(inputs.load(spark, data_dir, "segment_info"))
    return stitch_segments(
        inputs.load_reports(spark, data_dir),
        assignments,
        inputs.load(spark, data_dir, "bad_segments"),
    )
