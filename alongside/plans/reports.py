"""Reporting queries built on the published encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alongside.analysis import activity, events, proximity
from alongside.plans import inputs
from alongside.sources.scratch import new_output_path
from alongside.sources.table import MonthlyTable


def encounter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event table: one row per encounter and vessel, with point-in-time registry data for both."""
    table = MonthlyTable(
        spark, new_output_path(spark, "encounter_events"), events.EVENTS_SCHEMA
    )
    table.overwrite(_load_events(spark, data_dir))
    return table.read()


def top_transshipment_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten carriers by time spent in low-speed encounters with fishing vessels."""
    return events.rank_carriers(_load_events(spark, data_dir))


def flag_class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate encounters by both vessels' flag and class, with subtotals."""
    return events.cross_tabulate(_load_events(spark, data_dir))


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize encounter frequency, duration and regularity for each vessel pair."""
    return activity.summarize_pairs(inputs.load_encounters(spark, data_dir))


def vessel_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's daily encounter time, and its partners per day and over a rolling 30-day window."""
    return activity.compute_daily_activity(inputs.load_encounters(spark, data_dir))


def simultaneous_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a vessel has concurrent encounters with multiple vessels."""
    return activity.find_busy_periods(inputs.load_encounters(spark, data_dir))


def encounter_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return encounter density map tiles, partitioned by resolution and period."""
    tiles = activity.build_density_tiles(inputs.load_encounters(spark, data_dir))
    path = new_output_path(spark, "density_tiles")
    partition_cols = ["cells_per_degree", "period"]
    tiles.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(
        path
    )
    return spark.read.schema(tiles.schema).parquet(path).select(tiles.columns)


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each encounter with its hotspot (an area of recurring encounters), if any."""
    return proximity.find_hotspots(inputs.load_encounters(spark, data_dir))


def encounter_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 encounters per month and duration bucket for analyst review, with weights for estimating totals."""
    return activity.stratified_sample(inputs.load_encounters(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.to_events(
        inputs.load_encounters(spark, data_dir),
        inputs.load(spark, data_dir, "vessel_registry"),
    )
