"""Sync a stored segment-to-vessel map with a change log of reassignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.schemas import SEGMENT_INFO
from alongside.sources.readers import MAIN_FEED
from alongside.sources.table import Table


def apply_changes(
    assignments: DataFrame, changes: DataFrame, feed: str = MAIN_FEED
) -> DataFrame:
    """Apply each segment's latest change to `assignments`, breaking ties by the highest `change_id`.

    The change upserts a single row in place of all the segment's rows in `feed`, or deletes them if its
    `vessel_id` is null. The operation is idempotent and unaffected by out-of-order or duplicate changes.
    """
    latest_changes = changes.groupBy("seg_id").agg(
        F.max(F.struct("changed_at", "change_id", "vessel_id"))["vessel_id"].alias(
            "vessel_id"
        ),
        F.lit(feed).alias("feed"),
    )
    transmitters = assignments.groupBy("feed", "seg_id").agg(
        F.min("ssvid").alias("ssvid")
    )
    upserts = latest_changes.filter(F.col("vessel_id").isNotNull()).join(
        transmitters, ["feed", "seg_id"], "left"
    )
    return assignments.join(
        latest_changes, ["feed", "seg_id"], "left_anti"
    ).unionByName(upserts)


def segment_map_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, SEGMENT_INFO)


def update_segment_map(
    spark: SparkSession,
    path: str,
    changes: DataFrame,
    initial_assignments: DataFrame | None = None,
    feed: str = MAIN_FEED,
) -> Table:
    """Apply `changes` to the map at `path`, creating it from `initial_assignments` if it does not exist."""
    table = segment_map_table(spark, path)
    if not table.exists:
        if initial_assignments is None:
            raise FileNotFoundError(
                f"there is no segment map at {path}, and none was given to start from"
            )
        table.overwrite(initial_assignments)
    table.overwrite(apply_changes(table.read(), changes, feed))
    return table
