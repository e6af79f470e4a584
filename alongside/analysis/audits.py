"""Data quality checks and snapshot diffs for the encounter tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.days import DateRange
from alongside.functions.geo import valid_coordinates
from alongside.functions.ids import encounter_id
from alongside.functions.times import utc_day, utc_month, whole_minutes
from alongside.operators.intervals import merge_intervals
from alongside.operators.merging import MergeConfig
from alongside.operators.skew import allow_skew_split
from alongside.schemas import ENCOUNTER_KEY, RAW_ENCOUNTERS, check_columns
from alongside.sources.scratch import materialize

SEGMENT_ID_COLUMNS = ("vessel_1_seg_id", "vessel_2_seg_id")
POINT_COUNT_COLUMNS = ("vessel_1_point_count", "vessel_2_point_count")


def audit_raw_table(raw: DataFrame) -> DataFrame:
    """Count load errors per day: duplicate rows, conflicting ids, incorrect ids and invalid coordinates.

    Raises `SchemaError` if the columns or types do not exactly match the declared schema.
    """
    check_columns(raw.schema, RAW_ENCOUNTERS)
    has_valid_id = F.col("encounter_id") == encounter_id(
        *SEGMENT_ID_COLUMNS, "start_time"
    )
    has_valid_coordinates = (
        valid_coordinates("mean_latitude", "mean_longitude")
        & valid_coordinates("start_lat", "start_lon")
        & valid_coordinates("end_lat", "end_lon")
    )
    row_count = F.col("count")
    metrics = {
        "raw_rows": row_count,
        "surplus_copies": row_count - 1,
        "wrong_ids": F.when(has_valid_id, 0).otherwise(row_count),
        "bad_coordinates": F.when(has_valid_coordinates, 0).otherwise(row_count),
    }
    return (
        raw.groupBy(raw.columns)
        .count()
        .groupBy(utc_day("start_time").alias("day"), "encounter_id")
        .agg(
            F.count("*").alias("versions"),
            *[F.sum(metric).alias(name) for name, metric in metrics.items()],
        )
        .groupBy("day")
        .agg(
            F.count_if(F.col("versions") > 1).alias("conflicting_ids"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .select(
            "day",
            "raw_rows",
            "surplus_copies",
            "conflicting_ids",
            "wrong_ids",
            "bad_coordinates",
        )
    )


def summarize_days(raw: DataFrame, days: DateRange) -> DataFrame:
    """Compute totals and min/max ids for each of `days`, including empty days, for backfill validation."""
    totals = raw.groupBy(utc_day("start_time").alias("day")).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("vessel_1_seg_id").alias("segments"),
        F.sum(whole_minutes()).alias("total_minutes"),
        F.min("encounter_id").alias("min_id"),
        F.max("encounter_id").alias("max_id"),
    )
    date_spine = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(days))).alias("day")
    )
    return date_spine.join(totals, "day", "left").fillna(0)


def summarize_drop_reasons(
    raw: DataFrame,
    segment_map: DataFrame,
    spatial_measures: DataFrame,
    bad_segments: DataFrame,
    config: MergeConfig = MergeConfig(),
) -> DataFrame:
    """Count raw encounters per month by merge outcome: 'kept' or the first applicable drop reason."""
    segment_status = allow_skew_split(
        segment_map.filter(F.col("vessel_id").isNotNull())
        .select("seg_id", F.lit(False).alias("bad"))
        .unionByName(bad_segments.select("seg_id", F.lit(True).alias("bad")))
        .groupBy("seg_id")
        .agg(F.bool_or("bad"))
    )
    outcome = (
        F.when(F.col("bad_1") | F.col("bad_2"), "bad_segment")
        .when(F.col("bad_1").isNull() | F.col("bad_2").isNull(), "no_vessel")
        .when(F.col("distance_from_port_m").isNull(), "no_cell")
        .when(
            F.col("distance_from_port_m") < config.min_port_distance_km * 1000,
            "near_port",
        )
        .when(F.col("distance_from_shore_m").isNull(), "no_shore")
        .when(F.col("distance_from_shore_m") <= 0, "on_land")
        .otherwise("kept")
    )
    return (
        raw.withColumn("gridcode", config.gridcode())
        .join(
            segment_status.toDF("vessel_1_seg_id", "bad_1"), "vessel_1_seg_id", "left"
        )
        .join(
            segment_status.toDF("vessel_2_seg_id", "bad_2"), "vessel_2_seg_id", "left"
        )
        .join(spatial_measures, "gridcode", "left")
        .groupBy(utc_month("start_time").alias("start_month"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum(whole_minutes()).alias("total_minutes"),
        )
    )


def find_unconfirmed(raw: DataFrame) -> DataFrame:
    """Find raw encounters that are not fully covered by the rows of the reversed segment pair.

    Raw encounters fall within one day and align to the time grid, which bounds the rows per join key.
    """
    pair_day_keys = [*SEGMENT_ID_COLUMNS, "day"]
    intervals = raw.select(
        *SEGMENT_ID_COLUMNS,
        "start_time",
        "end_time",
        utc_day("start_time").alias("day"),
    )
    reciprocal_intervals = merge_intervals(intervals, pair_day_keys).toDF(
        *reversed(SEGMENT_ID_COLUMNS), "day", "mirror_start", "mirror_end"
    )
    overlap_minutes = whole_minutes(
        F.greatest("start_time", "mirror_start"), F.least("end_time", "mirror_end")
    )
    confirmed_minutes = F.when(
        F.col("mirror_start").isNotNull() & (overlap_minutes > 0), overlap_minutes
    ).otherwise(0)
    return (
        intervals.distinct()
        .join(reciprocal_intervals, pair_day_keys, "left")
        .groupBy(*pair_day_keys, "start_time", "end_time")
        .agg(
            whole_minutes().alias("duration_minutes"),
            F.sum(confirmed_minutes).alias("confirmed_minutes"),
        )
        .filter(F.col("confirmed_minutes") < F.col("duration_minutes"))
        .withColumn(
            "mismatch",
            F.when(F.col("confirmed_minutes") == 0, "missing").otherwise("partial"),
        )
        .drop("day")
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' keys, with `compare_cols` in `old` and `new` structs."""
    before = old.select(*keys, F.struct(*compare_cols).alias("old"))
    after = new.select(*keys, F.struct(*compare_cols).alias("new"))
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, list(keys), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("change_kind", change_kind)
    )


def compare_raw_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots of the raw encounter table."""
    keys = [*SEGMENT_ID_COLUMNS, "start_time"]
    return diff_by_key(old, new, keys, ["end_time", *POINT_COUNT_COLUMNS]).select(
        *keys,
        "change_kind",
        F.col("old.end_time").alias("old_end_time"),
        F.col("new.end_time").alias("new_end_time"),
        sum(F.col("old")[column] for column in POINT_COUNT_COLUMNS).alias("old_points"),
        sum(F.col("new")[column] for column in POINT_COUNT_COLUMNS).alias("new_points"),
    )


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two releases of the encounter table.

    `id_in_both` is true if the id appears in both releases, e.g. when an encounter is reassigned to another vessel.
    """
    compare_cols = [
        "encounter_id",
        "end_time",
        "vessel_1_seg_ids",
        "vessel_2_seg_ids",
        *POINT_COUNT_COLUMNS,
    ]
    tagged = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    combined = materialize(tagged.select(*ENCOUNTER_KEY, *compare_cols, "is_new"))
    id_presence = combined.groupBy("encounter_id").agg(
        (F.min("is_new") != F.max("is_new")).alias("id_in_both")
    )
    return (
        diff_by_key(
            combined.filter(~F.col("is_new")),
            combined.filter("is_new"),
            ENCOUNTER_KEY,
            compare_cols,
        )
        .withColumn("encounter_id", F.coalesce("old.encounter_id", "new.encounter_id"))
        .join(allow_skew_split(id_presence), "encounter_id")
        .select(
            *ENCOUNTER_KEY,
            "change_kind",
            F.col("old.encounter_id").alias("old_encounter_id"),
            F.col("new.encounter_id").alias("new_encounter_id"),
            F.col("old.end_time").alias("old_end_time"),
            F.col("new.end_time").alias("new_end_time"),
            "id_in_both",
        )
    )
