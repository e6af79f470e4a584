"""Aggregations of the encounter table by vessel pair, vessel and location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.times import (
    DAY,
    HOUR,
    floor_div,
    micros_between,
    period_index,
    utc_month,
    whole_minutes,
)
from alongside.operators.intervals import merge_intervals
from alongside.operators.merging import drop_self_encounters, explode_sides
from alongside.schemas import ENCOUNTER_KEY
from alongside.sources.scratch import materialize

VESSEL_ID_COLUMNS = ("vessel_1_id", "vessel_2_id")


def summarize_pairs(encounters: DataFrame) -> DataFrame:
    """Summarise the count, duration and regularity of encounters for each vessel pair.

    A pair's encounters are hours apart, so even the largest window partition has only a few rows per day.
    """
    previous_end = F.lag("end_time").over(
        Window.partitionBy(*VESSEL_ID_COLUMNS).orderBy("start_time")
    )
    return (
        drop_self_encounters(encounters)
        .withColumn("pause_hours", micros_between(previous_end, "start_time") / HOUR)
        .groupBy(*VESSEL_ID_COLUMNS)
        .agg(
            F.count("*").alias("encounters"),
            F.sum(whole_minutes()).alias("total_minutes"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            F.count_distinct(utc_month("start_time")).alias("active_months"),
            F.median("pause_hours").alias("median_pause_hours"),
        )
    )


def compute_daily_activity(encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute minutes in any encounter and daily and rolling distinct partner counts per vessel and UTC day.

    A partner adds 1 to the rolling count on the day of an encounter and expires after `window_days` without
    another. The count is the cumulative sum of those deltas, which avoids collecting sets of partners.
    """
    vessel_day_keys = ["vessel_id", "day"]
    daily_intervals = _explode_by_day(
        _explode_by_vessel(encounters), "start_time", "end_time"
    ).withColumns(
        {
            "start_time": F.greatest(
                "start_time", F.timestamp_micros(F.col("day") * DAY)
            ),
            "end_time": F.least(
                "end_time", F.timestamp_micros((F.col("day") + 1) * DAY)
            ),
        }
    )
    durations = merge_intervals(daily_intervals, vessel_day_keys).select(
        *vessel_day_keys, whole_minutes().alias("minutes")
    )

    next_encounter_day = F.lead("day").over(
        Window.partitionBy("vessel_id", "other_vessel_id").orderBy("day")
    )
    partner_deltas = (
        daily_intervals.select(*vessel_day_keys, "other_vessel_id")
        .distinct()
        .withColumn("until", F.least(next_encounter_day, F.col("day") + window_days))
        .select("vessel_id", _interval_deltas("day", "until", "day"))
    )
    rolling_count = F.sum("change").over(Window.partitionBy("vessel_id").orderBy("day"))
    return (
        durations.unionByName(partner_deltas, allowMissingColumns=True)
        .groupBy(*vessel_day_keys)
        .agg(
            F.sum("minutes").alias("engaged_minutes"),
            F.count_if(F.col("change") > 0).alias("partners"),
            F.sum("change").alias("change"),
        )
        .withColumn(f"partners_{window_days}d", rolling_count)
        .filter(F.col("partners") > 0)
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
        .drop("change")
    )


def find_busy_periods(encounters: DataFrame, min_partners: int = 2) -> DataFrame:
    """Find the maximal periods in which a vessel has at least `min_partners` concurrent partners, and list their ids.

    The partner count changes only on the time grid, so the date range bounds the size of each vessel's window
    partition. A pair's encounters never overlap, so the concurrent encounter count equals the partner count.
    """
    vessel_encounters = _explode_by_vessel(encounters)
    vessel_window = Window.partitionBy("vessel_id").orderBy("at")
    was_below_threshold = F.col("partners") - F.col("change") < min_partners
    periods = (
        vessel_encounters.select(
            "vessel_id", _interval_deltas("start_time", "end_time", "at")
        )
        .groupBy("vessel_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "partners": F.sum("change").over(vessel_window),
                "until": F.lead("at").over(vessel_window),
            }
        )
        .filter(F.col("partners") >= min_partners)
        .withColumn("period", F.count_if(was_below_threshold).over(vessel_window))
        .groupBy("vessel_id", "period")
        .agg(
            F.min("at").alias("period_start"),
            F.max("until").alias("period_end"),
            F.max("partners").alias("peak_partners"),
        )
    )
    return (
        _explode_by_day(periods, "period_start", "period_end")
        .join(
            _explode_by_day(vessel_encounters, "start_time", "end_time"),
            ["vessel_id", "day"],
        )
        .filter(
            (F.col("start_time") < F.col("period_end"))
            & (F.col("period_start") < F.col("end_time"))
        )
        .groupBy("vessel_id", "period_start", "period_end", "peak_partners")
        .agg(F.sort_array(F.collect_set("other_vessel_id")).alias("partner_ids"))
    )


def build_density_tiles(
    encounters: DataFrame, resolutions: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Aggregate encounters, vessels and minutes per cell and resolution (cells per degree), by month and for 'all'."""
    cells_per_degree = F.col("cells_per_degree")
    is_first_side = F.col("side") == 1
    return (
        explode_sides(encounters)
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .withColumn("period", F.explode(F.array(utc_month("start_time"), F.lit("all"))))
        .groupBy(
            cells_per_degree,
            "period",
            F.floor(F.col("mean_latitude") * cells_per_degree)
            .cast("int")
            .alias("lat_cell"),
            F.floor(F.col("mean_longitude") * cells_per_degree)
            .cast("int")
            .alias("lon_cell"),
        )
        .agg(
            F.count_if(is_first_side).alias("encounters"),
            F.count_distinct("vessel_id").alias("vessels"),
            F.sum(F.when(is_first_side, whole_minutes())).alias("total_minutes"),
        )
    )


def stratified_sample(encounters: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a deterministic sample per month and duration band, with weights that sum to the population size.

    The ids are hashes, so taking a stratum's lowest ids is equivalent to random sampling. Spark applies the
    top-N limit within each task before the shuffle, so large strata do not cause skew.
    """
    stratum_keys = ["start_month", "duration_band"]
    duration_hours = micros_between("start_time", "end_time") / HOUR
    duration_band = (
        F.when(duration_hours < 6, "short")
        .when(duration_hours < 24, "medium")
        .otherwise("long")
    )
    stratified = encounters.withColumns(
        {"start_month": utc_month("start_time"), "duration_band": duration_band}
    )
    population = materialize(
        stratified.select(*ENCOUNTER_KEY, "encounter_id", *stratum_keys)
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        population.withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy(*stratum_keys).orderBy(
                    "encounter_id", *VESSEL_ID_COLUMNS
                )
            ),
        )
        .filter(F.col("draw") <= per_stratum)
        .join(
            population.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size")),
            stratum_keys,
        )
        .select(*population.columns, "stratum_size", weight.alias("weight"))
    )


def _explode_by_vessel(encounters: DataFrame) -> DataFrame:
    """Return one row per encounter and vessel, excluding self-encounters."""
    sides = explode_sides(drop_self_encounters(encounters))
    return materialize(
        sides.select("vessel_id", "other_vessel_id", "start_time", "end_time")
    )


def _explode_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each row into one row per `day` (days since the epoch) that overlaps [start, end)."""
    return df.withColumn(
        "day",
        F.explode(
            F.sequence(period_index(start, DAY), floor_div(F.unix_micros(end) - 1, DAY))
        ),
    )


def _interval_deltas(start: str, end: str, output_col: str) -> Column:
    """Generate two (`output_col`, change) rows per interval: +1 at the start and -1 at the end."""
    deltas = [
        F.struct(F.col(bound).alias(output_col), F.lit(delta).alias("change"))
        for bound, delta in ((start, 1), (end, -1))
    ]
    return F.inline(F.array(*deltas))
