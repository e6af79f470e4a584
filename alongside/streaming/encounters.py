"""Streaming encounter detection and merging. Both reuse the batch operators, so results match the batch jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside import schemas
from alongside.days import DateRange
from alongside.functions.times import DAY, EPOCH, period_index
from alongside.operators.detection import DetectionConfig, detect_encounters
from alongside.operators.merging import (
    PAIR_KEYS,
    MergeConfig,
    filter_eligible_encounters,
    filter_by_min_duration,
    merge_encounters,
    with_pair_keys,
)
from alongside.operators.skew import broadcast_if_small
from alongside.sources.scratch import materialize
from alongside.sources.table import MonthlyTable, Table, daily_layout, monthly_layout
from alongside.streaming.changes import KeyedTable, UpsertJob
from alongside.streaming.job import MAX_DELAY, MicroBatch, StreamJob, is_on_time

ELIGIBLE_ROWS = schemas.schema_of(
    *schemas.RAW_ENCOUNTERS,
    schemas.required("vessel_1_id", schemas.TEXT, "Vessel of segment 1."),
    schemas.required("vessel_2_id", schemas.TEXT, "Vessel of segment 2."),
    schemas.required(
        "copies",
        schemas.LONG,
        "How often the row counts, by the repeats in the segment map.",
    ),
)


class StreamingDetection(StreamJob):
    """Write each UTC day's raw encounters once the allowed lateness for that day has passed.

    A day's points depend on its first and last report, so reports are buffered in a table until the day closes
    and then removed. Written rows are never updated. Reports that are not on time go to the `late` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detection: DetectionConfig = DetectionConfig(),
    ):
        super().__init__(spark, folder)
        self.detection = detection
        self.waiting = Table(
            spark,
            f"{folder}/open_days",
            schemas.POSITIONS,
            replace(daily_layout("ts"), rebalance=False),
        )
        self.late = Table(
            spark,
            f"{folder}/late_reports",
            schemas.RECEIVED_POSITIONS,
            daily_layout("received_at"),
        )
        self.table = MonthlyTable(
            spark, f"{folder}/raw_encounters", schemas.RAW_ENCOUNTERS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(schemas.RECEIVED_POSITIONS.names)

    def store(self, batch: MicroBatch) -> None:
        first_open_day = self.waiting.properties.get(
            "first_open_day", (date.min - EPOCH).days
        )
        # The second condition only matters for out-of-order input, where it prevents reopening a closed day.
        is_accepted = is_on_time() & (period_index("ts", DAY) >= first_open_day)
        max_received_at = batch.rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if max_received_at is not None:
            first_open_day = max(first_open_day, (max_received_at - MAX_DELAY) // DAY)

        batch.append(self.late, batch.rows.filter(~is_accepted))
        batch.append(
            self.waiting,
            batch.rows.filter(is_accepted).drop("received_at"),
            {"first_open_day": first_open_day},
        )
        self._finish(
            [
                day
                for day in self.waiting.partitions
                if (date.fromisoformat(day) - EPOCH).days < first_open_day
            ]
        )

    def close(self) -> None:
        self._finish(self.waiting.partitions)

    def _finish(self, days: list[str]) -> None:
        """Write the encounters for `days`, then drop their buffered reports.

        The first write is idempotent, so it is safe to repeat if the job stops before the second.
        """
        if days:
            encounters_df = detect_encounters(self.waiting.read(days), self.detection)
            self.table.replace_days(
                DateRange.of(map(date.fromisoformat, days)), encounters_df
            )
            self.waiting.replace(days, None)


class StreamingMerge(UpsertJob):
    """Incrementally update the merged encounters table as raw encounters arrive in any order.

    All eligible rows are retained, since a late row may connect two encounters or extend one to the minimum
    duration. Each batch re-merges only its own vessel pairs, and only around the time range of its rows.
    """

    #: Initial number of days to read on either side of a batch. The margin grows if an encounter extends past it.
    margin_days = 2
    #: Maximum number of grid cells to push down as a filter on the measures. Larger batches rely on the join alone.
    max_named_cells = 1000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        segment_map: DataFrame,
        measures: DataFrame,
        bad_segments: DataFrame | None = None,
        merging: MergeConfig = MergeConfig(),
    ):
        super().__init__(spark, folder)
        self.segment_map = segment_map
        self.measures = measures
        self.bad_segments = bad_segments
        self.merging = merging
        self.history = MonthlyTable(spark, f"{folder}/eligible", ELIGIBLE_ROWS)
        self.table = KeyedTable(
            spark,
            f"{folder}/encounters",
            schemas.ENCOUNTERS,
            schemas.ENCOUNTER_KEY,
            monthly_layout("start_time"),
        )

    def store(self, batch: MicroBatch) -> None:
        measures = self.measures_for(batch.rows)
        eligible_df = filter_eligible_encounters(
            batch.rows, self.segment_map, measures, self.bad_segments, self.merging
        )
        new_df = materialize(eligible_df.drop("gridcode"))
        days = self._days_in_reach(new_df)
        if days is None:
            return
        batch.append(self.history, new_df)
        merged_df, days = self._meetings_around(_get_pair_time_ranges(new_df), days)
        pair_ranges_df = _get_pair_time_ranges(merged_df)
        stale_df = self.table.read(
            lambda df: _filter_overlapping(
                df.filter(days.hold("start_time")), pair_ranges_df
            )
        )
        self.table.upsert(
            batch, filter_by_min_duration(merged_df, self.merging), stale_df
        )

    def measures_for(self, raw_df: DataFrame) -> DataFrame:
        """Return the measures that `raw_df` may need. Small batches skip most of a table that is sorted by cell."""
        cells = (
            raw_df.select(self.merging.gridcode())
            .distinct()
            .take(self.max_named_cells + 1)
        )
        if len(cells) > self.max_named_cells:
            return self.measures
        return self.measures.filter(F.col("gridcode").isin([code for (code,) in cells]))

    def _meetings_around(
        self, pair_ranges_df: DataFrame, days: DateRange
    ) -> tuple[DataFrame, DateRange]:
        """Return the complete merged encounters that overlap each pair's time range, and their date range.

        The minimum duration filter is not applied.
        """
        no_minimum_config = replace(self.merging, min_minutes=None)
        margin = timedelta(self.margin_days)
        while True:
            scan_range = DateRange(days.first - margin, days.last + margin)
            history_df = with_pair_keys(self.history.read_days(scan_range)).join(
                pair_ranges_df, list(PAIR_KEYS), "left_semi"
            )
            merged_df = materialize(
                _filter_overlapping(
                    merge_encounters(history_df, no_minimum_config), pair_ranges_df
                )
            )
            days = self._days_in_reach(merged_df)
            if days.first in scan_range and days.last in scan_range:
                return merged_df, days
            margin *= 4

    def _days_in_reach(self, df: DataFrame) -> DateRange | None:
        """Return the date range of `df`, padded on both sides by the merge gap, or None if `df` is empty."""
        start, end = df.agg(
            F.min(F.unix_micros("start_time")), F.max(F.unix_micros("end_time"))
        ).first()
        if start is None:
            return None
        first_day = (start - self.merging.gap) // DAY
        last_day = (end + self.merging.gap) // DAY
        return DateRange(EPOCH + timedelta(first_day), EPOCH + timedelta(last_day))


def _get_pair_time_ranges(df: DataFrame) -> DataFrame:
    """Return the earliest start time (`since`) and latest end time (`until`) for each vessel pair."""
    pair_ranges_df = (
        with_pair_keys(df)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("start_time").alias("since"), F.max("end_time").alias("until"))
    )
    return broadcast_if_small(materialize(pair_ranges_df))


def _filter_overlapping(
    encounters_df: DataFrame, pair_ranges_df: DataFrame
) -> DataFrame:
    """Return the encounters that overlap their vessel pair's time range."""
    same_pair = (F.col("vessel_1_id") == F.col("low_id")) & (
        F.col("vessel_2_id") == F.col("high_id")
    )
    overlaps = (F.col("start_time") < F.col("until")) & (
        F.col("since") < F.col("end_time")
    )
    return encounters_df.join(pair_ranges_df, same_pair & overlaps, "left_semi")
