"""The merge job, which rebuilds the encounter table from the raw table.

Every run is a full refresh because segment-to-vessel assignments can change retroactively.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from alongside import schemas
from alongside.days import ALL_TIME, DateRange
from alongside.jobs import build_run_metadata
from alongside.operators.merging import (
    MergeConfig,
    filter_eligible_encounters,
    merge_encounters,
)
from alongside.sources.catalog import open_target
from alongside.sources.readers import read, read_raw_encounters, read_segment_maps
from alongside.sources.scratch import scratch_scope
from alongside.sources.table import MonthlyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeJob:
    """Merge the raw encounters at `raw` into the monthly table `target` (a path or catalog name)."""

    raw: str
    #: Locations of segment-to-vessel maps, each optionally in the form 'ID::location'.
    segment_maps: Sequence[str]
    spatial_measures: str
    target: str
    bad_segments: str | None = None
    merging: MergeConfig = MergeConfig()
    labels: Mapping[str, str] | None = None

    def table(self, spark: SparkSession) -> MonthlyTable:
        return open_target(spark, self.target, schemas.ENCOUNTERS)

    def run(self, spark: SparkSession, days: DateRange = ALL_TIME) -> MonthlyTable:
        """Merge the raw encounters that start within `days` and overwrite the entire table with the result."""
        table = self.table(spark)
        eligible_encounters = filter_eligible_encounters(
            read_raw_encounters(spark, self.raw, days),
            read_segment_maps(spark, self.segment_maps),
            read(spark, self.spatial_measures, schemas.SPATIAL_MEASURES),
            (
                read(spark, self.bad_segments, schemas.BAD_SEGMENTS)
                if self.bad_segments
                else None
            ),
            self.merging,
        )
        sources = {
            "raw_encounters": self.raw,
            "segment_maps": list(self.segment_maps),
            "spatial_measures": self.spatial_measures,
            "bad_segments": self.bad_segments,
        }
        description = "Encounters: one row per meeting of two vessels at sea, merged from raw encounters."
        metadata = build_run_metadata(
            description, sources, asdict(self.merging), days, self.labels
        )
        with scratch_scope(spark):
            table.overwrite(
                merge_encounters(eligible_encounters, self.merging), metadata
            )
        log.info(
            "rebuilt %s from raw encounters of %s to %s",
            self.target,
            days.first,
            days.last,
        )
        return table
