"""The detection job, which updates the raw encounter table incrementally by day."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside import schemas
from alongside.days import ALL_TIME, DateRange
from alongside.functions.times import DAY, period_index, utc_day
from alongside.jobs import build_run_metadata
from alongside.operators.detection import DetectionConfig, detect_encounters
from alongside.operators.positions import filter_usable_reports
from alongside.sources.catalog import open_target
from alongside.sources.readers import TransmitterFilter, read_positions
from alongside.sources.scratch import scratch_scope
from alongside.sources.table import MonthlyTable

log = logging.getLogger(__name__)

# Delay between the end of a day and its scheduled run. Reports received at or after that cutoff are late.
DAILY_RUN_DELAY = timedelta(hours=2)


@dataclass(frozen=True)
class DetectJob:
    """Detect raw encounters in `sources` and write them to the monthly table `target` (a path or catalog name)."""

    #: Locations of position reports, each optionally in the form 'ID::location'.
    sources: Sequence[str]
    target: str
    detection: DetectionConfig = DetectionConfig()
    #: Transmitter allowlist: a list, a SQL query, or '@path' to a file containing either.
    transmitters: TransmitterFilter | None = None
    labels: Mapping[str, str] | None = None

    def table(self, spark: SparkSession) -> MonthlyTable:
        return open_target(spark, self.target, schemas.RAW_ENCOUNTERS)

    def run(self, spark: SparkSession, days: DateRange = ALL_TIME) -> MonthlyTable:
        """Overwrite the rows for `days`, creating the table if needed. Other days are left unchanged."""
        return self._replace(self.table(spark), days)

    def backfill(
        self,
        spark: SparkSession,
        days: DateRange,
        days_per_step: int = 1,
        max_steps: int | None = None,
        afresh: bool = False,
    ) -> list[date]:
        """Backfill a date range in batches and return the days that are still pending.

        Completed days are checkpointed in the same commit as their rows. A rerun with the same arguments,
        after a crash or after reaching `max_steps`, skips exactly those days. Set `afresh` to ignore the
        checkpoint.
        """
        if days.first == date.min or days.last == date.max:
            raise ValueError("a backfill needs a first and a last day")
        table = self.table(spark)
        arguments = {
            name: self._record(days)[name]
            for name in ("sources", "parameters", "last_processed")
        }
        checkpoint = table.properties.get("backfill", {})
        completed_days = (
            set(checkpoint["finished"])
            if checkpoint.get("arguments") == arguments and not afresh
            else set()
        )

        batches = itertools.batched(
            [day for day in days if day.isoformat() not in completed_days],
            days_per_step,
        )
        for batch in itertools.islice(batches, max_steps):
            completed_days |= {day.isoformat() for day in batch}
            self._replace(
                table,
                DateRange.of(batch),
                {
                    "backfill": {
                        "arguments": arguments,
                        "finished": sorted(completed_days),
                    }
                },
            )
        return [day for day in days if day.isoformat() not in completed_days]

    def reprocess_late(
        self,
        spark: SparkSession,
        days: DateRange = ALL_TIME,
        received_since: datetime | None = None,
        run_delay: timedelta = DAILY_RUN_DELAY,
    ) -> list[date]:
        """Reprocess and return the dates in `days` that have late-arriving reports.

        Reports received before `received_since` (e.g. the time of the previous call) are treated as already processed.
        """
        reports = read_positions(
            spark, self.sources, days, self.transmitters, schemas.RECEIVED_POSITIONS
        )
        late_reports = filter_usable_reports(reports).filter(
            missed_daily_run(run_delay)
        )
        if received_since is not None:
            late_reports = late_reports.filter(
                F.col("received_at").isNull() | (F.col("received_at") >= received_since)
            )
        stale_days = sorted(
            row[0] for row in late_reports.select(utc_day("ts")).distinct().collect()
        )
        if stale_days:
            self.run(spark, DateRange.of(stale_days))
        return stale_days

    def _replace(
        self, table: MonthlyTable, days: DateRange, properties: Mapping | None = None
    ) -> MonthlyTable:
        with scratch_scope(table.spark):
            reports = read_positions(table.spark, self.sources, days, self.transmitters)
            encounters = detect_encounters(reports, self.detection)
            table.replace_days(
                days, encounters, {**self._record(days), **(properties or {})}
            )
        log.info(
            "replaced raw encounters from %s to %s in %s",
            days.first,
            days.last,
            self.target,
        )
        return table

    def _record(self, days: DateRange) -> dict:
        transmitters = self.transmitters
        if isinstance(transmitters, DataFrame):
            transmitters = f"DataFrame {transmitters.semanticHash()}"
        elif transmitters is not None and not isinstance(transmitters, str):
            transmitters = list(transmitters)
        return build_run_metadata(
            "Raw encounters: stretches of one UTC day in which two track segments stayed close together.",
            {"positions": list(self.sources)},
            {**asdict(self.detection), "transmitters": transmitters},
            days,
            self.labels,
        )


def missed_daily_run(run_delay: timedelta = DAILY_RUN_DELAY) -> Column:
    """Return whether a report arrived too late for its day's scheduled run. A null `received_at` counts as late."""
    cutoff = (period_index("ts", DAY) + 1) * DAY + run_delay // timedelta(
        microseconds=1
    )
    return F.coalesce(F.unix_micros("received_at") >= cutoff, F.lit(True))
