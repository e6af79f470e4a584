"""Jobs that write auxiliary tables derived from position reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from alongside import schemas
from alongside.days import ALL_TIME, DateRange
from alongside.jobs import build_run_metadata
from alongside.operators.neighbors import count_neighbors
from alongside.operators.positions import (
    map_fixes,
    rejected_reports,
    filter_usable_reports,
)
from alongside.operators.resample import Grid, resample
from alongside.sources.readers import read_positions
from alongside.sources.scratch import scratch_scope
from alongside.sources.table import MonthlyTable, Table


def quarantine_invalid_reports(reports: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the invalid reports and their rejection reasons; return the valid reports."""
    reason_field = schemas.required(
        "reason", schemas.TEXT, "Why the report cannot be used."
    )
    table = Table(
        reports.sparkSession,
        quarantine_path,
        schemas.schema_of(*reports.schema, reason_field),
    )
    table.overwrite(rejected_reports(reports).hint("rebalance"))
    return filter_usable_reports(reports)


def write_neighbor_counts(
    spark: SparkSession,
    sources: Sequence[str],
    target: str,
    days: DateRange = ALL_TIME,
    radius_km: float = 0.5,
    grid: Grid = Grid(),
) -> MonthlyTable:
    """Count each segment's neighbors within `radius_km` at each grid timestamp and overwrite `days` in `target`."""
    metadata = build_run_metadata(
        "Neighbour counts: how many other segments are near each segment at each grid instant.",
        {"positions": list(sources)},
        {"radius_km": radius_km, "grid": asdict(grid)},
        days,
        None,
    )
    table = MonthlyTable(spark, target, schemas.NEIGHBOR_COUNTS, time="ts")
    with scratch_scope(spark):
        points = map_fixes(
            filter_usable_reports(read_positions(spark, sources, days)),
            lambda fixes: resample(fixes, grid),
        )
        table.replace_days(days, count_neighbors(points, radius_km), metadata)
    return table
