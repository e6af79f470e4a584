"""Resample irregular fixes to *points* on a regular time grid, so that tracks can be compared."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.geo import dead_reckon, unwrap_longitude, wrap_longitude
from alongside.functions.times import DAY, SECOND, ceil_div, floor_div, period_index
from alongside.operators.ordered import HOUR_KEYS, with_hour


@dataclass(frozen=True)
class Grid:
    """Settings for resampling tracks to the time grid.

    The defaults reproduce the established encounter tables, including two known quirks. `true_headings` and
    `shortest_way` each correct one of them.
    """

    step_seconds: int = 600
    #: Gaps of this length or more are not interpolated. Also the maximum extrapolation time.
    max_gap_seconds: int = 3600
    #: Extend each day's track at both ends by dead reckoning.
    extrapolate: bool = True
    #: If False, the course in radians is interpreted as degrees, so extrapolation always heads roughly north.
    true_headings: bool = False
    #: If False, longitude is not unwrapped, so a leg across the antimeridian goes the long way around the globe.
    shortest_way: bool = False

    def __post_init__(self) -> None:
        if self.step_seconds <= 0 or self.max_gap_seconds < 0:
            raise ValueError(
                "the grid step must be positive and the gap must not be negative"
            )


CORRECTED_GRID = Grid(true_headings=True, shortest_way=True)


def resample(fixes: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Resample each segment's track to the grid, one UTC day at a time.

    Resampling never crosses midnight, so a day gives the same result alone or in a longer run. Returns seg_id, day
    (days since the epoch), ts, lat, lon, speed and point_density, partitioned by segment and day.
    `point_density` is 1 where reports are at least as frequent as the grid, and decreases as they get sparser.
    """
    step_micros = grid.step_seconds * SECOND
    grid_rows = _explode_grid_instants(_prune_fixes_for_grid(fixes, step_micros), grid)

    grid_at = F.col("at")
    fix_at = F.col("fix_at")
    previous_at = F.col("previous_at")
    is_interpolated = F.col("connected") & (grid_at <= fix_at)
    fraction = (grid_at - previous_at) / (fix_at - previous_at)

    heading = F.col("course_rad") if grid.true_headings else F.radians("course_rad")
    extrapolated_lat, extrapolated_lon = dead_reckon(
        "lat", "lon", "speed", heading, (grid_at - fix_at) / SECOND
    )
    if grid.shortest_way:
        interpolated_lon = wrap_longitude(
            _lerp("previous_lon", unwrap_longitude("lon", "previous_lon"), fraction)
        )
    else:
        interpolated_lon = _lerp("previous_lon", F.col("lon"), fraction)
    gap_micros = F.when(is_interpolated, fix_at - previous_at).otherwise(
        grid_at - fix_at
    )

    return grid_rows.select(
        "seg_id",
        "day",
        F.timestamp_micros(grid_at).alias("ts"),
        F.when(is_interpolated, _lerp("previous_lat", F.col("lat"), fraction))
        .otherwise(extrapolated_lat)
        .alias("lat"),
        F.when(is_interpolated, interpolated_lon)
        .otherwise(extrapolated_lon)
        .alias("lon"),
        F.when(is_interpolated, _lerp("previous_speed", F.col("speed"), fraction))
        .otherwise(F.col("speed"))
        .alias("speed"),
        (
            F.rint(100 * step_micros / F.greatest(gap_micros, F.lit(step_micros))) / 100
        ).alias("point_density"),
    )


def _prune_fixes_for_grid(fixes: DataFrame, step_micros: int) -> DataFrame:
    """Keep only the first two fixes and the last of each grid step; the others cannot affect any point.

    The window is partitioned by clock hour. At most a few hundred fixes per day remain, even for the busiest
    segment.
    """
    hour_window = Window.partitionBy("seg_id", *HOUR_KEYS).orderBy("ts")
    slot = F.col("slot")
    is_interior = F.lag(slot, 2).over(hour_window).eqNullSafe(slot) & F.lead(slot).over(
        hour_window
    ).eqNullSafe(slot)
    return (
        with_hour(fixes)
        .withColumn("slot", period_index("ts", step_micros))
        .withColumn("enclosed", is_interior)
        .filter(~F.col("enclosed"))
    )


def _explode_grid_instants(fixes: DataFrame, grid: Grid) -> DataFrame:
    """Explode each fix into one row per grid timestamp (`at`) that it covers, with the previous fix's values.

    A fix covers the grid timestamps since the previous fix. The first and last fixes of a day also cover the
    extrapolated timestamps before and after them.
    """
    step_micros = grid.step_seconds * SECOND
    max_gap_micros = grid.max_gap_seconds * SECOND
    extrapolation_limit = max_gap_micros if grid.extrapolate else 0
    fix_at = F.col("fix_at")
    previous_at = F.col("previous_at")
    day_start = F.col("day") * DAY
    day_window = Window.partitionBy("seg_id", "day").orderBy("hour", "ts")

    legs = (
        fixes.withColumn("fix_at", F.unix_micros("ts"))
        .withColumns(
            {
                "number": F.row_number().over(day_window),
                "is_last": F.lead("fix_at").over(day_window).isNull(),
                "previous_at": F.lag("fix_at").over(day_window),
                **{
                    f"previous_{name}": F.lag(name).over(day_window)
                    for name in ("lat", "lon", "speed")
                },
            }
        )
        .withColumn(
            "connected", (F.col("number") > 1) & (fix_at - previous_at < max_gap_micros)
        )
    )
    range_start = (
        F.when(
            F.col("number") == 1, F.greatest(day_start, fix_at - extrapolation_limit)
        )
        .when(~F.col("connected"), fix_at)
        .when(F.col("number") == 2, previous_at)
        .otherwise(previous_at + 1)
    )
    range_end = F.when(
        F.col("is_last"), F.least(day_start + (DAY - 1), fix_at + extrapolation_limit)
    ).otherwise(fix_at)
    return (
        legs.withColumns(
            {
                "first_slot": ceil_div(range_start, step_micros),
                "last_slot": floor_div(range_end, step_micros),
            }
        )
        .filter(F.col("first_slot") <= F.col("last_slot"))
        .withColumn("slot", F.explode(F.sequence("first_slot", "last_slot")))
        .withColumn("at", F.col("slot") * step_micros)
        .filter(F.col("connected") | (F.col("at") != fix_at))
    )


def _lerp(start: str, end: Column, fraction: Column) -> Column:
    """Interpolate linearly, with exact results at both endpoints and for constant values."""
    return F.when(F.col(start) == end, end).otherwise(
        F.col(start) * (1 - fraction) + end * fraction
    )
