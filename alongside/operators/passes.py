"""Detect close passes between consecutive grid timestamps, which the point-based search misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.geo import cartesian_km
from alongside.functions.times import seconds_between
from alongside.operators.boxes import (
    AXES,
    bounding_box,
    max_box_distance,
    voxel_index,
    min_box_distance,
    vector_length,
)
from alongside.operators.bundles import repartition_in_batches
from alongside.operators.resample import Grid
from alongside.operators.skew import allow_skew_split
from alongside.operators.spatial import (
    TOLERANCE_KM,
    as_near,
    cell_size_km,
    explode_cell_members,
    self_join_on_cell,
    shared_cells,
)
from alongside.sources.scratch import materialize

DISPLACEMENT_COLUMNS = tuple(f"move_{axis}" for axis in AXES)
END_COLUMNS = tuple(f"end_{axis}" for axis in AXES)
# In cells with more steps than this, steps are grouped first instead of being paired directly.
DENSE_CELL_STEPS = 100
# Voxel size at each level for grouping steps by position and displacement, in multiples of the search radius.
STEP_GROUP_RADII = (2, 1 / 2, 1 / 8, 1 / 32)


def find_close_passes(
    points: DataFrame,
    radius_km: float = 0.5,
    max_step_km: float = 10,
    grid: Grid = Grid(),
    crowd: int = DENSE_CELL_STEPS,
) -> DataFrame:
    """Find segment pairs that come within `radius_km` between two grid timestamps but are outside it at both.

    Positions are linearly interpolated between consecutive points. Steps longer than `max_step_km` are
    dropped as errors.
    """
    # The relative position of the two segments starts at `offset` and changes by `relative_motion` over the step.
    offset = [F.col(f"near_{axis}") - F.col(axis) for axis in AXES]
    relative_motion = [
        F.col(f"near_{name}") - F.col(name) for name in DISPLACEMENT_COLUMNS
    ]
    closest_approach_fraction = F.try_divide(
        -sum(o * d for o, d in zip(offset, relative_motion)),
        sum(d * d for d in relative_motion),
    )

    def distance_at(fraction: Column | float) -> Column:
        return vector_length(
            [o + d * fraction for o, d in zip(offset, relative_motion)]
        )

    return (
        find_candidate_step_pairs(points, radius_km, max_step_km, grid, crowd)
        .filter((distance_at(0.0) > radius_km) & (distance_at(1.0) > radius_km))
        .withColumn("share", closest_approach_fraction)
        .filter(F.col("share").between(0, 1))
        .select(
            "ts",
            F.col("seg_id").alias("seg_id_1"),
            F.col("near_seg_id").alias("seg_id_2"),
            distance_at(F.col("share")).alias("closest_km"),
            (F.col("share") * grid.step_seconds).alias("seconds_after"),
        )
        .filter(F.col("closest_km") <= radius_km)
    )


def find_candidate_step_pairs(
    points: DataFrame,
    radius_km: float = 0.5,
    max_step_km: float = 10,
    grid: Grid = Grid(),
    crowd: int = DENSE_CELL_STEPS,
) -> DataFrame:
    """Return unique pairs of simultaneous steps whose padded bounding boxes share a cell, covering all close passes."""
    # A segment has at most one point per grid timestamp, so this window is bounded by the time range.
    segment_window = Window.partitionBy("seg_id").orderBy("ts")
    # Shuffle steps as lat/lon endpoints. Each end repeats the next step's start, so it adds little after compression.
    steps = (
        repartition_in_batches(points.select("seg_id", "ts", "lat", "lon"), ["seg_id"])
        .withColumns(
            {
                f"end_{name}": F.lead(name).over(segment_window)
                for name in ("ts", "lat", "lon")
            }
        )
        .filter(seconds_between("ts", "end_ts") == grid.step_seconds)
        .drop("end_ts")
    )
    axis_endpoints = list(zip(cartesian_km(), cartesian_km("end_lat", "end_lon")))
    steps = steps.filter(
        vector_length([end - start for start, end in axis_endpoints]) <= max_step_km
    )
    lower_bounds = [F.least(*endpoints) - radius_km / 2 for endpoints in axis_endpoints]
    upper_bounds = [
        F.greatest(*endpoints) + radius_km / 2 for endpoints in axis_endpoints
    ]
    cells = shared_cells(
        steps,
        lower_bounds,
        upper_bounds,
        max(cell_size_km(radius_km), max_step_km / 2),
        ["ts"],
    )

    pairs = self_join_on_cell(
        cells.filter(F.col("occupancy") <= crowd), "seg_id", ["ts"]
    )
    pairs = _to_cartesian_steps(_to_cartesian_steps(pairs), "near_")
    dense_steps = _to_cartesian_steps(
        explode_cell_members(cells.filter(F.col("occupancy") > crowd))
    )
    return (
        pairs
        if dense_steps.isEmpty()
        else pairs.union(
            _pair_steps_hierarchically(dense_steps, radius_km).select(pairs.columns)
        )
    )


def _to_cartesian_steps(steps: DataFrame, prefix: str = "") -> DataFrame:
    """Convert the lat/lon columns with the given `prefix` to Cartesian start, end and displacement columns."""
    lat_lon_columns = [prefix + name for name in ("lat", "lon", "end_lat", "end_lon")]
    endpoints = F.struct(
        *cartesian_km(*lat_lon_columns[:2]), *cartesian_km(*lat_lon_columns[2:])
    )
    displacements = {
        prefix + name: F.col(prefix + end) - F.col(prefix + axis)
        for name, end, axis in zip(DISPLACEMENT_COLUMNS, END_COLUMNS, AXES)
    }
    # `inline` prevents predicate pushdown from duplicating these expressions in downstream filters.
    cartesian_steps = steps.select(
        "*",
        F.inline(F.array(endpoints)).alias(
            *[prefix + name for name in AXES + END_COLUMNS]
        ),
    )
    return cartesian_steps.withColumns(displacements).drop(*lat_lon_columns)


def _pair_steps_hierarchically(steps: DataFrame, radius_km: float) -> DataFrame:
    """Pair progressively finer groups of a cell's steps, expanding only the pairs whose bounds allow a close pass."""
    group_key = F.col("cell")
    group_pairs = steps.select(group_key, group_key.alias("near_cell")).distinct()
    for scale in STEP_GROUP_RADII:
        parent_key = group_key
        group_key = F.xxhash64(
            group_key, voxel_index(scale * radius_km, AXES + DISPLACEMENT_COLUMNS)
        )
        group_bounds = steps.groupBy(
            parent_key.alias("parent"), group_key.alias("flock")
        ).agg(*bounding_box(AXES + DISPLACEMENT_COLUMNS + END_COLUMNS))
        group_pairs = materialize(
            group_pairs.toDF("parent", "near_parent")
            .join(allow_skew_split(group_bounds), "parent")
            .join(allow_skew_split(as_near(group_bounds)), "near_parent")
            .filter(_is_pass_candidate(radius_km))
            .select("flock", "near_flock")
        )
    members = steps.withColumn("flock", group_key)
    return (
        group_pairs.join(members, "flock")
        .join(as_near(members), "near_flock")
        .filter(
            "cell = near_cell AND ts = near_ts AND seg_id < near_seg_id AND overhang & near_overhang = 0"
        )
    )


def _is_pass_candidate(radius_km: float) -> Column:
    """Check whether two steps could be outside the radius at both ends with enough relative motion to enter it."""
    max_relative_motion = max_box_distance(DISPLACEMENT_COLUMNS)
    distance_bound = F.hypot(max_relative_motion, F.lit(radius_km)) + TOLERANCE_KM
    may_exceed_radius = (
        F.least(max_box_distance(AXES), max_box_distance(END_COLUMNS))
        > radius_km - TOLERANCE_KM
    )
    return (
        (max_relative_motion > 0)
        & may_exceed_radius
        & (
            F.greatest(min_box_distance(AXES), min_box_distance(END_COLUMNS))
            <= distance_bound
        )
    )
