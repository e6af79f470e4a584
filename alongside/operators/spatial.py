"""Exact distance joins on the sphere, implemented as equi-joins on grid cells.

Space is divided into cubic cells in Earth-centred coordinates. A chord is never longer than its arc, so two
points within a given distance differ by at most that much along each axis. Only rows that share a cell are
compared, and neither the poles nor the antimeridian need special handling.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName
from alongside.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from alongside.functions.times import HOUR, period_index
from alongside.operators.boxes import AXES, bounding_box, chord_km, vector_length
from alongside.operators.bundles import repartition_in_batches
from alongside.sources.scratch import materialize

# Wider cells mean less row replication but more candidates that fail the distance test. Data at sea is mostly
# sparse, so replication costs more than the extra candidates.
CELL_RADII = 6
# Floating-point tolerance (one micrometre) for when a bound is used in place of an exact distance.
TOLERANCE_KM = 1e-9
# Microclusters are this many times narrower than the radius, so most lie entirely inside or outside it.
MICROCLUSTERS_PER_RADIUS = 8
# Cells with more rows than this are salted to spread their pairs over several tasks.
ROWS_PER_LANE = 2000
# A cell with up to this many members is stored as one row, so its pairs can be generated without a join.
ROWS_PER_LIST = 256
# Rows are shuffled by *region*: a cube with this many cells per side, within a time bucket of this length.
REGION_CELLS = 32
REGION_TIME_BUCKET = 3 * HOUR


def cell_key_of(
    place: Sequence[Column], size_km: float, by: Sequence[str] = ()
) -> Column:
    """Return the cell key for an (x, y, z) position. Rows that differ in the `by` columns get different cells."""
    return _cell_key([F.floor(coord / size_km) for coord in place], by)


def voxel_of(size_km: float) -> Column:
    """Return the indices of the voxel containing (lat, lon). Unlike hashed cell keys, these never collide."""
    return F.struct(
        [
            F.floor(coord / size_km).alias(axis)
            for axis, coord in zip(AXES, cartesian_km())
        ]
    )


def explode_box_to_cells(
    rows: DataFrame,
    low: Sequence[Column],
    high: Sequence[Column],
    size_km: float | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replicate each row to every `cell` that intersects its bounding box from `low` to `high`.

    Also adds `overhang`, a bitmask with a bit set for each axis on which the cell is not the box's first.
    """
    replicated, indices, overhang_mask = _explode_cell_range(
        rows, *_cell_range(low, high, size_km)
    )
    return replicated.select(
        *rows.columns,
        _cell_key(indices, by).alias("cell"),
        overhang_mask.alias("overhang"),
    )


def explode_to_nearby_cells(
    rows: DataFrame,
    place: Sequence[Column],
    buffer_km: float | Column,
    size_km: float | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replicate each row to every `cell` within `buffer_km` of its position."""
    low = [coord - buffer_km for coord in place]
    high = [coord + buffer_km for coord in place]
    return explode_box_to_cells(rows, low, high, size_km, by)


def shared_cells(
    rows: DataFrame,
    low: Sequence[Column],
    high: Sequence[Column],
    size_km: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialize each `cell` that intersects two or more rows' bounding boxes, with its members in `copies`.

    `occupancy` is the member count. A dense cell is split over several rows, each holding a chunk of the array.
    Most rows at sea share no cell with another row and are filtered out before materialization. Cells whose members
    all have a common `overhang` bit are dropped too, since those members also share the previous cell on that axis.

    Rows are replicated to cells only after the shuffle, so nearly all are shuffled once, batched with the rest of
    their track for better compression. When `by` includes a timestamp, a hotspot is spread over many regions.
    """
    dtypes = dict(rows.dtypes)
    occupancy = F.col("occupancy")
    coarse_keys = [
        period_index(name, REGION_TIME_BUCKET) if dtypes[name] == "timestamp" else name
        for name in by
    ]
    first, last = _cell_range(low, high, size_km)
    region_rows, region_indices, _ = _explode_cell_range(
        rows, _region_of(first), _region_of(last)
    )
    shuffled = _repartition_by_region(
        region_rows.select(
            *rows.columns, _cell_key(region_indices, coarse_keys).alias("region")
        ),
        by,
    )

    replicated, indices, overhang_mask = _explode_cell_range(shuffled, first, last)
    member = F.struct(*rows.columns, overhang_mask.alias("overhang"))
    num_chunks = F.ceil(occupancy / min(ROWS_PER_LIST, ROWS_PER_LANE))
    cell_window = Window.partitionBy("region", "cell")
    cells = (
        replicated.filter(
            _cell_key(_region_of(indices), coarse_keys) == F.col("region")
        )
        .select("region", _cell_key(indices, by).alias("cell"), member.alias("copy"))
        .withColumns(
            {
                "occupancy": F.count("*").over(cell_window),
                "common": F.bit_and("copy.overhang").over(cell_window),
            }
        )
        .filter((occupancy > 1) & (F.col("common") == 0))
        .groupBy("region", "cell", "occupancy", F.pmod(F.xxhash64("copy"), num_chunks))
        .agg(F.collect_list("copy").alias("copies"))
    )
    return materialize(cells.select("cell", "occupancy", "copies"), codec="zstd")


def build_pair_index(
    points: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build a `shared_cells` index in which any two points within `radius_km` share a cell."""
    low, high = (
        [coord + sign * radius_km / 2 for coord in cartesian_km()] for sign in (-1, 1)
    )
    return shared_cells(points, low, high, cell_size_km(radius_km), by)


def explode_cell_members(cells: DataFrame) -> DataFrame:
    """Explode the output of `shared_cells` into one row per member, with `cell`, `occupancy` and `overhang`."""
    return cells.select("cell", "occupancy", F.inline("copies"))


def self_join_on_cell(
    cells: DataFrame, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered pair of rows that share a cell in the output of `shared_cells`, exactly once.

    The row with the greater id has its columns prefixed with 'near_'. Two boxes have disjoint `overhang` masks
    only in the first cell that they share, so no deduplication pass is needed.
    A cell stored in several chunks is self-joined, and salted if it is very dense: one side is hashed to a salt
    value (`lane`), and the other is replicated for every salt value.
    """
    member_columns = cells.schema["copies"].dataType.elementType.names
    near_columns = [f"near_{name}" for name in member_columns]
    is_first_shared_cell = F.col("overhang").bitwiseAND(F.col("near_overhang")) == 0
    is_canonical_pair = is_first_shared_cell & (
        F.col(id_column) < F.col(f"near_{id_column}")
    )
    is_single_chunk = F.col("occupancy") == F.size("copies")

    local_pairs = (
        cells.filter(is_single_chunk)
        .select("copies", F.inline("copies"))
        .select(*member_columns, F.inline("copies").alias(*near_columns))
    )
    local_pairs = local_pairs.filter(
        functools.reduce(
            operator.and_, _range_equality_conditions(by), is_canonical_pair
        )
    )

    members = explode_cell_members(cells.filter(~is_single_chunk))
    num_salts = F.ceil(F.col("occupancy") / ROWS_PER_LANE)
    salted = members.withColumn("lane", F.pmod(F.xxhash64(id_column), num_salts))
    replicated = members.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left, right = (
        side.withColumn("cell", F.col("cell").bitwiseXOR(F.col("lane")))
        for side in (salted, replicated)
    )
    joined_pairs = left.join(
        as_near(right).hint("merge"), [*_cell_join_conditions(by), is_canonical_pair]
    )
    return local_pairs.union(joined_pairs.select(*member_columns, *near_columns)).drop(
        "overhang", *[f"near_{name}" for name in ("overhang", *by)]
    )


def find_close_pairs(
    cells: DataFrame, radius_km: float, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs in the output of `build_pair_index` that are at most `radius_km` apart, with `distance_km`."""
    return _with_distance(
        self_join_on_cell(cells, id_column, by).filter(is_within(radius_km))
    )


def self_join_within(
    points: DataFrame, radius_km: float, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered pair of points that match on `by` and are at most `radius_km` apart, with `distance_km`."""
    return find_close_pairs(
        build_pair_index(points, radius_km, by), radius_km, id_column, by
    )


def join_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    how: str = "inner",
    cell_radii: float = CELL_RADII,
) -> DataFrame:
    """Join each point to the targets that match on `by` and are at most `radius_km` away.

    Both sides need `lat` and `lon`. The targets' columns get the prefix 'near_', and `distance_km` is added.
    `how` is 'inner' or 'left'. The targets are replicated, so they should be the smaller side.
    For dense targets, a smaller `cell_radii` is faster.
    """
    size_km = cell_size_km(radius_km, cell_radii)
    replicated_targets = as_near(
        explode_to_nearby_cells(targets, cartesian_km(), radius_km, size_km, by).drop(
            "overhang"
        )
    )
    # Spark's size estimates ignore the replication and could trigger an oversized broadcast. Static targets are
    # materialized to expose their true size, and targets with a time or other key always use a sort-merge join.
    replicated_targets = (
        replicated_targets.hint("merge") if by else materialize(replicated_targets)
    )
    keyed_points = points.withColumn("cell", cell_key_of(cartesian_km(), size_km, by))
    joined = keyed_points.join(
        replicated_targets, [*_cell_join_conditions(by), is_within(radius_km)], how
    )
    return _with_distance(joined).drop(
        "cell", *[f"near_{name}" for name in ("cell", *by)]
    )


def count_microcluster_contacts(
    points: DataFrame, radius_km: float, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the points within `radius_km` of each point, including itself, without enumerating every pair.

    The points in one small voxel form a microcluster, identified by its minimum id (`huddle`); they are all within
    the radius of each other. A microcluster entirely inside or outside a point's radius is resolved from its bounding
    box. Only the rest need exact distance checks, so dense areas cost far less than a pairwise comparison.

    Returns `by`, the point's id, `huddle` and `contacts`, which is positive. A (point, microcluster) pair can have
    several rows, whose `contacts` should be summed.
    """
    coordinates = dict(zip(AXES, cartesian_km()))
    members = points.withColumns(coordinates).withColumn(
        "cube", voxel_of(radius_km / MICROCLUSTERS_PER_RADIUS)
    )
    microclusters = members.groupBy(*by, "cube").agg(
        F.min(id_column).alias("huddle"),
        F.count("*").alias("contacts"),
        *bounding_box(),
    )
    low = [F.col(f"low_{axis}") for axis in AXES]
    high = [F.col(f"high_{axis}") for axis in AXES]
    position = [F.col(axis) for axis in AXES]
    min_distance = vector_length(
        [
            F.greatest(lo - coord, coord - hi, F.lit(0.0))
            for coord, lo, hi in zip(position, low, high)
        ]
    )
    max_distance = vector_length(
        [
            F.greatest(coord - lo, hi - coord)
            for coord, lo, hi in zip(position, low, high)
        ]
    )

    size_km = cell_size_km(radius_km, cell_radii=3)
    replicated = explode_box_to_cells(
        microclusters,
        [lo - radius_km for lo in low],
        [hi + radius_km for hi in high],
        size_km,
        by,
    )
    candidates = (
        points.select(*by, id_column, "lat", "lon")
        .withColumns(coordinates)
        .withColumn("cell", cell_key_of(position, size_km, by))
        .join(replicated.hint("merge"), ["cell", *by])
        .filter(min_distance <= chord_km(radius_km) + TOLERANCE_KM)
    )
    is_contained = max_distance <= chord_km(radius_km) - TOLERANCE_KM
    location_groups = members.groupBy(
        *by, "cube", F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")
    )
    boundary_matches = (
        candidates.filter(~is_contained)
        .drop("contacts")
        .join(
            location_groups.agg(F.count("*").alias("contacts")).hint("merge"),
            [*by, "cube"],
        )
        .filter(is_within(radius_km))
    )
    columns = [*by, id_column, "huddle", "contacts"]
    return (
        candidates.filter(is_contained)
        .select(columns)
        .unionByName(boundary_matches.select(columns))
    )


def is_within(radius_km: float) -> Column:
    """Check whether (lat, lon) and (near_lat, near_lon) are within `radius_km`, with a cheap latitude prefilter."""
    max_degrees = math.degrees((radius_km + TOLERANCE_KM) / EARTH_RADIUS_KM)
    lat_out_of_range = (F.abs("lat") > 90) | (F.abs("near_lat") > 90)
    passes_prefilter = (
        F.abs(F.col("lat") - F.col("near_lat")) <= max_degrees
    ) | lat_out_of_range
    return passes_prefilter & (
        haversine_km("lat", "lon", "near_lat", "near_lon") <= radius_km
    )


def cell_size_km(radius_km: float, cell_radii: float = CELL_RADII) -> float:
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    return cell_radii * radius_km


def as_near(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except `keys` with 'near_'."""
    return rows.toDF(
        *[name if name in keys else f"near_{name}" for name in rows.columns]
    )


def _cell_range(
    low: Sequence[Column], high: Sequence[Column], size_km: float | Column
) -> tuple[list[Column], list[Column]]:
    """Return the indices of the first and last cells that a bounding box intersects."""
    first = [F.floor((start - TOLERANCE_KM) / size_km) for start in low]
    return first, [F.floor((end + TOLERANCE_KM) / size_km) for end in high]


def _region_of(indices: Sequence[Column]) -> list[Column]:
    """Map cell indices to regions, centred on the axes so that the equator and main meridians are not boundaries."""
    return [F.floor(index / REGION_CELLS + 0.5) for index in indices]


def _repartition_by_region(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by `region`. If `by` includes a timestamp, the rows form tracks and are shuffled in batches.

    Each batch stores its ids once. Timestamps are encoded as offsets from the start of the region's time bucket,
    so they repeat across batches and compress very well.
    """
    timestamp_columns = [
        name for name, dtype in rows.dtypes if name in by and dtype == "timestamp"
    ]
    if not timestamp_columns:
        return rows.repartition("region")
    bucket_starts = {
        f"_start_{name}": period_index(name, REGION_TIME_BUCKET) * REGION_TIME_BUCKET
        for name in timestamp_columns
    }
    offsets = {
        name: F.pmod(F.unix_micros(name), F.lit(REGION_TIME_BUCKET))
        for name in timestamp_columns
    }
    id_columns = [
        name
        for name, dtype in rows.dtypes
        if (dtype == "string" or name in by) and name not in timestamp_columns
    ]
    shuffled = repartition_in_batches(
        rows.withColumns(bucket_starts).withColumns(offsets),
        ["region"],
        [*id_columns, *bucket_starts],
    )
    decoded_timestamps = {
        name: F.timestamp_micros(F.col(start) + F.col(name))
        for name, start in zip(timestamp_columns, bucket_starts)
    }
    return shuffled.withColumns(decoded_timestamps).drop(*bucket_starts)


def _explode_cell_range(
    rows: DataFrame, first: Sequence[Column], last: Sequence[Column]
) -> tuple[DataFrame, list[Column], Column]:
    """Replicate each row to every cell from `first` to `last`. Return the rows, cell indices and overhang bitmask."""
    bounds = [index.alias(f"_first_{axis}") for axis, index in zip(AXES, first)]
    bounds += [index.alias(f"_last_{axis}") for axis, index in zip(AXES, last)]
    starts = [F.col(f"_first_{axis}") for axis in AXES]
    nx, ny, nz = (
        F.col(f"_last_{axis}") - start + 1 for axis, start in zip(AXES, starts)
    )
    flat_index = F.col("_copy")
    offsets = [
        flat_index % nx,
        F.floor(flat_index / nx) % ny,
        F.floor(flat_index / (nx * ny)),
    ]
    overhang_mask = sum(
        F.when(offset > 0, bit).otherwise(0) for offset, bit in zip(offsets, (1, 2, 4))
    )
    replicated = rows.select("*", *bounds).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), nx * ny * nz - 1))
    )
    return (
        replicated,
        [start + offset for start, offset in zip(starts, offsets)],
        overhang_mask,
    )


def _cell_key(indices: Sequence[Column], by: Sequence[ColumnOrName]) -> Column:
    """Hash a cell to a single long, which Spark can radix sort. Hash collisions only add candidates."""
    return F.xxhash64(*indices, *by)


def _cell_join_conditions(by: Sequence[str]) -> list[Column]:
    return [F.col("cell") == F.col("near_cell"), *_range_equality_conditions(by)]


def _range_equality_conditions(by: Sequence[str]) -> list[Column]:
    """Express equality on the `by` columns as range predicates, so that the cell remains the only equi-join key."""
    return [
        F.col(name).between(F.col(f"near_{name}"), F.col(f"near_{name}")) for name in by
    ]


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "distance_km", haversine_km("lat", "lon", "near_lat", "near_lon")
    )
