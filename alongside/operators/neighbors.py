"""Exact neighbour search for grid points, with cost proportional to output size even in dense areas.

Close pairs are enumerated directly in sparse cells. That would take quadratic time in dense cells, so each
operator uses a separate strategy for those.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.geo import cartesian_km
from alongside.functions.times import DAY, period_index
from alongside.operators.nearest import limit_targets_per_location
from alongside.operators.spatial import (
    as_near,
    cell_key_of,
    cell_size_km,
    build_pair_index,
    find_close_pairs,
    explode_cell_members,
    count_microcluster_contacts,
    join_within,
)
from alongside.sources.scratch import materialize

# A cell is dense when its occupancy exceeds both this multiple of the requested neighbour count and MIN_CROWD.
DENSE_CELL_FACTOR = 10
MIN_CROWD = 250
# Use small cells in dense areas, where extra candidate pairs cost more than replicating points.
DENSE_CELL_RADII = 2
# Minimum search radius (1 mm).
MIN_RADIUS_KM = 1e-6

_INSTANT_KEYS = ("day", "ts")


def nearest_neighbors(points: DataFrame, radius_km: float, k: int) -> DataFrame:
    """Find each grid point's `k` nearest other segments within `radius_km` at the same timestamp.

    Returns one row per point and neighbour: the point's columns, the neighbour's prefixed with 'near_',
    `distance_km` and `rank`. Ties are broken by ascending segment id. The result is partitioned by segment and day.
    Points in dense cells use an expanding-radius search that stops once `k` neighbours are found.
    """
    density_threshold = max(DENSE_CELL_FACTOR * k, MIN_CROWD)
    candidates, dense_points = _split_sparse_pairs_and_dense_points(
        points, radius_km, density_threshold
    )
    if dense_points is not None:
        radii_km = geometric_radii(
            _find_sparse_radius_km(dense_points, radius_km, density_threshold),
            radius_km,
            factor=2,
        )
        # Search for k + 1 because each point also matches itself.
        dense_pairs = expanding_radius_search(
            dense_points,
            dense_points,
            radii_km,
            k + 1,
            ["seg_id", "ts"],
            "seg_id",
            _INSTANT_KEYS,
        )
        candidates = candidates.unionByName(
            dense_pairs.filter(F.col("seg_id") != F.col("near_seg_id")).drop("rank")
        )
    return _keep_k_nearest(
        candidates.repartition("seg_id", "day"),
        ["seg_id", *_INSTANT_KEYS],
        "near_seg_id",
        k,
    )


def nest_neighbors(points: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Add a `neighbors` array to each point, sorted nearest first and empty if there are none."""
    fields = [
        F.col(name).alias(name.removeprefix("near_"))
        for name in neighbors.columns
        if name.startswith("near_")
    ]
    neighbor_arrays = neighbors.groupBy("seg_id", *_INSTANT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("rank", "distance_km", *fields))).alias(
            "nested"
        )
    )
    # Unlike a join on the timestamp, this preserves both inputs' partitioning by segment and day.
    timestamp_window = (
        Window.partitionBy("seg_id", "day")
        .orderBy("ts")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        points.unionByName(neighbor_arrays, allowMissingColumns=True)
        .withColumn(
            "neighbors",
            F.coalesce(
                F.first("nested", ignorenulls=True).over(timestamp_window), F.array()
            ),
        )
        .filter(F.col("nested").isNull())
        .select("seg_id", "ts", *points.drop("seg_id", "ts").columns, "neighbors")
    )


def neighbor_contacts(points: DataFrame, radius_km: float) -> DataFrame:
    """Return (seg_id, ts, huddle, contacts) rows covering all neighbours within `radius_km`, with no limit.

    A point's `contacts` sum to its neighbour count. `huddle` is a neighbour's segment or, in dense cells, a
    microcluster's representative segment, so the rows form the same connected components as the close pairs.
    """
    pairs, dense_points = _split_sparse_pairs_and_dense_points(
        points.select("seg_id", *_INSTANT_KEYS, "lat", "lon"), radius_km, MIN_CROWD
    )
    contacts = pairs.select(
        "seg_id", "ts", F.col("near_seg_id").alias("huddle"), F.lit(1).alias("contacts")
    )
    if dense_points is None:
        return contacts
    self_match_correction = dense_points.select(
        "seg_id", "ts", F.col("seg_id").alias("huddle"), F.lit(-1).alias("contacts")
    )
    return contacts.unionByName(
        count_microcluster_contacts(dense_points, radius_km, "seg_id", ["ts"])
    ).unionByName(self_match_correction)


def count_neighbors(points: DataFrame, radius_km: float) -> DataFrame:
    """Compute each grid point's `neighbor_count`: the other segments within `radius_km` at the same timestamp."""
    points = materialize(
        points.select("seg_id", *_INSTANT_KEYS, "lat", "lon"), codec="zstd"
    )
    counts = (
        neighbor_contacts(points, radius_km)
        .groupBy("seg_id", "ts")
        .agg(F.sum("contacts").alias("contacts"))
    )
    # Partition by segment and day so the shuffled rows compress well.
    return (
        counts.unionByName(points.select("seg_id", "ts", F.lit(0).alias("contacts")))
        .withColumn("day", period_index("ts", DAY))
        .repartition("seg_id", "day")
        .groupBy("seg_id", *_INSTANT_KEYS)
        .agg(F.sum("contacts").alias("neighbor_count"))
        .drop("day")
    )


def expanding_radius_search(
    points: DataFrame,
    targets: DataFrame,
    radii_km: Sequence[float],
    k: int,
    point_key: Sequence[str],
    target_id: str,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Find each point's `k` nearest targets within the largest of `radii_km`, which must be ascending.

    Returns the columns of `join_within` plus `rank`. Ties are broken by ascending `target_id`. Once a point has
    `k` matches within a radius, those are its nearest targets and it is excluded from wider searches.
    """
    targets = materialize(limit_targets_per_location(targets, k, target_id, join_keys))

    def search_within_radius(pending_points: DataFrame, radius_km: float) -> DataFrame:
        pairs = join_within(
            pending_points, targets, radius_km, join_keys, cell_radii=DENSE_CELL_RADII
        )
        return _keep_k_nearest(pairs, point_key, f"near_{target_id}", k)

    results = []
    for radius_km in radii_km[:-1]:
        matches = search_within_radius(points, radius_km).withColumn(
            "found", F.count("*").over(Window.partitionBy(*point_key))
        )
        results.append(materialize(matches.filter(F.col("found") == k).drop("found")))
        points = materialize(
            points.join(
                results[-1].filter(F.col("rank") == 1), list(point_key), "left_anti"
            )
        )
        if points.isEmpty():
            break
    else:
        results.append(search_within_radius(points, radii_km[-1]))
    return functools.reduce(DataFrame.unionByName, results)


def geometric_radii(start_km: float, end_km: float, factor: float) -> list[float]:
    """Return radii that grow by `factor`, from approximately `start_km` to exactly `end_km`."""
    num_steps = max(0, math.ceil(math.log(end_km / start_km, factor)))
    return [end_km / factor**step for step in range(num_steps, -1, -1)]


def _split_sparse_pairs_and_dense_points(
    points: DataFrame, radius_km: float, density_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the close pairs in both directions, excluding dense-dense pairs, and the dense points (or None).

    A point is dense if it is replicated to any cell with occupancy above `density_threshold`. Each pair is
    generated in exactly one cell, so skipping those cells only omits pairs of two dense points.
    """
    cells = build_pair_index(points, radius_km, _INSTANT_KEYS)
    is_dense = F.col("occupancy") > density_threshold
    pairs = find_close_pairs(
        cells.filter(~is_dense), radius_km, "seg_id", _INSTANT_KEYS
    )
    if cells.filter(is_dense).isEmpty():
        return _symmetrize_pairs(pairs, points.columns), None

    dense_points = materialize(
        explode_cell_members(cells.filter(is_dense)).select(points.columns).distinct()
    )
    dense_flags = dense_points.select("seg_id", "ts", F.lit(True).alias("crowded"))
    pairs = pairs.join(dense_flags, ["seg_id", "ts"], "left").join(
        as_near(dense_flags, ["ts"]), ["near_seg_id", "ts"], "left"
    )
    return (
        _symmetrize_pairs(
            pairs.filter(F.col("crowded").isNull() | F.col("near_crowded").isNull()),
            points.columns,
        ),
        dense_points,
    )


def _symmetrize_pairs(pairs: DataFrame, point_columns: Sequence[str]) -> DataFrame:
    """Emit each unordered pair in both directions."""
    own_columns = [name for name in point_columns if name not in _INSTANT_KEYS]
    near_columns = [f"near_{name}" for name in own_columns]
    swapped = F.struct(
        [
            F.col(source).alias(name)
            for source, name in zip(
                near_columns + own_columns, own_columns + near_columns
            )
        ]
    )
    return pairs.select(
        *_INSTANT_KEYS,
        "distance_km",
        F.inline(F.array(F.struct(*own_columns, *near_columns), swapped)),
    )


def _find_sparse_radius_km(
    points: DataFrame, radius_km: float, density_threshold: int
) -> float:
    """Find a radius small enough that no cell has more than `density_threshold` distinct locations."""
    locations = points.select("ts", "lat", "lon").distinct()
    while radius_km > MIN_RADIUS_KM:
        cell_counts = locations.groupBy(
            cell_key_of(cartesian_km(), cell_size_km(radius_km), ["ts"])
        ).count()
        max_occupancy = cell_counts.agg(F.max("count")).first()[0]
        if max_occupancy <= density_threshold:
            break
        radius_km /= 2 ** math.ceil(math.log(max_occupancy / density_threshold, 4))
    return radius_km


def _keep_k_nearest(
    pairs: DataFrame, point_key: Sequence[str], tiebreaker: str, k: int
) -> DataFrame:
    distance_window = Window.partitionBy(*point_key).orderBy("distance_km", tiebreaker)
    return pairs.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= k
    )
