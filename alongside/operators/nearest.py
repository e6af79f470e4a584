"""K-nearest-neighbour search with no distance limit, using hierarchical voxel pruning."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions.geo import cartesian_km, haversine_km
from alongside.operators.boxes import (
    AXES,
    bounding_box,
    max_box_distance,
    voxel_index,
    min_box_distance,
)
from alongside.operators.skew import allow_skew_split
from alongside.operators.spatial import as_near
from alongside.sources.scratch import materialize

# The coarsest size splits the globe into its eight octants.
VOXEL_SIZES_KM = (8192, 1024, 128, 16, 2)
# Distances between nearly antipodal points can have a rounding error of a few centimetres.
ROUNDING_TOLERANCE_KM = 1e-3


def find_nearest_targets(
    points: DataFrame,
    targets: DataFrame,
    k: int,
    point_key: Sequence[str],
    target_id: str,
) -> DataFrame:
    """Join each point to its `k` nearest targets, adding 'near_'-prefixed target columns, `distance_km` and `rank`.

    Both inputs require `lat` and `lon`. Ties are broken by ascending `target_id`.
    """
    distance_window = Window.partitionBy(*point_key).orderBy(
        "distance_km", f"near_{target_id}"
    )
    return (
        find_knn_candidates(
            points, limit_targets_per_location(targets, k, target_id), k
        )
        .withColumn("distance_km", haversine_km("lat", "lon", "near_lat", "near_lon"))
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
    )


def limit_targets_per_location(
    targets: DataFrame, k: int, target_id: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the first `k` targets by id at each location, since the rest cannot be among any point's `k` nearest."""
    rank_at_location = F.row_number().over(
        Window.partitionBy(*keys, "lat", "lon").orderBy(target_id)
    )
    return (
        targets.withColumn("rank", rank_at_location)
        .filter(F.col("rank") <= k)
        .drop("rank")
    )


def find_knn_candidates(points: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return candidate (point, target) pairs that include each point's `k` nearest targets.

    For each point voxel, target voxels are pruned if they lie beyond a distance guaranteed to cover `k` targets.
    Both sides are then subdivided, and child voxels inherit their parent's candidates.
    """
    coordinates = dict(zip(AXES, cartesian_km()))
    points, targets = (
        materialize(df.withColumns(coordinates)) for df in (points, targets)
    )
    corners = itertools.product((-1, 0), repeat=len(AXES))
    octants = F.array(
        [
            F.struct([F.lit(i).cast("long").alias(a) for i, a in zip(corner, AXES)])
            for corner in corners
        ]
    )
    voxel_pairs = (
        points.select(voxel_index(VOXEL_SIZES_KM[0]).alias("cube"))
        .distinct()
        .select("cube", F.explode(octants))
    )

    for parent_size_km, size_km in itertools.pairwise(VOXEL_SIZES_KM):
        voxel_keys = voxel_index(parent_size_km).alias("parent"), voxel_index(
            size_km
        ).alias("cube")
        aggregates = *bounding_box(), F.count("*").alias("rows")
        point_voxels, target_voxels = (
            df.groupBy(*voxel_keys).agg(*aggregates) for df in (points, targets)
        )
        voxel_window = Window.partitionBy("cube")
        covers_k_targets = (
            F.sum("near_rows").over(voxel_window.orderBy("farthest")) >= k
        )
        voxel_pairs = (
            voxel_pairs.toDF("parent", "near_parent")
            .join(allow_skew_split(point_voxels), "parent")
            .join(allow_skew_split(as_near(target_voxels)), "near_parent")
            .select(
                "cube", "near_cube", "near_rows", min_box_distance(), max_box_distance()
            )
            .toDF("cube", "near_cube", "near_rows", "nearest", "farthest")
            .withColumn("reach", F.when(covers_k_targets, F.col("farthest")))
            .withColumn("reach", F.min("reach").over(voxel_window))
            .filter(
                F.col("reach").isNull()
                | (F.col("nearest") <= F.col("reach") + ROUNDING_TOLERANCE_KM)
            )
            .select("cube", "near_cube")
        )

    points, targets = (
        df.withColumn("cube", voxel_index(VOXEL_SIZES_KM[-1])).drop(*AXES)
        for df in (points, targets)
    )
    candidate_targets = materialize(voxel_pairs.join(as_near(targets), "near_cube"))
    return points.join(candidate_targets, "cube").drop("cube", "near_cube")
