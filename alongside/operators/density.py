"""Exact spatial density clustering (DBSCAN) that avoids pairwise comparisons in dense areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import cartesian_km
from alongside.graph.components import connected_components
from alongside.operators.boxes import (
    AXES,
    bounding_box,
    chord_km,
    max_box_distance,
    voxel_index,
    min_box_distance,
)
from alongside.operators.skew import allow_skew_split
from alongside.operators.spatial import (
    TOLERANCE_KM,
    as_near,
    voxel_of,
    is_within,
    join_within,
    self_join_within,
)
from alongside.sources.scratch import materialize

# Ratio of the radius to the voxel size used for linking, where one point represents each voxel.
VOXELS_PER_RADIUS = 6


def density_clusters(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """Return (node, is_core, cluster) for points with a unique `node`, `lat` and `lon`.

    A core point has at least `min_points` within the radius, itself included. Connected core points form a cluster,
    labelled with their minimum node. Other points take the minimum cluster of a neighbouring core point, or null.
    """
    # Points in a voxel of half the radius are all neighbours, so a dense voxel contains only core points. That
    # leaves few undecided points in any one area, and counting their neighbours takes linear time.
    voxelized = points.select(
        "node", "lat", "lon", voxel_of(radius_km / 2).alias("cube")
    )
    sparse_voxels = (
        voxelized.groupBy("cube").count().filter(F.col("count") < min_points)
    )
    undecided = voxelized.join(
        allow_skew_split(sparse_voxels), "cube", "left_semi"
    ).drop("cube")
    non_core_points = materialize(
        join_within(voxelized, undecided, radius_km, cell_radii=3)
        .groupBy("near_node", "near_lat", "near_lon")
        .count()
        .filter(F.col("count") < min_points)
        .toDF("node", "lat", "lon", "count")
    )
    core_points = materialize(
        _cluster_connected_points(
            voxelized.join(non_core_points, "node", "left_anti"), radius_km
        )
    )
    border_points = join_within(
        core_points, non_core_points, radius_km, cell_radii=3
    ).select(F.col("near_node").alias("node"), "cluster")
    non_core_labels = (
        border_points.unionByName(
            non_core_points.select("node"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.lit(False).alias("is_core"), F.min("cluster").alias("cluster"))
    )
    return core_points.select(
        "node", F.lit(True).alias("is_core"), "cluster"
    ).unionByName(non_core_labels)


def _cluster_connected_points(points: DataFrame, radius_km: float) -> DataFrame:
    """Label each point with its `cluster`: the minimum node reachable in hops of at most the radius.

    Each voxel is represented by its minimum node, and comparing representatives resolves nearly all edges.
    Only voxel pairs that might be connected but are still in different components are checked in detail.
    """
    voxel_km = radius_km / VOXELS_PER_RADIUS
    voxelized = materialize(
        points.select("node", "lat", "lon", voxel_of(voxel_km).alias("cube"))
    )
    representatives = (
        voxelized.groupBy("cube")
        .agg(F.min(F.struct("node", "lat", "lon")).alias("it"))
        .select("cube", "it.*")
    )
    # Every point is less than two voxel widths from its representative.
    candidate_pairs = materialize(
        self_join_within(representatives, radius_km + 4 * voxel_km, "node")
    )

    confirmed_pairs = candidate_pairs.filter(F.col("distance_km") <= radius_km)
    components = connected_components(
        confirmed_pairs.select("node", "near_node").toDF("source", "target")
    )
    component = F.coalesce("group", "node")
    near_component = F.coalesce("near_group", "near_node")
    undecided = (
        candidate_pairs.join(components.toDF("node", "group"), "node", "left")
        .join(components.toDF("near_node", "near_group"), "near_node", "left")
        .filter(component != near_component)
        .select(
            "cube",
            "near_cube",
            component.alias("source"),
            near_component.alias("target"),
        )
    )
    edges = _find_connecting_edges(
        materialize(undecided), voxelized, radius_km, voxel_km
    )
    voxel_clusters = (
        representatives.join(components.toDF("node", "group"), "node", "left")
        .withColumn("group", component)
        .join(connected_components(edges).toDF("group", "cluster"), "group", "left")
        .select("cube", F.coalesce("cluster", "group").alias("cluster"))
    )
    return voxelized.join(voxel_clusters, "cube").drop("cube")


def _find_connecting_edges(
    undecided: DataFrame, points: DataFrame, radius_km: float, voxel_km: float
) -> DataFrame:
    """Return (source, target) of the (cube, near_cube, source, target) rows with a point pair within the radius.

    Bounding boxes prune voxel pairs, and one sample point from each voxel can confirm an edge. Only the remaining
    pairs are subdivided, which limits the work to the narrow boundary where two components almost connect.
    """
    cartesian_points = points.withColumns(dict(zip(AXES, cartesian_km())))
    edges = undecided.select("source", "target").limit(0)
    parent_km = voxel_km
    while not undecided.isEmpty():
        parent_voxels = undecided.select(
            F.explode(F.array("cube", "near_cube")).alias("parent")
        )
        boxes = materialize(
            cartesian_points.withColumn("parent", voxel_index(parent_km))
            .join(parent_voxels, "parent", "left_semi")
            .groupBy("parent", voxel_index(voxel_km).alias("cube"))
            .agg(*bounding_box(), F.min(F.struct("lat", "lon")).alias("sample"))
            .select("*", "sample.*")
        )
        # Boxes that have shrunk to points are decided by their samples.
        can_subdivide = max_box_distance() - min_box_distance() > TOLERANCE_KM
        pairs = materialize(
            undecided.toDF("parent", "near_parent", "source", "target")
            .join(boxes, "parent")
            .join(as_near(boxes), "near_parent")
            .filter(min_box_distance() <= chord_km(radius_km) + TOLERANCE_KM)
            .select(
                *undecided.columns,
                is_within(radius_km).alias("proven"),
                can_subdivide.alias("open"),
            )
        )
        confirmed = pairs.filter("proven").select("source", "target").distinct()
        edges = edges.union(confirmed)
        undecided = (
            pairs.filter("open")
            .join(confirmed, ["source", "target"], "left_anti")
            .select(undecided.columns)
        )
        parent_km, voxel_km = voxel_km, voxel_km / 4
    return edges
