"""Proximity analyses beyond pairwise encounters: track matching, raft detection and hotspot clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alongside.graph.components import list_components
from alongside.operators.density import density_clusters
from alongside.operators.neighbors import neighbor_contacts
from alongside.operators.spatial import join_within
from alongside.schemas import ENCOUNTER_KEY
from alongside.sources.scratch import materialize


def match_tracks(
    points: DataFrame, other_points: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Match each segment in `points` to the segment in another feed that is within `radius_km` most often.

    Returns seg_id, grid_points, match_id, close_points, mean_distance_km and runner_up_points. For a vessel in
    both feeds, close_points is nearly equal to grid_points and runner_up_points is much lower.
    """
    rank_window = Window.partitionBy("seg_id").orderBy(
        F.desc("close_points"), "match_id"
    )
    best_matches = (
        join_within(other_points, points, radius_km, ["ts"])
        .groupBy(
            F.col("near_seg_id").alias("seg_id"), F.col("seg_id").alias("match_id")
        )
        .agg(
            F.count("*").alias("close_points"),
            F.avg("distance_km").alias("mean_distance_km"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= 2)
        .withColumn("runner_up_points", F.lead("close_points").over(rank_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )
    point_counts = points.groupBy("seg_id").agg(F.count("*").alias("grid_points"))
    return point_counts.join(best_matches, "seg_id", "left").fillna(
        0, ["close_points", "runner_up_points"]
    )


def find_rafts(
    points: DataFrame, radius_km: float = 0.5, min_segments: int = 3
) -> DataFrame:
    """Find rafts: connected components at each timestamp, with edges between segments at most `radius_km` apart."""
    # Each edge is emitted from both endpoints. Canonical ordering lets the duplicate compress away.
    endpoints = F.least("seg_id", "huddle").alias("source"), F.greatest(
        "seg_id", "huddle"
    ).alias("target")
    edges = neighbor_contacts(points, radius_km).select(
        "ts", *endpoints, F.col("contacts").alias("weight")
    )
    return list_components(edges, "ts", min_segments).select(
        "ts",
        F.col("nodes")[0].alias("raft_id"),
        F.col("nodes").alias("seg_ids"),
        F.size("nodes").cast("long").alias("segments"),
        (F.col("weight") / 2).cast("long").alias("links"),
    )


def find_hotspots(
    encounters: DataFrame, radius_km: float = 2, min_encounters: int = 5
) -> DataFrame:
    """Cluster encounter locations into hotspots using DBSCAN.

    An encounter is 'core' if at least `min_encounters` (including itself) lie within the radius, 'border' if it
    is within the radius of a core point, and 'noise' otherwise. The hotspot id is the minimum encounter id among
    its core points. A border point is assigned to the hotspot with the lowest id within the radius.
    """
    # The key hash makes the node id unique, and the encounter id prefix determines its sort order.
    node_id = F.concat_ws(
        "|", "encounter_id", F.md5(F.to_json(F.struct(*ENCOUNTER_KEY)))
    )
    coordinates = F.col("mean_latitude").alias("lat"), F.col("mean_longitude").alias(
        "lon"
    )
    locations = materialize(
        encounters.select(*ENCOUNTER_KEY, node_id.alias("node"), *coordinates)
    )
    point_kind = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    hotspot_id = F.substring_index("cluster", "|", 1)
    clustered = locations.join(
        density_clusters(locations, radius_km, min_encounters), "node"
    )
    return clustered.select(
        *ENCOUNTER_KEY, point_kind.alias("point_kind"), hotspot_id.alias("hotspot_id")
    )
