"""Cluster encounters into types, such as stationary side by side or travelling together, using k-means.

K-means is sensitive to initialization, and each restart on the full table would cost dozens of passes.
Restarts therefore run on a histogram of bounded size, and only the best result is refined on all rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import clamp
from alongside.functions.times import MINUTE, micros_between
from alongside.models import write_report
from alongside.schemas import ENCOUNTER_KEY
from alongside.sources.scratch import materialize

FEATURES = ("z_duration", "z_distance", "z_speed")
# The histogram has at most (2 * 20 + 1) ** 3 bins: narrow ones near the mean, wider ones in the tails.
BINS_PER_SIDE = 20
RESTARTS = 30
# Refinement raises an error if it has not converged after this many passes over all rows.
MAX_PASSES = 500
# Convergence tolerance: refinement stops when no centre moves by more than this many standard deviations.
SETTLED = 2e-3


def cluster_encounters(
    encounters: DataFrame, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Return each encounter's standardized log duration, distance and speed, and its `cluster_id` (0 is slowest).

    The report in `folder` holds the scaling parameters and cluster centres, which suffice to assign new encounters.
    """
    raw_features = (
        F.log(micros_between("start_time", "end_time") / MINUTE),
        "median_distance_km",
        "median_speed_knots",
    )
    unscaled = materialize(
        encounters.select(*ENCOUNTER_KEY, *raw_features).toDF(*ENCOUNTER_KEY, *FEATURES)
    )
    scaling = (
        unscaled.agg(*[_mean_and_stddev(name).alias(name) for name in FEATURES])
        .first()
        .asDict(recursive=True)
    )
    scaled = unscaled.withColumns(
        {
            name: (
                (F.col(name) - stats["mean"]) / stats["deviation"]
                if stats["deviation"]
                else F.lit(0.0)
            )
            for name, stats in scaling.items()
        }
    )
    centres = _refine_centroids(
        scaled, _initialize_centres(scaled, num_clusters), num_clusters
    )
    write_report(
        encounters.sparkSession, folder, {"scaling": scaling, "centres": centres}
    )
    return scaled.withColumn(
        "cluster_id", _nearest_centre(centres)["cluster"] if centres else F.lit(0)
    )


def _mean_and_stddev(name: str) -> Column:
    stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
    return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation"))


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct with the squared `distance` to the nearest centre and that centre's index as `cluster`."""

    def distance_to(centre: Column, index: Column) -> Column:
        distance = sum(
            F.pow(F.col(name) - centre[axis], 2) for axis, name in enumerate(FEATURES)
        )
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    return F.array_min(F.transform(F.lit(centres), distance_to))


def _centroid() -> Column:
    return F.array(*map(F.avg, FEATURES)).alias("centroid")


def _initialize_centres(scaled: DataFrame, num_clusters: int) -> list[list[float]]:
    bins = [
        F.rint(clamp(F.asinh(name) * 6, -BINS_PER_SIDE, BINS_PER_SIDE))
        for name in FEATURES
    ]
    histogram = sorted(
        scaled.groupBy(*bins).agg(_centroid(), F.count("*").alias("rows")).collect()
    )
    if len(histogram) <= num_clusters:
        return [row["centroid"] for row in histogram]
    points = np.array([row["centroid"] for row in histogram])
    weights = np.array([row["rows"] for row in histogram], dtype=float)
    rng = np.random.default_rng(0)
    return min(
        _weighted_kmeans(points, weights, num_clusters, rng) for _ in range(RESTARTS)
    )[1]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means once with k-means++ initialization and return (cost, centres)."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, points.shape[1])), weights
    for _ in range(num_clusters):
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    # The loop terminates: every iteration but the last lowers the cost, and there are finitely many assignments.
    cost = math.inf
    while (new_cost := float(weights @ squared_distances(centres).min(axis=1))) < cost:
        membership = (
            np.eye(num_clusters)[squared_distances(centres).argmin(axis=1)].T * weights
        )
        sizes = membership.sum(axis=1, keepdims=True)
        cost, centres = new_cost, np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centres
        )
    return cost, centres.tolist()


def _refine_centroids(
    scaled: DataFrame, centres: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all rows, seeding each missing cluster with the row farthest from its centre.

    The centres are returned in ascending order of their clusters' mean speed.
    """
    if not centres:
        return []
    for _ in range(MAX_PASSES):
        farthest = F.max(F.struct("nearest.distance", F.array(*FEATURES))).alias(
            "farthest"
        )
        cluster_stats = sorted(
            scaled.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster")
            .agg(_centroid(), farthest)
            .collect()
        )
        max_shift = max(
            np.abs(np.subtract(row["centroid"], centres[row["cluster"]])).max()
            for row in cluster_stats
        )
        distance, outlier = max(row["farthest"] for row in cluster_stats)
        needs_new_cluster = len(cluster_stats) < num_clusters and distance > 1e-24
        if (
            not needs_new_cluster
            and len(cluster_stats) == len(centres)
            and max_shift <= SETTLED
        ):
            return [
                centres[row["cluster"]]
                for row in sorted(cluster_stats, key=lambda row: row["centroid"][::-1])
            ]
        centres = [row["centroid"] for row in cluster_stats] + (
            [outlier] if needs_new_cluster else []
        )
    raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")
