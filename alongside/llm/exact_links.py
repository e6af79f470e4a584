"""Count exact Jaccard links within groups of candidate sets, without materializing the pairs.

A small group is processed by a single task. Large groups are first pruned in linear time using two bounds. Sets
with too many unique shingles cannot have a link. The *core* sets, those within half the maximum distance of the
group's majority shingles, are all linked to each other because Jaccard distance satisfies the triangle inequality.
The remaining work is partitioned into blocks, and each pair of blocks is a *tile* that is compared independently.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.graph.components import min_reachable_nodes
from alongside.llm.arrays import map_buckets, run_lengths, run_starts
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import materialize

BLOCK_SETS = 512
BLOCK_SHINGLES = 500_000
TILE_CHUNK_BYTES = 1 << 22
MATRIX_COLUMNS = 4096


def compute_exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Compute (node, root, links) rows from the materialized (group, node, copies, size, shingles) `members`.

    Summing `links` over a node's rows gives the total copies of the other sets it is linked to. The node-to-root
    edges have the same connected components as the full link graph.
    """
    large_groups = materialize(
        members.groupBy("group")
        .agg(_block_count(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    tiles = members.join(large_groups, "group", "left_anti").withColumns(
        {"tile": F.col("group"), "side": F.lit(0)}
    )
    if large_groups.isEmpty():
        return _compare(tiles, threshold)

    candidates = materialize(
        _prune_isolated_members(
            members.join(large_groups, "group", "left_semi"), threshold
        )
    )
    group_stats = candidates.groupBy("group").agg(
        _block_count(~F.col("core")).alias("rim_blocks"),
        _block_count(F.col("core")).alias("core_blocks"),
        F.expr("min(node) FILTER (WHERE core) AS root"),
        F.expr("sum(copies) FILTER (WHERE core) AS core_copies"),
    )
    candidates = candidates.join(materialize(group_stats), "group")
    core_links = candidates.filter("core").selectExpr(
        "node", "root", "core_copies - copies AS links"
    )
    return _compare(
        tiles.unionByName(_replicate_to_tiles(candidates).select(tiles.columns)),
        threshold,
    ).unionByName(core_links)


def _block_count(condition: Column) -> Column:
    total_shingles = F.sum(F.when(condition, F.col("size")))
    return F.ceil(
        F.greatest(F.count_if(condition) / BLOCK_SETS, total_shingles / BLOCK_SHINGLES)
    )


def _prune_isolated_members(members: DataFrame, threshold: float) -> DataFrame:
    """Drop members with too many unique shingles to have a link, and flag those in their group's `core`."""
    shingle_counts = materialize(
        members.select("group", "node", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    # The collected list is bounded: it is shorter than twice the group's average set size.
    majority_shingles = (
        shingle_counts.join(members.groupBy("group").count(), "group")
        .filter("2 * holders > count")
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("majority"))
    )
    distance = 1 - F.col("common") / (
        F.col("size") + F.array_size("majority") - F.col("common")
    )
    return (
        members.join(unique_counts.hint("merge"), "node", "left")
        .filter(
            F.coalesce("private", F.lit(0)) <= (1 - threshold) * F.col("size") + 1e-6
        )
        .join(allow_skew_split(majority_shingles), "group", "left")
        .withColumn("common", F.array_size(F.array_intersect("shingles", "majority")))
        .select(
            *members.columns,
            F.coalesce(distance <= (1 - threshold) / 2, F.lit(False)).alias("core"),
        )
    )


def _replicate_to_tiles(crowd: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its block. `side` distinguishes the two blocks (0 on the diagonal)."""
    node_hash = F.xxhash64("node")
    non_core_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    block_id = F.when(
        F.col("core"), non_core_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(F.col("core"), non_core_blocks).otherwise(non_core_blocks + core_blocks)
        - 1,
    )
    return (
        crowd.filter(non_core_blocks > 0)
        .select("*", block_id.alias("own"), F.explode(paired_block_ids).alias("other"))
        .withColumn(
            "tile",
            F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")),
        )
        .withColumn("side", F.signum(F.col("own") - F.col("other")).cast("int"))
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    return map_buckets(
        tiles.select("tile", "side", "node", "copies", "shingles"),
        "tile",
        lambda table: _compare_tiles(table, threshold),
        "node long, root long, links long",
        TILE_CHUNK_BYTES,
    )


def _compare_tiles(table: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, sides = (
        table[name].to_numpy() for name in ("node", "copies", "side")
    )
    sets = table["shingles"].combine_chunks()
    offsets = sets.offsets.to_numpy()
    shingles = sets.values.to_numpy()
    roots = np.empty_like(nodes)
    link_counts = np.empty_like(nodes)
    for start, end in itertools.pairwise(
        [*run_starts(table["tile"].to_numpy()), len(table)]
    ):
        sizes = np.diff(offsets[start : end + 1])
        tile_sides = sides[start:end]
        intersections = _intersection_sizes(
            shingles[offsets[start] : offsets[end]], sizes
        )
        adjacency = (
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        ) & (tile_sides[:, None] == -tile_sides)
        np.fill_diagonal(adjacency, False)
        link_counts[start:end] = adjacency @ copies[start:end]
        roots[start:end] = nodes[
            start + min_reachable_nodes(end - start, *adjacency.nonzero())
        ]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles. Valid off the diagonal only."""
    order = shingles.argsort()
    counts = run_lengths(run_starts(shingles[order]), len(shingles))
    rows = np.arange(len(sizes)).repeat(sizes)[order[(counts > 1).repeat(counts)]]
    columns = np.arange(np.count_nonzero(counts > 1)).repeat(counts[counts > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start, end in itertools.pairwise(
        [*run_starts(columns // MATRIX_COLUMNS), len(columns)]
    ):
        matrix = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        matrix[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += matrix @ matrix.T
    return intersections
