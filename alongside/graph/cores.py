"""Per-node cohesion metrics: k-core decomposition and triangle counting."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alongside.graph import symmetrize_edges, degrees
from alongside.graph.components import connected_components
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import IterationState, keeps_only_result, materialize

# A bound decrease may propagate only one hop per iteration, so cascade it through entire chains at this interval.
PASSES_PER_CASCADE = 4


@keeps_only_result
def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (node, core_number) for distinct undirected (source, target) edges without self-loops.

    A node's core number is the largest k for which it belongs to a subgraph with minimum degree k. Starting
    from the degrees and repeatedly taking the h-index of the neighbours' bounds converges to it from above
    (Lu, Zhou, Zhang and Stanley, 2016). Each iteration only revisits neighbours of nodes whose bound decreased.
    """
    checkpoints = IterationState(edges.sparkSession)
    arcs = materialize(
        symmetrize_edges(edges.select("source", "target")).toDF("node", "neighbor")
    )
    bounds = checkpoints.store(
        arcs.groupBy("node").agg(F.count("*").alias("bound"), F.lit(True).alias("fell"))
    )
    for iteration in itertools.count(1):
        frontier = bounds.filter("fell").selectExpr("node AS neighbor")
        if frontier.isEmpty():
            return bounds.select(
                "node", F.col("bound").cast("int").alias("core_number")
            )
        if iteration % PASSES_PER_CASCADE:
            affected = allow_skew_split(
                arcs.join(frontier, "neighbor", "left_semi").select("node").distinct()
            )
            new_bounds = _h_index(
                arcs.join(affected, "node", "left_semi"), bounds.drop("fell")
            )
            pending = F.lit(False)
        else:
            new_bounds = _propagate_bound_decrements(arcs, bounds.drop("fell"))
            pending = F.col("fell")
        bound = F.least("bound", "lowered")
        updated = bounds.join(new_bounds.toDF("node", "lowered"), "node", "left")
        bounds = checkpoints.store(
            updated.select("node", bound, pending | (bound < F.col("bound"))).toDF(
                *bounds.columns
            )
        )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return (node, triangles) for nodes that belong to at least one triangle.

    Each edge is oriented towards its higher-degree endpoint. This caps the out-degree at sqrt(2 * edges), even
    for hubs, and each triangle is found exactly once by intersecting two adjacency lists.
    """
    node_degrees = allow_skew_split(degrees(edges))
    endpoints = [
        F.struct(F.col(f"{col}_degree").alias("degree"), F.col(col).alias("node"))
        for col in ("source", "target")
    ]
    oriented_edges = materialize(
        edges.join(node_degrees.toDF("source", "source_degree"), "source")
        .join(node_degrees.toDF("target", "target_degree"), "target")
        .select(
            F.least(*endpoints)["node"].alias("low"),
            F.greatest(*endpoints)["node"].alias("high"),
        )
    )
    adjacency_lists = allow_skew_split(
        oriented_edges.groupBy("low").agg(F.collect_list("high").alias("above_low"))
    )
    return (
        oriented_edges.join(adjacency_lists, "low")
        .join(adjacency_lists.toDF("high", "above_high"), "high")
        .select(
            "low",
            "high",
            F.explode(F.array_intersect("above_low", "above_high")).alias("highest"),
        )
        .select(F.explode(F.array("low", "high", "highest")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangles"))
    )


def _h_index(arcs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the largest h per node such that at least h neighbours have a bound of h or more.

    Neighbours are pre-aggregated by bound, which keeps window partitions small even for high-degree nodes.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("bound"))
    )
    return (
        arcs.join(allow_skew_split(bounds).toDF("neighbor", "bound"), "neighbor")
        .groupBy("node", "bound")
        .count()
        .withColumn("supported", F.least("bound", cumulative_count))
        .groupBy("node")
        .agg(F.max("supported").alias("bound"))
    )


def _propagate_bound_decrements(arcs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Decrement bounds by one across entire chains of dependent nodes.

    A neighbour supports a node if its bound is at least as high. A node with no more support than its bound is
    critical: losing any supporter lowers its bound. A single decrement therefore cascades through a whole
    connected component of critical nodes with the same bound.
    """
    supports = (
        arcs.join(bounds, "node")
        .join(bounds.toDF("neighbor", "other"), "neighbor")
        .filter("other >= bound")
    )
    critical = materialize(
        supports.groupBy("node", "bound").count().filter("count <= bound")
    )
    critical_bounds = critical.select("node", "bound")
    edges = arcs.join(critical_bounds, "node").join(
        critical_bounds.toDF("neighbor", "bound"), ["neighbor", "bound"]
    )
    components = connected_components(
        edges.selectExpr("node AS source", "neighbor AS target")
    ).join(critical, "node")
    affected_components = allow_skew_split(
        components.filter("count < bound").select("component").distinct()
    )
    return components.join(affected_components, "component").selectExpr(
        "node", "bound - 1"
    )
