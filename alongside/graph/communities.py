"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.graph import symmetrize_edges
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import (
    IterationState,
    keeps_only_result,
    materialize,
    scratch_scope,
)


@keeps_only_result
def find_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Return (node, community) for undirected (source, target, weight) edges, labelled by minimum node ID.

    At each level, nodes move in parallel to their best neighbouring community while modularity improves by more
    than `min_gain`. Communities are then contracted into the nodes of the next level, until a level gains at
    most `min_gain`. Ties are broken by hash, so the result is deterministic for integer weights.
    """
    graph_state = IterationState(edges.sparkSession)
    label_state = IterationState(edges.sparkSession)
    arcs = symmetrize_edges(materialize(edges))
    labels = arcs.select(
        F.col("source").alias("node"), F.col("source").alias("community")
    ).distinct()
    graph = graph_state.store(
        _with_degrees(arcs.union(labels.withColumn("weight", F.lit(0))))
    )
    total_weight = graph.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return labels

    for level in itertools.count():
        with scratch_scope(edges.sparkSession):
            membership, gain = _optimize_modularity(
                graph, total_weight, min_gain, seed=level
            )
            updated = (
                labels.toDF("member", "node")
                .join(membership, "node")
                .selectExpr("member AS node", "community")
            )
            labels = label_state.store(updated)
            if gain <= min_gain:
                break
            graph = graph_state.store(_with_degrees(_contract(graph, membership)))

    min_ids = labels.groupBy("community").agg(F.min("node").alias("name"))
    return labels.join(allow_skew_split(min_ids), "community").select(
        "node", F.col("name").alias("community")
    )


def _with_degrees(arcs: DataFrame) -> DataFrame:
    """Add the source's weighted `degree` to each arc. Every node has a self-loop that stores its internal weight."""
    degrees = arcs.groupBy("source").agg(F.sum("weight").alias("degree"))
    return arcs.join(allow_skew_split(degrees), "source")


def _optimize_modularity(
    graph: DataFrame, total_weight: float, min_gain: float, seed: int
) -> tuple[DataFrame, float]:
    """Run local moves from singletons and return the best (node, community) membership and its modularity gain."""
    memberships = [
        graph.filter("source = target").selectExpr(
            "source AS node", "source AS community", "degree"
        )
    ]
    scores = []
    # Iterations alternate direction, so convergence requires two in a row without sufficient gain.
    while len(scores) < 3 or max(scores[-2:]) > max(scores[:-2]) + min_gain:
        memberships.append(
            materialize(
                _move_nodes(
                    graph,
                    memberships[-1],
                    total_weight,
                    seed,
                    upwards=len(scores) % 2 == 0,
                )
            )
        )
        scores.append(
            round(memberships[-1].agg(F.sum("modularity_before")).first()[0], 9)
        )
    return (
        memberships[scores.index(max(scores))].select("node", "community"),
        max(scores) - scores[0],
    )


def _move_nodes(
    graph: DataFrame,
    membership: DataFrame,
    total_weight: float,
    seed: int,
    upwards: bool,
) -> DataFrame:
    """Move each node to its best community if the move follows the allowed direction in a seeded hash order.

    Allowing one direction per iteration prevents two nodes from swapping communities indefinitely. The
    `modularity_before` column sums to the modularity of the input `membership`.
    """
    volumes = membership.groupBy("community").agg(F.sum("degree").alias("volume"))
    is_self_loop = F.col("source") == F.col("target")
    candidates = (
        graph.join(
            membership.select(F.col("node").alias("target"), "community"), "target"
        )
        .groupBy("source", "degree", "community")
        .agg(
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("weight"),
            F.sum("weight").alias("weight_with_loop"),
            F.bool_or(is_self_loop).alias("is_own"),
        )
        .join(allow_skew_split(volumes), "community")
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (volume_without_node / total_weight)
    candidate = F.struct(
        gain.alias("gain"),
        "is_own",
        F.xxhash64("community", F.lit(seed)).alias("order"),
        "community",
    )
    best = F.max(candidate)
    current = F.max(F.when(F.col("is_own"), candidate))
    selected = F.when(
        (best["order"] > current["order"]) == upwards, best["community"]
    ).otherwise(current["community"])
    modularity_term = (
        F.col("weight_with_loop") - F.col("degree") * (F.col("volume") / total_weight)
    ) / total_weight
    updated = candidates.groupBy("source").agg(
        selected, F.max("degree"), F.max(F.when(F.col("is_own"), modularity_term))
    )
    return updated.toDF("node", "community", "degree", "modularity_before")


def _contract(graph: DataFrame, membership: DataFrame) -> DataFrame:
    return (
        graph.join(membership.toDF("source", "source_community"), "source")
        .join(membership.toDF("target", "target_community"), "target")
        .groupBy("source_community", "target_community")
        .agg(F.sum("weight"))
        .toDF("source", "target", "weight")
    )
