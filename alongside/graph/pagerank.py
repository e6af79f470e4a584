"""Weighted PageRank on an undirected graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.graph import symmetrize_edges
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import IterationState, keeps_only_result, materialize

# Number of steps that run as a single Spark plan between checkpoints.
STEPS_PER_PASS = 6


@keeps_only_result
def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int = 300,
) -> DataFrame:
    """Return (node, score, strength) for undirected (source, target, weight) edges; strength is the weighted degree.

    Iteration stops once no node's absolute residual exceeds `tolerance` times the teleport term, which
    guarantees that every score has a relative error of at most `tolerance`.

    The transition matrix of an undirected graph has real eigenvalues, so updates can use momentum (second-order
    Richardson iteration; Golub and Varga, 1961). The error shrinks by a factor of 0.56 per step instead of 0.85.
    """
    arcs = symmetrize_edges(materialize(edges))
    nodes = materialize(
        arcs.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
    )
    num_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if num_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"), "strength")

    # Each node also gets a self-loop with a null share, which passes its own state to the next step.
    transitions = arcs.join(nodes.withColumnRenamed("node", "source"), "source").select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    self_loops = nodes.selectExpr("node", "node AS target")
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    teleport = (1 - damping) / num_nodes
    initial_score = teleport + damping * F.col("strength") / total_strength
    state = nodes.select(
        "node", initial_score.alias("score"), initial_score.alias("before")
    )
    checkpoints = IterationState(edges.sparkSession)
    for step in range(1, max_steps + 1):
        state = _update_scores(links, state, damping, teleport)
        if step % STEPS_PER_PASS == 0:
            state = checkpoints.store(state)
            if state.filter(F.abs("residual") > tolerance * teleport).isEmpty():
                return state.join(nodes, "node").selectExpr(
                    "node", "before + residual AS score", "strength"
                )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


def _update_scores(
    links: DataFrame, state: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one step and return the new `score`, the input score as `before`, and the input score's `residual`."""
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    is_self_loop = F.col("share").isNull()
    updated_score = teleport + damping * F.sum(F.col("score") * F.col("share"))
    score = F.max(F.when(is_self_loop, F.col("score")))
    previous_score = F.max(F.when(is_self_loop, F.col("before")))
    return (
        links.join(allow_skew_split(state), "node")
        .groupBy(F.col("target").alias("node"))
        .agg(
            (previous_score + momentum * (updated_score - previous_score)).alias(
                "score"
            ),
            score.alias("before"),
            (updated_score - score).alias("residual"),
        )
    )
