"""Temporal reachability in a contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.graph import symmetrize_edges
from alongside.sources.scratch import IterationState, materialize

_MIN_TIME = -(2**63)


def trace_contacts(contacts: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (node, reached_at, min_hops) for non-origin nodes reachable from `origins` by a time-respecting path.

    `contacts` are undirected (source, target, start_time, end_time) edges, and each contact on a path starts at
    or after the end of the previous one. Iteration h finds the earliest arrivals within h hops, expanding only
    the nodes improved by the previous iteration. `reached_at` and `min_hops` may come from different paths.
    """
    checkpoints = IterationState(contacts.sparkSession)
    arcs = symmetrize_edges(materialize(contacts))
    initial_state = {
        "since": F.lit(_MIN_TIME),
        "min_hops": F.lit(0),
        "improved_in": F.lit(0),
    }
    reached = checkpoints.store(
        origins.toDF("node").distinct().withColumns(initial_state)
    )
    hops = 0
    while not (frontier := reached.filter(F.col("improved_in") == hops)).isEmpty():
        hops += 1
        arrivals = (
            arcs.join(frontier.withColumnRenamed("node", "source"), "source")
            .filter(F.unix_micros("start_time") >= F.col("since"))
            .select(
                "target",
                F.unix_micros("end_time"),
                F.col("improved_in") + 1,
                F.col("improved_in") + 1,
            )
        )
        earliest_arrival = F.min(F.struct("since", "improved_in"))
        reached = checkpoints.store(
            reached.union(arrivals)
            .groupBy("node")
            .agg(
                earliest_arrival["since"].alias("since"),
                F.min("min_hops").alias("min_hops"),
                earliest_arrival["improved_in"].alias("improved_in"),
            )
        )
    non_origins = reached.filter(F.col("min_hops") > 0)
    return non_origins.select(
        "node", F.timestamp_micros("since").alias("reached_at"), "min_hops"
    )
