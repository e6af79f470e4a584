"""Connected components by iterative graph contraction."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from alongside.graph import symmetrize_edges
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import IterationState, keeps_only_result, materialize

# Stop contracting once the remaining edges fit in a single task.
EDGES_PER_TASK = 500_000

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@keeps_only_result
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node in the undirected (source, target) `edges`.

    Each component is labelled with its minimum node ID. At each level, every node is assigned to the cluster of
    the node with the lowest seeded hash among itself and its neighbours, and the clusters become the nodes of
    the next level. The edge count never increases, and the node count shrinks by a constant fraction regardless
    of node IDs and graph topology.
    """
    checkpoints = IterationState(edges.sparkSession)
    edges = checkpoints.store(_deduplicate_edges(edges))
    levels = []
    while edges.count() > edges_per_task:
        levels.append(materialize(_clusters(edges, seed=len(levels))))
        edges = checkpoints.store(_contract_edges(edges, levels[-1]))

    node_type = edges.schema["source"].dataType.simpleString()
    labels = edges.coalesce(1).mapInArrow(
        _label_components, f"node {node_type}, component {node_type}"
    )
    if not levels:
        return labels
    for clusters in reversed(levels):
        joined = clusters.join(
            labels.withColumnRenamed("node", "cluster"), "cluster", "left"
        )
        labels = checkpoints.store(
            joined.select("node", F.coalesce("component", "cluster").alias("component"))
        )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("name"))
    return labels.join(allow_skew_split(min_ids), "component").select(
        "node", F.col("name").alias("component")
    )


def list_components(
    edges: DataFrame, by: str, min_nodes: int = 1, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """List the components with at least `min_nodes` nodes, treating each `by` group as a separate graph.

    `edges` must have a non-null `by` column, source, target and an integer `weight`. Returns `by`, the sorted
    `nodes` and the total edge `weight`. Only graphs that are too large for one task are contracted; the
    remaining edges are shuffled once.
    """
    edges = materialize(
        edges.select(by, "source", "target", F.col("weight").cast("long")), codec="zstd"
    )
    large_graphs = edges.groupBy(by).count().where(F.col("count") > edges_per_task)
    large_graphs = materialize(
        large_graphs.select(by, F.monotonically_increasing_id().alias("graph"))
    )
    schema = edges.select(
        by, F.array("source").alias("nodes"), "weight"
    ).schema.toNullable()
    # Tasks receive timestamps in the session time zone but must return them in UTC.
    arrow_schema = to_arrow_schema(schema)

    def list_per_graph(graphs: DataFrame) -> DataFrame:
        return graphs.groupBy(by).applyInArrow(
            lambda graph: _list_components_locally(graph, by, min_nodes).cast(
                arrow_schema
            ),
            schema,
        )

    if large_graphs.isEmpty():
        return list_per_graph(edges)
    contracted = _list_components_by_contraction(
        edges.join(large_graphs, by), by, edges_per_task
    )
    return list_per_graph(edges.join(large_graphs, by, "left_anti")).unionByName(
        contracted.where(F.size("nodes") >= min_nodes)
    )


def min_reachable_nodes(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Map each zero-indexed node to the minimum node in its component, using union-find with path compression."""
    parents = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        sources = parents[sources]
        targets = parents[targets]
        roots_differ = sources != targets
        sources = sources[roots_differ]
        targets = targets[roots_differ]
    return parents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _clusters(edges: DataFrame, seed: int) -> DataFrame:
    source_key, target_key = (
        F.struct(F.xxhash64(col, F.lit(seed)), F.col(col).alias("node"))
        for col in ("source", "target")
    )
    arcs_by_node = symmetrize_edges(edges).groupBy(F.col("source").alias("node"))
    return arcs_by_node.agg(
        F.min(F.least(source_key, target_key))["node"].alias("cluster")
    )


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    for col in ("source", "target"):
        edges = (
            edges.join(clusters.toDF(col, "cluster"), col)
            .drop(col)
            .withColumnRenamed("cluster", col)
        )
    return _deduplicate_edges(edges.where("source <> target"))


def _list_components_by_contraction(
    edges: DataFrame, by: str, edges_per_task: int
) -> DataFrame:
    """Contract all graphs together, prefixing node IDs with their `graph` ID to keep the graphs disjoint."""

    def prefix_node_id(col: str) -> Column:
        return F.concat_ws("|", "graph", col)

    prefixed_edges = edges.select(
        prefix_node_id("source").alias("source"),
        prefix_node_id("target").alias("target"),
    )
    return (
        edges.select(
            by,
            "graph",
            F.stack(F.lit(2), "source", "weight", "target", F.lit(None)).alias(
                "name", "weight"
            ),
        )
        .groupBy(by, "graph", "name")
        .agg(F.sum("weight").alias("weight"))
        .join(
            connected_components(prefixed_edges, edges_per_task),
            F.col("node") == prefix_node_id("name"),
        )
        .groupBy(by, "component")
        .agg(
            F.sort_array(F.collect_list("name")).alias("nodes"),
            F.sum("weight").alias("weight"),
        )
        .drop("component")
    )


def _list_components_locally(edges: pa.Table, by: str, min_nodes: int) -> pa.Table:
    nodes, endpoints = _index_nodes(edges["source"], edges["target"])
    roots = min_reachable_nodes(len(nodes), *endpoints)
    sizes = np.bincount(roots)
    weights = np.zeros(len(nodes), np.int64)
    np.add.at(weights, roots[endpoints[0]], edges["weight"].to_numpy())
    members = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)), nodes.take(np.argsort(roots, kind="stable"))
    )
    valid_roots = np.flatnonzero(sizes >= max(min_nodes, 1))
    return pa.table(
        {
            by: pa.repeat(edges[by][0], len(valid_roots)),
            "nodes": members.take(valid_roots),
            "weight": weights[valid_roots],
        }
    )


def _index_nodes(
    sources: pa.ChunkedArray, targets: pa.ChunkedArray
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct nodes and the source and target indices into that array."""
    nodes = pc.unique(
        pa.chunked_array(sources.chunks + targets.chunks, sources.type)
    ).sort()
    return nodes, [
        pc.index_in(column, nodes).to_numpy() for column in (sources, targets)
    ]


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        nodes, endpoints = _index_nodes(*pa.Table.from_batches(edge_batches).columns)
        labels = pa.table(
            {
                "node": nodes,
                "component": nodes.take(min_reachable_nodes(len(nodes), *endpoints)),
            }
        )
        yield from labels.to_batches(max_chunksize=10_000)
