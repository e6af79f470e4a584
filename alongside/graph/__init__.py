"""Graph algorithms on edge-list DataFrames.

Each iteration uses joins and partial aggregation, so a high-degree node's edges are distributed across tasks.
Its result is written to the shared checkpoint directory, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (source, target) edge in both directions, preserving the other columns."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge)), *other_cols
    )


def degrees(edges: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return (node, degree) for undirected edges, weighted by `weight_col` if given."""
    degree = F.count("*") if weight_col is None else F.sum(weight_col)
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(degree.alias("degree"))
    )
