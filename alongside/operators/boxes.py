"""Bounding boxes for accepting or pruning pairs of point groups without comparing individual points.

A box is stored in the columns `low_AXIS` and `high_AXIS`. In a pair, the second box's columns are prefixed 'near_'.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName
from alongside.functions.geo import EARTH_RADIUS_KM, FARTHEST_KM

AXES = ("x", "y", "z")


def bounding_box(axes: Sequence[str] = AXES) -> list[Column]:
    """Return the min and max aggregate expressions that define a bounding box."""
    return [
        bound
        for axis in axes
        for bound in (
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
        )
    ]


def voxel_index(size_km: float, axes: Sequence[str] = AXES) -> Column:
    """Return the indices of a point's voxel. Voxels nest exactly if their sizes differ by a power of two."""
    return F.struct([F.floor(F.col(axis) / size_km).alias(axis) for axis in axes])


def min_box_distance(axes: Sequence[str] = AXES) -> Column:
    """Return a lower bound on the Euclidean distance between points in two boxes."""
    return vector_length(
        [
            F.greatest(*_edge_differences(axis, "low", "high"), F.lit(0.0))
            for axis in axes
        ]
    )


def max_box_distance(axes: Sequence[str] = AXES) -> Column:
    """Return an upper bound on the Euclidean distance between points in two boxes."""
    return vector_length(
        [F.greatest(*_edge_differences(axis, "high", "low")) for axis in axes]
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km, FARTHEST_KM) / (2 * EARTH_RADIUS_KM))
    )


def vector_length(vector: Sequence[ColumnOrName]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in vector))


def _edge_differences(axis: str, edge: str, other_edge: str) -> tuple[Column, Column]:
    edge_col = f"{edge}_{axis}"
    other_edge_col = f"{other_edge}_{axis}"
    return F.col(edge_col) - F.col(f"near_{other_edge_col}"), F.col(
        f"near_{edge_col}"
    ) - F.col(other_edge_col)
