"""Dyadic intervals (aligned power-of-two integer blocks) for rewriting a range join as an equi-join.

A range decomposes into at most two blocks per level, and a point belongs to one block per level. They share
exactly one block if the point is in the range, and none otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blocks_containing(point: Column, num_levels: int) -> Column:
    """Return an array of the (level, index) blocks that contain `point`."""
    return F.transform(
        _levels(num_levels),
        lambda level: _block_struct(level, _shift_right(point, level)),
    )


def blocks_covering(low: Column, high: Column, num_levels: int) -> Column:
    """Decompose [low, high] into an array of (level, index) blocks. The range must be shorter than 2 ** num_levels."""

    def get_blocks_at_level(level: Column) -> Column:
        start = -_shift_right(-low, level)
        stop = _shift_right(high + 1, level)
        return F.array(
            F.when((start < stop) & (start % 2 != 0), _block_struct(level, start)),
            F.when((start < stop) & (stop % 2 != 0), _block_struct(level, stop - 1)),
        )

    return F.array_compact(
        F.flatten(F.transform(_levels(num_levels), get_blocks_at_level))
    )


def _levels(num_levels: int) -> Column:
    return F.sequence(F.lit(0), F.lit(num_levels - 1))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", value, num_bits)


def _block_struct(level: Column, index: Column) -> Column:
    return F.struct(level.alias("level"), index.alias("index"))
