"""Detect hot keys and keep joins on them eligible for Spark's adaptive skew join optimization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys estimated to exceed `threshold` rows, sampling about 50 rows for a key of that size."""
    fraction = min(1.0, 50 / threshold)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(F.col("count") > fraction * threshold).drop("count")


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Return a join input with the same rows, but with a plan that lets Spark split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that has just been
    grouped or joined by the same key needs no shuffle, so all rows of a hot key go to one task. Passing the rows
    through a generator hides that partitioning from the planner. A small side is still broadcast.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = 1_000_000
) -> DataFrame:
    """Broadcast a narrow, materialized join input if it has at most `max_rows` rows; otherwise return it unchanged."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )
