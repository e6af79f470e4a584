"""Exact medians. Nulls are ignored, and the two middle values are averaged when the count is even."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName
from alongside.sources.scratch import IterationState, materialize

# The first histogram uses log-scale buckets about 0.4% wide. Later ones split the remaining range evenly.
BUCKETS_PER_LOG_UNIT = 256
EQUAL_WIDTH_BUCKETS = 4096


def median_of_sorted(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def median_by(
    counts: DataFrame, keys: Sequence[str], value_col: str, max_ranked: int = 200_000
) -> DataFrame:
    """Compute the `median` of `value_col` per group, weighted by `count`, for groups of any size.

    Spark's built-in median collects a group's distinct values in one task. This uses histograms to narrow each
    group to the bucket containing its median, until at most `max_ranked` distinct values remain to be ranked.
    """
    value = F.col(value_col)
    candidates = counts.filter(value.isNotNull()).select(
        *keys, value_col, "count", F.lit(0).alias("lead")
    )
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    state = IterationState(counts.sparkSession)
    while True:
        candidates = state.store(
            _narrow_to_median_bucket(
                candidates.withColumn("band", bucket), keys, value_col
            )
        )
        ranges = candidates.groupBy(*keys).agg(
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            F.count("*").alias("left"),
        )
        if ranges.filter(F.col("left") > max(max_ranked, 2)).isEmpty():
            break
        candidates = candidates.join(ranges, list(keys))
        bucket = F.coalesce(
            F.width_bucket(value_col, "min", "max", EQUAL_WIDTH_BUCKETS), F.lit(0)
        )
    median_rows = _select_median_rows(candidates, keys, value_col)
    return median_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )


def medians_by(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], copies: Column
) -> DataFrame:
    """Apply `median_by` to several columns at once, keeping their names. Each row is weighted by `copies`."""
    unpivoted = df.withColumn("count", copies).unpivot(
        [*keys, "count"], list(columns), "measure", "value"
    )
    counts = materialize(
        unpivoted.groupBy(*keys, "measure", "value").agg(F.sum("count").alias("count"))
    )
    return (
        median_by(counts, [*keys, "measure"], "value")
        .groupBy(*keys)
        .pivot("measure", list(columns))
        .max("median")
    )


def _narrow_to_median_bucket(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the value counts in the bucket (`band`) that contains each group's median.

    `lead` is the number of values discarded below the bucket minus the number discarded above it. If the median
    falls between two buckets, only the two adjacent values are kept, each with a count of 1.
    """
    histogram = df.groupBy(*keys, "lead", "band").agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    imbalance, count = F.col("lead"), F.col("count")
    boundary_value = F.when(imbalance == count, F.col("least")).when(
        imbalance == -count, F.col("greatest")
    )
    median_buckets = _select_median_rows(histogram, keys, "band").select(
        *keys,
        "band",
        boundary_value.alias("only"),
        F.when(boundary_value.isNull(), imbalance).otherwise(0).alias("lead"),
    )
    return (
        df.drop("lead")
        .join(median_buckets, [*keys, "band"])
        .filter(F.col("only").isNull() | (F.col("only") == F.col(value_col)))
        .groupBy(*keys, value_col, "lead")
        .agg(F.when(F.count("only") > 0, 1).otherwise(F.sum("count")).alias("count"))
    )


def _select_median_rows(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Select the one or two rows spanning each group's median, adjusting `lead` for the discarded rows."""
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy(order_col))
    total_count = F.sum("count").over(window)
    count_below = cumulative_count - F.col("count")
    count_above = total_count - cumulative_count
    return counts.withColumn("lead", F.col("lead") + count_below - count_above).filter(
        F.abs("lead") <= F.col("count")
    )
