"""Compute prefix sums over a global ordering without moving all rows into a single partition."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column `value` as `output_col`.

    Rows are range-partitioned by `order_by`. Only one total per partition is collected, to offset the local sums.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = itertools.accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("_range")]
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        output_col, partition_offset + F.sum(value).over(running_window) - value
    ).drop("_range")


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row index as `output_col`."""
    return with_prefix_sum(df, order_by, F.lit(1), output_col)
