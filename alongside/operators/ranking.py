"""Row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName
from alongside.sources.scratch import materialize


def with_rank(
    df: DataFrame, group_column: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group in the given order.

    Range partitioning spreads a large group over many partitions. Each numbers its own rows, offset by the group's
    row count in earlier partitions. The partitions are materialized because their boundaries come from a sample.
    """
    partitioned = materialize(
        df.repartitionByRange(group_column, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("slice")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(group_column, "slice")
        .count()
        .select(group_column, "slice", preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_column, "slice").orderBy(*order_by)
    )
    return partitioned.join(offsets, [group_column, "slice"]).select(
        *df.columns, (F.col("before") + local_rank).alias("rank")
    )
