"""Reduce shuffle size for tracks by packing rows with the same key into one row with an array per column.

The key is shuffled once per packed row, and each column's values are contiguous, so they compress well.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repartition_in_batches(
    df: DataFrame, keys: Sequence[str], extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition like `df.repartition(*keys)`, optimized for input mostly clustered by key, such as track points.

    Rows are also grouped by `extra_group_cols`, so those too are shuffled once per packed row. A packed row never
    spans two Arrow batches, so it stays small however many rows a key has.
    """
    group_cols = [*keys, *extra_group_cols]
    value_cols = [name for name in df.columns if name not in group_cols]

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(group_cols)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            groups = indexed.group_by(group_cols, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            arrays = [
                pa.ListArray.from_arrays(
                    row_indices.offsets, batch[name].take(row_indices.values)
                )
                for name in value_cols
            ]
            yield pa.record_batch(
                [groups[name].combine_chunks() for name in group_cols] + arrays,
                group_cols + value_cols,
            )

    schema = df.select(
        *group_cols, *[F.array(name).alias(name) for name in value_cols]
    ).schema.toNullable()
    packed = df.mapInArrow(pack_rows, schema).repartition(*keys)
    return packed.select(*group_cols, F.inline(F.arrays_zip(*value_cols))).select(
        df.columns
    )
