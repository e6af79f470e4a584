"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are processed in chunks of about this size to bound memory use and keep the arrays in the CPU cache.
CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    texts: DataFrame,
    func: Callable[[list[bytes]], Mapping[str, object]],
    columns_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the binary column `data` with the columns in `columns_ddl`, computed by `func` from lists of whole texts."""
    schema = StructType(
        [*texts.drop("data").schema, *StructType.fromDDL(columns_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            values = {
                **dict(zip(chunk.column_names, chunk.columns)),
                **func(chunk["data"].to_pylist()),
            }
            yield pa.RecordBatch.from_pydict(values, arrow_schema)

    return texts.mapInArrow(map_partition, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose `data` column holds at most `chunk_bytes` plus one text."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["data"]).to_numpy())
        for start, end in itertools.pairwise(
            [*run_starts(end_offsets // chunk_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_buckets(
    df: DataFrame,
    bucket_col: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply `func` to Arrow tables of about `chunk_bytes` that hold whole buckets, sorted by the numeric `bucket_col`.

    Unlike `applyInArrow`, this processes thousands of small buckets per call. The caller must bound the bucket size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_bucket_chunks(batches, bucket_col, chunk_bytes):
            yield from func(table).to_batches()

    return (
        df.repartition(bucket_col)
        .sortWithinPartitions(bucket_col)
        .mapInArrow(map_partition, schema)
    )


def _iter_bucket_chunks(
    batches: Iterator[pa.RecordBatch], bucket_col: str, chunk_bytes: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch]).combine_chunks()
        bucket_starts = run_starts(table[bucket_col].to_numpy())
        chunk_starts = bucket_starts[
            run_starts(bucket_starts * (table.nbytes // len(table)) // chunk_bytes)
        ]
        for start, end in itertools.pairwise(chunk_starts):
            yield table.slice(start, end - start)
        buffered = table.slice(chunk_starts[-1]).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def build_list_array(
    parent_indices: np.ndarray, num_rows: int, **fields: object
) -> pa.ListArray:
    """Group structs of `fields` into `num_rows` lists by `parent_indices`, which must be sorted ascending."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), records
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate((starts[1:], [total]))[: len(starts)] - starts


def offsets(lengths: object) -> np.ndarray:
    """Return the cumulative offsets for `lengths`, starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def mask_to_prefix(windows: np.ndarray, prefix_lengths: np.ndarray | int) -> np.ndarray:
    """Mask values from `uint64_windows` to their first `prefix_lengths` bytes (at most 8)."""
    return windows & _BYTE_MASKS[np.minimum(prefix_lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `width` consecutive 64-bit values."""
    return mix64(sliding_reduce(values, width, lambda left, right: mix64(left) + right))
