"""Remove long duplicate substrings from a corpus using suffix arrays.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the smallest hash of its
n-grams, so identical windows have the same anchor. Consecutive windows that share an anchor form a *piece*.
Bucketing pieces by anchor keeps identical windows together, so each bucket can be suffix-sorted independently.

Most anchors occur only once, so their pieces need no sorting. Identical pieces are counted and deduplicated by
128-bit digest, so each is sorted at most once. Buckets that are still too large for one task are split
recursively with longer anchors, up to the full window length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.llm import arrays
from alongside.llm.documents import total_span_length, to_keyed_bytes, merge_spans
from alongside.llm.suffix_array import build_suffix_arrays
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import keeps_only_result, materialize

MAX_BUCKET_BYTES = 1 << 18
# Sorting uses about 150 bytes of memory per byte of text.
SORT_CHUNK_BYTES = 1 << 19
WINDOWS_PER_COMPARISON = 1 << 12


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once, returning one row per input row.

    All occurrences are removed, including overlapping ones and those within a single document, so duplicate rows
    lose their entire text if it is long enough. Matches never span documents. Null text is treated as empty.

    Columns: doc_id, n_bytes, n_removed, spans (maximal removed UTF-8 byte ranges, zero-based, end-exclusive) and
    kept (the remaining bytes). A span may split a multibyte character; use `make_valid_utf8` to convert `kept` to text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = to_keyed_bytes(docs)
    texts_with_spans = texts.join(
        _find_merged_repeat_spans(texts, min_bytes, max_bucket_bytes), "key", "left"
    ).select(
        "key.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        "data",
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, texts_with_spans.schema.toNullable()
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
        F.col("data").alias("kept"),
    )


@keeps_only_result
def _find_merged_repeat_spans(
    texts: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    anchor_lengths = sorted({window - window // 2, window - window // 16, window})
    return merge_spans(
        _find_repeat_spans(texts, window, anchor_lengths, max_bucket_bytes)
    )


def _find_repeat_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], max_bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping (key, start, end) spans covering repeated windows in the (key, data) rows of `texts`."""
    anchor_length, *remaining_lengths = anchor_lengths
    pieces = _pieces_with_shared_anchors(texts, window, anchor_length)
    distinct_pieces = materialize(
        pieces.groupBy("anchor", "digest", "length").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "offset")).alias("example"),
        )
    )
    repeat_spans = distinct_pieces.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "length AS end"
    )

    unresolved = materialize(_find_unresolved_pieces(distinct_pieces, texts))
    oversized = unresolved.filter(F.col("bucket_bytes") > max_bucket_bytes).selectExpr(
        "digest AS key", "data"
    )
    if remaining_lengths and not oversized.isEmpty():
        recursive_spans = merge_spans(
            _find_repeat_spans(oversized, window, remaining_lengths, max_bucket_bytes)
        )
        repeat_spans = repeat_spans.unionByName(
            recursive_spans.select(F.col("key").alias("digest"), F.inline("spans"))
        )
        unresolved = unresolved.filter(F.col("bucket_bytes") <= max_bucket_bytes)

    suffix_array_spans = arrays.map_buckets(
        unresolved.select("anchor", "digest", "data"),
        "anchor",
        lambda buckets: _find_repeats_in_buckets(buckets, window),
        "digest binary, start long, end long",
        SORT_CHUNK_BYTES,
    )
    pieces_with_spans = pieces.join(
        repeat_spans.unionByName(suffix_array_spans), "digest"
    )
    return pieces_with_spans.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


@keeps_only_result
def _pieces_with_shared_anchors(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    pieces_by_text = arrays.map_texts(
        texts.filter(F.length("data") >= window),
        lambda chunk: {"pieces": _split_into_pieces(chunk, window, anchor_length)},
        "pieces array<struct<offset: long, length: long, anchor: long, digest: binary>>",
    )
    pieces = materialize(pieces_by_text.select("key", F.inline("pieces")))
    shared_anchors = (
        pieces.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return pieces.join(allow_skew_split(shared_anchors), "anchor", "left_semi")


def _find_unresolved_pieces(distinct_pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct pieces and their bytes for buckets that duplicate counts alone cannot resolve."""
    unresolved_buckets = (
        distinct_pieces.groupBy("anchor")
        .agg(
            F.sum("length").alias("bucket_bytes"),
            ((F.count("*") > 1) & (F.min("copies") == 1)).alias("open"),
        )
        .filter("open")
    )
    pieces_by_text = (
        distinct_pieces.join(allow_skew_split(unresolved_buckets), "anchor")
        .groupBy("example.key")
        .agg(
            F.collect_list(
                F.struct("anchor", "bucket_bytes", "digest", "example.offset", "length")
            ).alias("pieces")
        )
    )
    return (
        texts.join(pieces_by_text, "key")
        .dropDuplicates(["key"])
        .select("data", F.inline("pieces"))
        .selectExpr(
            "anchor",
            "bucket_bytes",
            "digest",
            "substring(data, int(offset) + 1, int(length)) AS data",
        )
    )


def _split_into_pieces(
    texts: list[bytes], window: int, anchor_length: int
) -> pa.ListArray:
    data = b"".join(texts)
    text_offsets = arrays.offsets([len(text) for text in texts])
    packed_bytes = arrays.mask_to_prefix(arrays.uint64_windows(data), anchor_length)
    hashes = arrays.ngram_hashes(packed_bytes, max(1, anchor_length - 7))[
        : len(data) - anchor_length + 1
    ]
    anchors = arrays.sliding_reduce(hashes, window - anchor_length + 1, np.minimum)

    # Also split where an anchor recurs, so a piece never contains duplicate windows, even in periodic text.
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        anchors[1:] == hashes[window - anchor_length + 1 :]
    )
    is_boundary[text_offsets[:-1]] = is_boundary[text_offsets[1:] - window + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, ends = boundaries[:-1], boundaries[1:] + window - 1
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    in_bounds = ends <= text_offsets[text_indices + 1]
    starts, ends, text_indices = (
        starts[in_bounds],
        ends[in_bounds],
        text_indices[in_bounds],
    )

    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    fields = {
        "offset": starts - text_offsets[text_indices],
        "length": ends - starts,
        "anchor": anchors[starts].view(np.int64),
    }
    return arrays.build_list_array(
        text_indices, len(texts), **fields, digest=pa.array(digests, pa.binary())
    )


def _find_repeats_in_buckets(buckets: pa.Table, window: int) -> pa.Table:
    """Return the spans of repeated windows in each piece. Identical windows are adjacent in their bucket's suffix array."""
    pieces = buckets["data"].to_pylist()
    data = b"".join(pieces)
    piece_offsets = arrays.offsets([len(piece) for piece in pieces])
    bucket_offsets = [
        *piece_offsets[arrays.run_starts(buckets["anchor"].to_numpy())],
        len(data),
    ]
    suffix_order = build_suffix_arrays(
        [data[start:end] for start, end in itertools.pairwise(bucket_offsets)]
    )
    suffix_order = suffix_order[
        suffix_order + window
        <= piece_offsets[1:].repeat(np.diff(piece_offsets))[suffix_order]
    ]

    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), window
    )
    is_repeated = np.zeros(len(data), bool)
    for batch_start in range(0, len(suffix_order), WINDOWS_PER_COMPARISON):
        positions = suffix_order[batch_start : batch_start + WINDOWS_PER_COMPARISON + 1]
        batch_windows = windows[positions]
        matches_next = (batch_windows[1:] == batch_windows[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True

    positions = np.flatnonzero(is_repeated)
    piece_indices = np.searchsorted(piece_offsets, positions, "right") - 1
    run_starts = arrays.run_starts(
        positions - np.arange(len(positions)) + piece_indices
    )
    starts = positions[run_starts] - piece_offsets[piece_indices[run_starts]]
    ends = starts + arrays.run_lengths(run_starts, len(positions)) + window - 1
    return pa.table(
        {
            "digest": buckets["digest"].take(piece_indices[run_starts]),
            "start": starts,
            "end": ends,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches):
        cleaned_texts = []
        for data, spans in zip(chunk["data"].to_pylist(), chunk["spans"].to_pylist()):
            boundaries = [
                0,
                *(offset for span in spans for offset in (span["start"], span["end"])),
                len(data),
            ]
            cleaned_texts.append(
                b"".join(
                    data[start:end] for start, end in itertools.batched(boundaries, 2)
                )
            )
        yield chunk.drop_columns("data").append_column(
            "data", pa.array(cleaned_texts, pa.binary())
        )
