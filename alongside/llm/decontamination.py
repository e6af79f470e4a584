"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint,
so each text has few of them. Identical windows always share one, so no overlap of at least one window can be
missed (Schleimer, Wilkerson and Aiken, 2003). Each document fingerprint that matches the benchmark is expanded to
the windows that produced it, and these candidates are verified by an exact join with the benchmark windows.

The corpus is scanned once and its texts are never shuffled. The benchmark can be any size: only a bounded bitset
of its fingerprints is broadcast, and a higher false positive rate just sends more candidates to the join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.llm.arrays import (
    ngram_hashes,
    build_list_array,
    map_texts,
    concat_ranges,
    run_lengths,
    run_starts,
    sliding_reduce,
)
from alongside.llm.documents import (
    total_span_length,
    to_keyed_bytes,
    to_keyed_rows,
    select_keys,
    merge_spans,
    text_or_empty,
)
from alongside.llm.words import TokenizedTexts
from alongside.sources.scratch import keeps_only_result, materialize

FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 28

_WINDOWS_SCHEMA = "n_words long, windows array<struct<start: long, length: long, fingerprint: long, phrase: binary>>"


@keeps_only_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return one row per row of `docs`, with the spans that match the (item_id, text) rows of `benchmark`.

    A window is `window_words` consecutive words of an item; a shorter item is a single window. Tokenization follows
    `words.TokenizedTexts`. Null texts have no words, so they never match. Duplicate items count once, and an item
    with a null id still matches but is omitted from item_ids.

    Columns: doc_id, text_hash, n_words, n_hit (words covered by any matching window), spans (maximal runs of
    those words, zero-based and end-exclusive), item_ids (sorted) and contaminated.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    benchmark_windows = materialize(
        _build_benchmark_windows(benchmark, window_words, gram_words)
    )
    candidates = materialize(
        _find_candidate_windows(docs, benchmark_windows, gram_words)
    )
    matches = candidates.select("key", F.inline("windows")).join(
        benchmark_windows.drop("length"), ["fingerprint", "phrase"]
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    matched_spans = merge_spans(
        matches.withColumn("end", F.col("start") + F.col("length")),
        item_ids.alias("item_ids"),
    )
    spans = F.coalesce("spans", F.array())
    return candidates.join(matched_spans, "key", "left").select(
        "key.*",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`. Other rows, including duplicates, are unchanged."""
    contaminated = find_contamination(docs, benchmark, window_words, gram_words).filter(
        "contaminated"
    )
    # The number of contaminated keys grows with the corpus, so never broadcast them.
    return (
        to_keyed_rows(docs)
        .join(select_keys(contaminated).hint("merge"), "key", "left_anti")
        .select("row.*")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return (fingerprint, phrase, length, item_ids) for each distinct benchmark window."""

    def extract_all_windows(texts: list[bytes]) -> dict:
        tokens = TokenizedTexts(texts)
        lengths = np.unique(np.minimum(tokens.counts[tokens.counts > 0], window_words))
        windows = _extract_windows(
            tokens,
            lengths,
            gram_words,
            lambda fingerprints: np.ones(len(fingerprints), bool),
        )
        return {"n_words": tokens.counts, "windows": windows}

    items = benchmark.select("item_id", text_or_empty().cast("binary").alias("data"))
    return (
        map_texts(items, extract_all_windows, _WINDOWS_SCHEMA)
        .select("item_id", "n_words", F.inline("windows"))
        .filter(F.col("length") == F.least("n_words", F.lit(window_words)))
        .groupBy("fingerprint", "phrase", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, benchmark_windows: DataFrame, gram_words: int
) -> DataFrame:
    """Return (key, n_words, windows), keeping only windows whose fingerprints may occur in the benchmark."""
    counts_by_length = dict(benchmark_windows.groupBy("length").count().collect())
    num_bits = min(
        MAX_FILTER_BITS,
        FILTER_BITS_PER_WINDOW << sum(counts_by_length.values()).bit_length(),
    )
    bitset = docs.sparkSession.sparkContext.broadcast(
        _build_bitset(benchmark_windows, num_bits)
    )

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints & (num_bits - 1)
        return (bitset.value[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)

    def extract_candidates(texts: list[bytes]) -> dict:
        tokens = TokenizedTexts(texts)
        return {
            "n_words": tokens.counts,
            "windows": _extract_windows(
                tokens, list(counts_by_length), gram_words, might_contain
            ),
        }

    return map_texts(to_keyed_bytes(docs), extract_candidates, _WINDOWS_SCHEMA)


def _build_bitset(benchmark_windows: DataFrame, num_bits: int) -> np.ndarray:
    bit_indices = benchmark_windows.selectExpr(
        f"int(fingerprint & {num_bits - 1}) AS place"
    )
    bitmasks = (
        bit_indices.groupBy(F.expr("place div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, place % 64))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset


def _extract_windows(
    tokens: TokenizedTexts,
    lengths: Sequence[int],
    gram_words: int,
    is_candidate: Callable[[np.ndarray], np.ndarray],
) -> pa.ListArray:
    """Run winnowing for each window length and return the windows whose fingerprints pass `is_candidate`."""
    hashes = tokens.hashes()
    window_batches = [np.empty((3, 0), np.int64)]
    for length in lengths:
        ngram_size = min(gram_words, length)
        min_hashes = sliding_reduce(
            ngram_hashes(hashes, ngram_size), length - ngram_size + 1, np.minimum
        ).view(np.int64)
        run_offsets = run_starts(min_hashes)
        mask = is_candidate(min_hashes[run_offsets])
        starts = concat_ranges(
            run_offsets[mask], run_lengths(run_offsets, len(min_hashes))[mask]
        )
        starts = starts[starts + length <= tokens.bounds[tokens.text_of(starts) + 1]]
        window_batches.append(
            np.stack([starts, np.full_like(starts, length), min_hashes[starts]])
        )
    windows = np.hstack(window_batches)
    starts, sizes, fingerprints = windows[:, windows[0].argsort()]
    text_indices = tokens.text_of(starts)
    fields = {
        "start": starts - tokens.bounds[text_indices],
        "length": sizes,
        "fingerprint": fingerprints,
    }
    return build_list_array(
        text_indices, len(tokens.counts), **fields, phrase=tokens.phrases(starts, sizes)
    )
