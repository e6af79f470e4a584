"""Sets of word shingles and their MinHash sketches, for a chunk of texts inside a task."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash

from alongside.llm.arrays import ngram_hashes, offsets, run_starts
from alongside.llm.words import TokenizedTexts, normalize_text

# A sketch names, by 16 bits each, the first shingle of a set under this many random orders.
SKETCH_TOKENS = 128


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's shingles. Fewer words, but not none, make one shingle."""
    words = TokenizedTexts([normalize_text(text) for text in texts])
    hashes = words.hashes()
    grams = ngram_hashes(hashes, shingle_words)
    sets = []
    for first, end in itertools.pairwise(words.bounds.tolist()):
        is_short = end - first < shingle_words
        own = (
            ngram_hashes(hashes[first:end], end - first)
            if is_short
            else grams[first : end - shingle_words + 1]
        )
        own = np.sort(own.view(np.int64))
        sets.append(own[run_starts(own)])
    return sets


def to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )


def summarize_sets(sets: list[np.ndarray], seed: int) -> dict[str, list[bytes | None]]:
    """The 128-bit `digest` and the `sketch` of each set; both are null for an empty one."""
    values = (np.concatenate(sets) >> 32).astype(np.uint32)
    starts = offsets([len(shingles) for shingles in sets if len(shingles)])[:-1]
    minima = np.empty((SKETCH_TOKENS, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, factor in zip(
        minima,
        np.random.default_rng(seed).integers(
            1 << 32, size=SKETCH_TOKENS, dtype=np.uint32
        ),
    ):
        np.minimum.reduceat(
            np.multiply(values, factor | 1, out=permuted), starts, out=row
        )
    sketches = iter(minima.T.astype(np.uint16, order="C"))
    return {
        "digest": [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        "sketch": [
            next(sketches).tobytes() if len(shingles) else None for shingles in sets
        ],
    }
