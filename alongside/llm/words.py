"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alongside.llm.arrays import (
    uint64_windows,
    mask_to_prefix,
    offsets,
    concat_ranges,
    mix64,
)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# Spaces and punctuation of the Latin-1, general, CJK and full-width blocks of Unicode.
_NON_ASCII_PUNCTUATION = re.compile(
    r"[\u0080-\u00bf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]"
)


def normalize_text(text: bytes) -> bytes:
    """Lowercase the text in all scripts and replace non-ASCII punctuation with spaces."""
    if text.isascii():
        return text.lower()
    return _NON_ASCII_PUNCTUATION.sub(
        " ", text.decode(errors="replace").lower()
    ).encode()


class TokenizedTexts:
    """Texts split into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Word indices are global across the batch. Text `i` covers indices `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b""]).lower()
        word_mask = np.frombuffer(self._data.translate(_IS_WORD_BYTE), bool)
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self._starts = self._edges[::2]
        self._lengths = self._edges[1::2] - self._starts
        self._numbers = uint64_windows(self._data)
        self._heads = mask_to_prefix(self._numbers[self._starts], self._lengths)
        self.bounds = np.searchsorted(
            self._starts, offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(mix64(self._heads))
        long_words = np.flatnonzero(self._lengths > 8)
        extra_blocks = (self._lengths[long_words] - 1) // 8
        word_ids = long_words.repeat(extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        blocks = mask_to_prefix(
            self._numbers[self._starts[word_ids] + byte_offsets],
            self._lengths[word_ids] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(mix64(mix64(blocks) + byte_offsets.astype(np.uint64))),
        )
        return hashes

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the first `length` bytes (at most 8) of each word."""
        return mix64(mix64(mask_to_prefix(self._heads, length)) + np.uint64(length))

    def text_of(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_ids, "right") - 1

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given word ranges as bytes, with the words joined by single spaces."""
        boundaries = np.append(self._edges, len(self._data)).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(self._edges), buffers
        )
        word_lists = pa.ListArray.from_arrays(
            offsets(lengths),
            words_and_separators.take(2 * concat_ranges(starts, lengths)),
        )
        return pc.binary_join(word_lists, b" ")
