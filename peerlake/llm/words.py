"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from peerlake.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
)

# Byte translation tables applied before tokenizing. Both leave non-ASCII bytes unchanged.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_WITHOUT_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """Words split on ASCII whitespace and indexed across a batch. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`, and text `k` has the words from `bounds[k]` up to
    `bounds[k + 1]`. In `data`, text `k` begins at `text_bounds[k]` and is followed by a space.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
    ):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.text_bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in self.texts], np.int64)
        )
        self._padded = b" ".join([*self.texts, bytes(8)]).translate(translation)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of the hashes of its eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._chunk_hashes(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
        chunk_hashes = self._chunk_hashes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += sum_segments(
            chunk_hashes, sizes_to_offsets(extra_chunks), np.uint64
        )
        return hashes

    def _chunk_hashes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64(chunks ^ remaining_bytes.view(np.uint64) * GOLDEN_RATIO)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each `width`-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every full sliding window of `width` values.

    The polynomial is evaluated with prefix sums, so the cost does not depend on the width.
    """
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO)), out=prefix_sums[1:]
    )
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.cumprod(
        np.full(num_windows, inverse)
    )
