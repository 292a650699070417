"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each register hashes every element to an exponential variable and keeps the minimum, quantized to a
power of `BASE` and stored in one byte. Similar sets agree in most registers, as with MinHash, and
the sketch of a union is the register-wise maximum, as with HyperLogLog.
"""

from collections.abc import Sequence

import numpy as np

from peerlake.llm.arrays import splitmix64, is_run_start

# With these values, a one-byte register covers cardinalities from 1 to about 100 million.
BASE, RATE = 1.1, 20.0
# Elements are sketched in chunks that fit the CPU cache, then the partial sketches are merged.
CHUNK_ELEMENTS = 1 << 16


def sketch_sets(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set gets all zeros."""
    sketches = np.zeros((len(sets), num_registers), np.uint8)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    elements = _hash_to_odd_uint32(np.concatenate(sets))
    multipliers = _hash_to_odd_uint32(np.arange(num_registers, dtype=np.uint64))
    for start in range(0, len(elements), CHUNK_ELEMENTS):
        chunk = slice(start, start + CHUNK_ELEMENTS)
        offsets = np.flatnonzero(is_run_start(set_ids[chunk]))
        minima = [
            np.minimum.reduceat(elements[chunk] * factor, offsets)
            for factor in multipliers
        ]
        exponential = -np.log1p(np.transpose(minima) / -(2.0**32)) / RATE
        levels = np.clip(1 - np.log(exponential) / np.log(BASE), 0, 255).astype(
            np.uint8
        )
        rows = set_ids[chunk][offsets]
        sketches[rows] = np.maximum(sketches[rows], levels)
    return sketches


def _hash_to_odd_uint32(values: np.ndarray) -> np.ndarray:
    return splitmix64(values).astype(np.uint32) | np.uint32(1)


class JointLikelihood:
    """Likelihood of sketch pairs as a function of Jaccard similarity, given the set sizes.

    It uses the counts of greater, smaller and equal registers, which are more informative than the
    equal count alone when the sets differ in size.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._greater = (left > right).sum(axis=1)
        self._smaller = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._greater - self._smaller
        self._left_share = left_size / (left_size + right_size)
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_greater = _greater_register_probability(left - right * similarity)
        p_smaller = _greater_register_probability(right - left * similarity)
        return (
            self._greater * np.log(p_greater)
            + self._smaller * np.log(p_smaller)
            + self._equal * np.log1p(-p_greater - p_smaller)
        )

    def estimate(self) -> np.ndarray:
        """Return the most likely similarity by bisecting on the concave log-likelihood's slope."""
        similarity = self._highest / 2
        step = self._highest / 4
        for _ in range(10):
            increasing = self.log(similarity + step / 8) > self.log(
                similarity - step / 8
            )
            similarity = similarity + np.where(increasing, step, -step)
            step = step / 2
        return similarity


def _greater_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater than the other set's.

    `exclusive_share` is the fraction of the union that belongs only to this set.
    """
    return -np.log1p(-np.maximum(exclusive_share, 1e-12) * (BASE - 1) / BASE) / np.log(
        BASE
    )
