"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

import numpy as np

from peerlake.llm.words import compute_rolling_hashes


class Tile(NamedTuple):
    """A run of tokens that the pattern and the text have in common."""

    in_pattern: int
    in_text: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length `min_match`.

    Tokens are 64-bit hashes. Ties are broken by earliest position in the pattern, then in the text.
    Runs may occur in any order, but tiles never overlap. Long runs are searched for first, and the
    search length is halved when none remain.
    """
    tiles = []
    # Marked tokens are replaced by a sentinel that matches nothing in the other sequence.
    left, right = pattern.tolist(), text.tolist()
    search_length = max(min(len(left), len(right)) // 2, min_match)
    while True:
        hashes = (
            compute_rolling_hashes(pattern, search_length).tolist(),
            compute_rolling_hashes(text, search_length).tolist(),
        )
        heap = _find_maximal_matches(left, right, *hashes, search_length)
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            length = -neg_length
            unmarked = [
                a == b for a, b in zip(left[i : i + length], right[j : j + length])
            ]
            if all(unmarked):
                tiles.append(Tile(i, j, length))
                left[i : i + length], right[j : j + length] = [-1] * length, [
                    -2
                ] * length
                continue
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(heap, (-length, i, j))
                i, j = i + length, j + length
        if search_length == min_match or len(left) - left.count(-1) < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    left: list[int],
    right: list[int],
    left_hashes: list[int],
    right_hashes: list[int],
    min_length: int,
) -> list[tuple[int, int, int]]:
    """Return a heap of the maximal matches of at least `min_length` tokens, longest first."""
    positions_by_hash = defaultdict(list)
    for j, window_hash in enumerate(right_hashes):
        positions_by_hash[window_hash].append(j)
    matches = []
    for i, window_hash in enumerate(left_hashes):
        for j in positions_by_hash.get(window_hash, ()):
            if i and j and left[i - 1] == right[j - 1]:
                continue
            length = 0
            max_length = min(len(left) - i, len(right) - j)
            while length < max_length and left[i + length] == right[j + length]:
                length += 1
            if length >= min_length:
                matches.append((-length, i, j))
    heapq.heapify(matches)
    return matches
