"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece model.

A unigram model assigns each piece a log probability, and the best path maximizes their sum. A BPE
model has merge ranks instead, which are not additive. However, a sequence of pieces is the BPE
segmentation of its text if and only if every adjacent pair is the segmentation of its own text
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For BPE, transitions between
such pairs therefore have zero cost and all others are disallowed, so the only remaining path is
the one that applying the merges would produce.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
NEIGHBOUR_CACHE_SIZE = 400_000


class BoundedCache(dict):
    """Memoizes up to `size` results of a function. A cache hit costs only a dictionary lookup.

    When full, it evicts the newest quarter, because the keys seen first tend to be the most common.
    """

    def __init__(self, function: Callable, size: int, max_key_length: int = 24):
        self._function = function
        self._size = size
        self._longest_key = max_key_length

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._size:
                for _ in range(self._size // 4):
                    self.popitem()
            self[key] = value
        return value


class Lattice:
    """Finds the best path through the pieces in `scores` and single unknown characters."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self.scores = scores
        self.prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self.suffixes: dict[str, _Suffix] = {}
        self._start = _Suffix(self, "")
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._may_follow = (
            BoundedCache(self._survive_merging, NEIGHBOUR_CACHE_SIZE)
            if merges
            else None
        )

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path as soon as no later character can change it.

        A new piece can only start within a sliding window of boundaries, sized to the longest
        piece. For each boundary since the last committed one, `ref_counts` counts the backpointers
        to it, plus one while it is in the window. An unreferenced boundary is pruned and releases
        its predecessor. Once only one path leaves the committed boundary, all surviving paths
        converge on that path's next boundary, and the piece between the two is committed.
        """
        pieces, path_scores, ref_counts = [""], [0.0], [1]
        suffix = self._start
        window_size = self._longest
        is_valid_pair = self._may_follow
        for character in characters:
            suffix = suffix[character]
            if is_valid_pair is None:
                piece, backpointer = self._likeliest_step(suffix.pieces, path_scores)
            else:
                for piece, backpointer in suffix.pieces:
                    if backpointer == -1 or is_valid_pair[pieces[backpointer], piece]:
                        break
            ref_counts[backpointer] += 1
            ref_counts.append(1)
            pieces.append(piece)
            if len(ref_counts) > window_size:
                yield from self._slide_window(pieces, path_scores, ref_counts)
        remaining, boundary = [], len(pieces) - 1
        while boundary:
            remaining.append(piece := pieces[boundary])
            boundary -= len(piece)
        yield from reversed(remaining)

    def _slide_window(
        self, pieces: list[str], path_scores: list[float], ref_counts: list[int]
    ) -> list[str]:
        """Release the boundary that left the window, then remove and return converged pieces."""
        boundary = expired_boundary = len(ref_counts) - 1 - self._longest
        ref_counts[boundary] -= 1
        while not ref_counts[boundary]:
            boundary -= len(pieces[boundary])
            ref_counts[boundary] -= 1
        committed, boundary = [], 0
        while boundary <= expired_boundary and ref_counts[boundary] == 1:
            boundary += 1
            while not ref_counts[boundary]:
                boundary += 1
            committed.append(pieces[boundary])
        del pieces[:boundary], path_scores[:boundary], ref_counts[:boundary]
        return committed

    def _likeliest_step(
        self, candidates: list[tuple[str, int]], path_scores: list[float]
    ) -> tuple[str, int]:
        """Return the best candidate for a new boundary and append its score to `path_scores`."""
        candidate_scores = [
            path_scores[backpointer] + self.scores.get(piece, self._unknown_score)
            for piece, backpointer in candidates
        ]
        path_scores.append(max(candidate_scores))
        return candidates[candidate_scores.index(path_scores[-1])]

    def _survive_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merges, best and leftmost first, rebuild both pieces from their text."""
        left, right = pair
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


class _Suffix(dict):
    """Automaton state for the longest suffix of the input so far that is a prefix of some piece.

    Maps a character to the next state. `pieces` lists the pieces that end here, from the longest
    down to the single character, each with its negated length.
    """

    __slots__ = ("_lattice", "_text", "pieces")

    def __init__(self, lattice: Lattice, text: str):
        self._lattice, self._text = lattice, text
        suffixes = [sys.intern(text[start:]) for start in range(len(text))]
        self.pieces = [
            (s, -len(s)) for s in suffixes if s in lattice.scores or len(s) == 1
        ]

    def __missing__(self, character: str) -> "_Suffix":
        lattice = self._lattice
        text = self._text + character
        while text not in lattice.prefixes:
            text = text[1:]
        if not text:
            return _Suffix(lattice, character)
        if text not in lattice.suffixes:
            lattice.suffixes[text] = _Suffix(lattice, text)
        if len(text) > 1 or not self._text:
            self[character] = lattice.suffixes[text]
        return lattice.suffixes[text]
