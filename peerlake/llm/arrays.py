"""NumPy building blocks for work inside tasks: hashing, grouping and ragged arrays."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one-to-one, differently for each seed. This is SplitMix64."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_RATIO) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Deal hashes evenly to `range(slots)` by their upper half, so that order is kept."""
    return ((hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).view(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, followed by the end of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of `range(start, start + size)`, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum between each two neighbouring bounds, which span all values. Runs may be empty."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of `size` places lie in a window of `width` that begins at one of distinct `starts`."""
    steps = np.zeros(size + 1, np.int32)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


class Groups:
    """Equal values gathered: the sorted distinct `keys`, the group that each value is a `member`
    of, and for each group the place of one `example`."""

    def __init__(self, values: np.ndarray):
        order = np.argsort(values)
        starts = is_run_start(values[order])
        self.example = order[starts]
        self.keys = values[self.example]
        self.member = np.empty(len(values), np.int64)
        self.member[order] = np.cumsum(starts) - 1

    def sum(self, values: np.ndarray) -> np.ndarray:
        return sum_by_group(self.member, values, len(self.keys))


def sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The whole-number sum of the values in each of `size` groups."""
    return np.bincount(groups, values, size).astype(np.int64)
