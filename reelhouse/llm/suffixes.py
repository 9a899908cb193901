"""Sorting suffixes by hashed comparison.

Prefix polynomial hashes (modulo 2**64) give the hash of any substring in one
step.  A binary search over its length finds how far two suffixes agree, so
one comparison takes logarithmic time, and a quicksort orders the suffixes.
All comparisons of a step run together in NumPy.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


_powers = np.ones((2, 1), np.uint64)


def _first_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if n > _powers.shape[1]:
        _powers = np.ones((2, n), np.uint64)
        _powers[0, 1:], _powers[1, 1:] = _BASE, _INVERSE
        np.multiply.accumulate(_powers, axis=1, out=_powers)
    return _powers[:, :n]


class PrefixHashes:
    """Hashes of all substrings of ``data`` (bytes as uint8)."""

    def __init__(self, data: np.ndarray):
        self.data = data
        n = len(data) + 1
        self.up, down = _first_powers(n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[:-1], out=self.sums[1:])

    def substrings(self, starts: np.ndarray, length) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.up[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` bytes at each start."""
        n = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:n]) * self.up[:n] if n else np.zeros(0, np.uint64)

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``, by binary search."""
        agreed = np.zeros(len(a), np.int64)
        step = 1 << most.bit_length() - 1
        while step:
            longer = agreed + step
            tried = np.flatnonzero(longer <= most)
            same = self.substrings(a[tried], longer[tried]) == self.substrings(b[tried], longer[tried])
            agreed[tried[same]] += step
            step >>= 1
        return agreed


def sort_suffixes(hashes: PrefixHashes, suffixes: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """The order of ``suffixes`` by their first ``most`` bytes inside each run of equal ``groups``.

    A multikey quicksort: each suffix is compared with the middle one of its
    run, and those that leave it at the same byte in the same way form the next
    runs.  Equal suffixes keep their order.  ``groups`` must be sorted.
    """
    order, places = np.arange(len(suffixes)), np.arange(len(suffixes))
    runs = groups
    while True:
        heads = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[:len(runs)])
        sizes = np.diff(np.append(heads, len(runs)))
        open_ = np.repeat(sizes > 1, sizes)
        middle = np.repeat(order[places[heads + sizes // 2]], sizes)[open_]
        if not len(middle):
            return order
        places, run = places[open_], np.repeat(np.arange(len(heads)), sizes)[open_]
        own, pivot = suffixes[order[places]], suffixes[middle]
        agreed = hashes.common(own, pivot, most)
        last = np.minimum(agreed, most - 1)
        byte, equal = hashes.data[own + last], agreed == most
        # Below the pivot, those that agree longer come later; above it, earlier.
        side = np.where(equal | (byte < hashes.data[pivot + last]), agreed, 2 * most - agreed)
        runs = (run * (2 * most + 1) + side) * 256 + np.where(equal, 0, byte)
        moved = np.argsort(runs, kind="stable")
        order[places] = order[places[moved]]
        runs, unequal = runs[moved], ~equal[moved]
        places, runs = places[unequal], runs[unequal]


def repeated_suffixes(hashes: PrefixHashes, suffixes: np.ndarray, groups: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes share their first ``most`` bytes with another of their group, and which are the first to have theirs.

    Equal hashes are verified by bytes.
    """
    order = sort_suffixes(hashes, suffixes, groups, most)
    a, b = suffixes[order[:-1]], suffixes[order[1:]]
    near = np.flatnonzero((groups[:-1] == groups[1:]))
    near = near[hashes.substrings(a[near], most) == hashes.substrings(b[near], most)]
    repeated, leads = np.zeros(len(suffixes), bool), np.ones(len(suffixes), bool)
    view = np.lib.stride_tricks.sliding_window_view(hashes.data, most) if len(near) else None
    for k in range(0, len(near), 1 << 16):
        part = near[k:k + (1 << 16)]
        part = part[(view[a[part]] == view[b[part]]).all(axis=1)]
        repeated[order[part]] = repeated[order[part + 1]] = True
        leads[order[part + 1]] = False
    return repeated, leads
