"""Words of a text as arrays: where they are, and hashes of them and of runs of them.

A word is a run of bytes other than the space and the controls 0x09 to 0x0D. All
hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_GAP = np.isin(np.arange(256), list(SPACES))


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_GAP[data]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Polynomial hashes of byte and word runs, each in constant time from running sums."""

    def __init__(self, seed: int, fold_case: bool = False):
        self.table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
        if fold_case:
            self.table[65:91] = self.table[97:123]
        self.base = int(mix(np.array([seed + 1], np.uint64))[0]) | 1
        self.power = self.inverse = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.power):
            n = 1 << n.bit_length()
            for name, step in (("power", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                factors = np.full(n, step, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def _runs(self, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[: len(values)], out=sums[1:])
        return mix((sums[last] - sums[first]) * self.inverse[first])

    def words(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash for each word of a text's bytes."""
        return self._runs(self.table[data], first, last)

    def windows(self, words: np.ndarray, size: int) -> np.ndarray:
        """A hash for each run of ``size`` consecutive words; none if there are fewer."""
        first = np.arange(max(0, len(words) - size + 1))
        return self._runs(words, first, first + size)


@lru_cache(maxsize=None)
def hasher(seed: int, fold_case: bool = False) -> Hasher:
    return Hasher(seed, fold_case)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def word_hashes(text: str | None, seed: int = 1, fold_case: bool = False) -> np.ndarray:
    data = text_bytes(text)
    return hasher(seed, fold_case).words(data, *spans(data))
