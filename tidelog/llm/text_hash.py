"""Vectorised hashes of many stretches of one text, for use inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_OCTETS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and of its inverse


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class HashedText:
    """Polynomial prefix sums of a text, which give the hash of any stretch of it."""

    def __init__(self, text: bytes):
        self.octets = np.frombuffer(text, np.uint8)
        n = len(text)
        power, self._inverse = _up_to(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_OCTETS[self.octets] * power[:n], out=self._sums[1:])

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length, by start."""
        n = len(self.octets) - length + 1
        return mixed((self._sums[length:] - self._sums[:-length]) * self._inverse[:n])

    def words(self) -> np.ndarray:
        """Hashes of the words: runs of octets that aren't ASCII white space."""
        inside = np.zeros(len(self.octets) + 2, np.int8)
        inside[1:-1] = ~_SPACE[self.octets]
        turns = np.diff(inside)
        return self.stretches(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1))
