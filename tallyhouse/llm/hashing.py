"""Vectorized rolling hashes over windows of a sequence."""

from __future__ import annotations

import numpy as np

# Any odd number is invertible modulo 2**64. This one is derived from the golden ratio.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)


class RollingHashes:
    """Polynomial rolling hashes modulo 2**64, each computed from two prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers * np.uint64(BASE), out=self._sums[1:])
        self._inverses = np.full(len(values) + 1, INVERSE_BASE, np.uint64).cumprod()

    def at(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the hash of the window of ``length`` values at each start position."""
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]

    def everywhere(self, length: int) -> np.ndarray:
        """Return the hash of every window of ``length`` values, indexed by start position."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[:-length]
