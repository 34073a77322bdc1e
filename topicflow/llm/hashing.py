"""Hashes of all substrings of an array, from running sums.

With running sums ``S`` of ``value * factor**position``, ``(S[end] - S[begin]) / factor**begin``
hashes the values in between, wherever they stand. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the factor and of its inverse, modulo 2**64."""
    return _powers(1 << max(20, int(size).bit_length()))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, size), [[FACTOR], [pow(FACTOR, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def running(x: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2 ... values, modulo 2**64."""
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x, out=sums[1:])
    return sums
