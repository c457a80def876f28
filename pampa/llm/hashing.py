"""Vectorised polynomial hashes, modulo 2 ** 64."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = have = np.cumprod(steps)
    return have[:n]


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, from prefix polynomial hashes."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power(BASE, len(values)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * power(BASE_INVERSE, n))
