"""Hashing bit strings so that close ones share a key, with the perfect binary Golay code.

Every word of 23 bits lies within 3 bits of exactly one of the code's 4096 codewords.
Two words at most 2 bits apart have a word between them that is at most one bit from
both, so they share the codeword of that word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BITS = 23
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
# A word has the codeword of itself and its neighbours: one, or six.
MOST_KEYS = 6


def codewords() -> np.ndarray:
    """The codeword of every 12-bit message."""
    words = np.arange(1 << 12, dtype=np.int64) << 11
    rest = words.copy()
    for bit in range(BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words | rest


@cache
def nearest() -> np.ndarray:
    """For every word, the message of the codeword within 3 bits."""
    one = np.concatenate([[0], 1 << np.arange(BITS)])
    errors = np.unique(one[:, None, None] ^ one[:, None] ^ one)
    found = np.empty(1 << BITS, np.int16)
    found[codewords()[:, None] ^ errors] = np.arange(1 << 12)[:, None]
    return found


def close_keys(words: np.ndarray) -> np.ndarray:
    """Per word a row of ``MOST_KEYS`` keys, unused places -1; words at most 2 bits apart share one."""
    near = np.sort(nearest()[words[:, None] ^ np.concatenate([[0], 1 << np.arange(BITS)])], axis=1)
    place = np.cumsum(np.diff(near, axis=1, prepend=-1) != 0, axis=1) - 1
    keys = np.full((len(words), MOST_KEYS), -1, np.int64)
    np.put_along_axis(keys, place, near, axis=1)
    return keys
