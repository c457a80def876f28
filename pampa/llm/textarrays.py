"""Texts of an Arrow column as numpy arrays of bytes and words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pampa.llm.hashing import mix


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column's texts in a row, and where each text ends."""
    texts = column.cast(pa.large_binary()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return values, offsets[1:] - offsets[0]


def word_hashes(values: np.ndarray, text_ends: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, ...]:
    """For a row of texts: a hash of every word, how many words end by each text's end, and the words' starts and sizes.

    ``is_word`` tells for each of the 256 bytes whether it belongs to words.
    """
    inside = np.zeros(len(values) + 2, bool)
    inside[1:-1] = is_word[values]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cut = text_ends[(text_ends > 0) & (text_ends < len(values))]  # words end with their text
    begins[cut] = inside[1:-1][cut]
    stops[cut - 1] = inside[1:-1][cut - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    size = last - first
    starts = np.cumsum(size) - size
    # Every place in a word has a factor of its own.  Powers of one factor would give some long words of two letters the same hash.
    letters = values[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    factors = mix(np.arange(1, size.max(initial=0) + 1, dtype=np.uint64))
    letters *= factors[np.arange(len(letters)) - np.repeat(starts, size)]
    hashes = mix((np.add.reduceat(letters, starts) if len(starts) else letters) + size.astype(np.uint64))
    return hashes, np.searchsorted(first, text_ends), first, size


SPACED = np.ones(256, bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
