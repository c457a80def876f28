"""Results of Python functions on long values, handed on a few megabytes at a time.

Spark gives a Python worker thousands of values at once.  Pages grow several times
when they are decompressed, so the results of a whole batch could fill the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

SLICE_BYTES = 1 << 22


def in_slices(convert: Callable, batches: Iterator[pa.Array], result: pa.DataType, size: Callable = len) -> Iterator[pa.Array]:
    """``convert`` of every value, in arrays of about ``SLICE_BYTES`` by the ``size`` of results; null has none."""
    for batch in batches:
        found, held = [], 0
        for value in batch:
            found.append(convert(value.as_py()))
            held += size(found[-1] or "")
            if held >= SLICE_BYTES:
                yield pa.array(found, result)
                found, held = [], 0
        yield pa.array(found, result)


def total_length(parts: tuple[str | None, ...]) -> int:
    """The length of all strings of a result together."""
    return sum(len(p or "") for p in parts)
