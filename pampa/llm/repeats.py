"""Exact search for repeated windows of symbols across documents.

Documents are dealt to buckets by ranges of ``doc_id``, each small enough for one
task.  A bucket's texts become one array of symbols (bytes or word hashes).  Every
window of ``length`` symbols holds an anchor, its smallest hash of ``part``
symbols; equal windows have equal anchors.  Windows with the same anchor occurrence
form a run.

1. Each bucket asks, once per distinct run, whether an earlier bucket has it.
   Repeated passages are settled this way, several windows at a time.
2. Runs that share an anchor but differ can still share windows, as at the ends
   of a passage.  Only those ask again, window by window.
3. Within a bucket, equal runs and windows are compared directly.

Questions travel by hash as packed arrays, one per bucket and hash range, so a
frequent passage sends one question per bucket, however often it occurs there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampa.llm.hashing import BASE, mix, rolling
from pampa.session import ship_package

# Text that one bucket holds, about.
BUCKET_BYTES = 1 << 20
# Hash ranges that a shuffle partition answers one after another.
RANGES_PER_PARTITION = 4

_PLACE_BITS = 30  # symbols of a bucket are numbered with so many bits
_NEW, _REPEATED, _UNSETTLED = 0, 1, 2
_QUESTIONS = "h int, b int, kind int, first binary, second binary"
_ANSWERS = "b int, h int, kind int, codes binary"


@dataclass
class Symbols:
    """The documents of a bucket in ``doc_id`` order, as one array."""

    values: np.ndarray  # uint64
    ends: np.ndarray  # where each document ends
    order: np.ndarray  # repeats count only against a smaller order; one per symbol


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive keys."""
    have, size = keys, 1
    while 2 * size <= width:
        have, size = np.minimum(have[:-size], have[size:]), 2 * size
    rest = width - size
    return np.minimum(have[:len(have) - rest], have[rest:]) if rest else have


@dataclass
class Runs:
    """Runs of windows by anchor: first and last start, and hashes of the anchor and of the whole run."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def find_runs(s: Symbols, length: int, part: int) -> tuple[Runs, np.ndarray]:
    """The runs of a bucket and the hashes of all its windows."""
    windows = rolling(s.values, length)
    none = np.empty(0, np.int64)
    if not len(windows):
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64)), windows
    inside = np.ones(len(windows), bool)
    for gap in range(1, length):  # no window starts in a document's last length - 1 symbols
        at = s.ends - gap
        inside[at[(at >= 0) & (at < len(windows))]] = False
    parts = rolling(s.values, part)
    place = np.arange(len(parts), dtype=np.uint64)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    anchors = _smallest((parts & ~low) | place, length - part + 1) & low
    begins = inside.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= (anchors[1:] != anchors[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    at = anchors[first].astype(np.int64)
    # The first and last window overlap and so cover the run.
    shape = ((last - first) * length + (at - first)).astype(np.uint64)
    whole = mix(windows[first] + mix(windows[last] + np.uint64(BASE) * (shape + np.uint64(1))))
    return Runs(first, last, parts[at], whole), windows


def _repeated_here(keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, each key's index in them, and whether it has a smaller order before it here."""
    distinct, index = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, index, order)
    return distinct, index, order > least[index]


def _split(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges begins in sorted keys, and their end."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _ask_runs(b: int, runs: Runs, ranges: int) -> Iterator[tuple]:
    """A question for each distinct run, in the order of its anchor."""
    _, at = np.unique(runs.whole, return_index=True)
    at = at[np.argsort(runs.anchor[at], kind="stable")]
    anchor, whole = runs.anchor[at], runs.whole[at]
    cuts = _split(anchor, ranges)
    for h in range(ranges):
        if cuts[h] < cuts[h + 1]:
            part = slice(cuts[h], cuts[h + 1])
            # An anchor only brings runs together: 32 bits within the range are enough.
            yield h, b, 0, (anchor[part] >> np.uint64(16)).astype(np.uint32).tobytes(), whole[part].tobytes()


def _run_codes(runs: Runs, answers: dict[int, bytes]) -> np.ndarray:
    """The answer for each run of the bucket."""
    distinct, at, index = np.unique(runs.whole, return_index=True, return_inverse=True)
    order = np.argsort(runs.anchor[at], kind="stable")
    codes = np.zeros(len(distinct), np.uint8)
    codes[order] = np.frombuffer(b"".join(answers[h] for h in sorted(answers)), np.uint8)
    return codes[index]


def _answer(table: pa.Table) -> pa.Table:
    """Says of each key whether an earlier bucket asked for it too, and which runs need another look."""
    kinds = np.asarray(table["kind"])
    rows = {c: table[c].to_pylist() for c in ("h", "b", "kind", "first", "second")}
    out = [(rows["b"][i], rows["h"][i], 2, rows["first"][i]) for i in np.flatnonzero(kinds == 2)]
    mine = np.flatnonzero(kinds < 2)
    mine = mine[np.argsort(np.asarray(table["b"])[mine], kind="stable")]
    if len(mine):
        kind = rows["kind"][mine[0]]
        keys = [np.frombuffer(rows["second"][i], np.uint64) for i in mine]
        sizes = [len(k) for k in keys]
        every = np.concatenate(keys)
        distinct, first, index = np.unique(every, return_index=True, return_inverse=True)
        codes = (first[index] < np.arange(len(every))).astype(np.uint8)  # buckets stand in order, with distinct keys each
        if kind == 0:
            anchors = np.concatenate([np.frombuffer(rows["first"][i], np.uint32) for i in mine])
            _, group, members = np.unique(anchors[first], return_inverse=True, return_counts=True)
            codes[first[members[group] > 1]] = _UNSETTLED
        for i, c in zip(mine, np.split(codes, np.cumsum(sizes)[:-1]), strict=True):
            out.append((rows["b"][i], rows["h"][i], kind, c.tobytes()))
    return _table(out, ("b", "h", "kind", "codes"))


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
    return pa.table({n: pa.array(c, pa.binary() if n in ("codes", "first", "second") else pa.int32())
                     for n, c in zip(names, columns, strict=True)})


def _by_kind(answers: pa.Table, kind: int) -> dict[int, bytes]:
    return {h: c for h, k, c in zip(*(answers[n].to_pylist() for n in ("h", "kind", "codes")), strict=True) if k == kind}


def remove_repeats(documents: DataFrame, length: int, part: int, symbols: Callable[[pa.Table], Symbols],
                   finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Marks every symbol covered by a window of ``length`` symbols that starts earlier too.

    ``documents`` has ``doc_id`` and ``text``.  ``symbols`` turns the documents of a
    bucket, sorted by ``doc_id``, into symbols; ``finish`` gets the documents and a
    mask of the symbols to remove, and returns rows of ``schema``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Missing ids come first.  Doubles keep the order of ids, and equal doubles share a bucket.
    rows = rows.withColumn("_at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    n = size // BUCKET_BYTES + 1
    cuts = rows.where("doc_id IS NOT NULL").approxQuantile("_at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [float("-inf"), *sorted(set(cuts) - {float("-inf")}), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="_at", outputCol="_b").transform(rows)
    else:
        rows = rows.withColumn("_b", F.lit(0))
    rows = rows.select(F.col("_b").cast("int").alias("b"), "doc_id", "text").groupBy("b")

    def ordered(table: pa.Table) -> pa.Table:
        keys = [("doc_id", "ascending"), ("text", "ascending")]
        return table.take(pc.sort_indices(table, keys, null_placement="at_start"))

    def ask(table: pa.Table) -> pa.Table:
        runs, _ = find_runs(symbols(ordered(table)), length, part)
        return _table(list(_ask_runs(table["b"][0].as_py(), runs, ranges)), ("h", "b", "kind", "first", "second"))

    def unsettled(s: Symbols, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the windows known to repeat, and starts and hashes of those to ask for."""
        runs, windows = find_runs(s, length, part)
        codes = _run_codes(runs, _by_kind(answers, 0)) if len(runs.first) else np.empty(0, np.uint8)
        _, _, here = _repeated_here(runs.whole, s.order[runs.first] if len(runs.first) else runs.first)
        done = (codes == _REPEATED) | here

        def spread(chosen: np.ndarray) -> np.ndarray:
            first, sizes = runs.first[chosen], runs.last[chosen] - runs.first[chosen] + 1
            return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

        again = spread((codes == _UNSETTLED) & ~done)
        return spread(done), again, windows[again]

    def ask_again(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _table([], ("h", "b", "kind", "first", "second"))
        b = table["b"][0].as_py()
        s = symbols(ordered(table))
        done, again, keys = unsettled(s, answers)
        distinct, _, here = _repeated_here(keys, s.order[again])
        marks = np.zeros(len(s.values), bool)
        marks[done] = True
        marks[again[here]] = True
        cuts = _split(distinct, ranges)
        # What the bucket knows by now goes along with its questions and comes back to it.
        index = np.searchsorted(distinct, keys).astype(np.uint32)
        known = _pack(np.packbits(marks).tobytes(), again.astype(np.uint32).tobytes(), index.tobytes())
        out = [(b % ranges, b, 2, known, b"")]
        out += [(h, b, 1, b"", distinct[cuts[h]:cuts[h + 1]].tobytes()) for h in range(ranges) if cuts[h] < cuts[h + 1]]
        return _table(out, ("h", "b", "kind", "first", "second"))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        s = symbols(table)
        marks, again, index = _unpack(_by_kind(answers, 2).popitem()[1])
        starts = np.unpackbits(np.frombuffer(marks, np.uint8), count=len(s.values)).astype(bool)
        known = _by_kind(answers, 1)
        codes = np.frombuffer(b"".join(known[h] for h in sorted(known)), np.uint8)
        again, index = np.frombuffer(again, np.uint32), np.frombuffer(index, np.uint32)
        starts[again[codes[index] == _REPEATED]] = True
        at = np.flatnonzero(starts)
        change = np.zeros(len(s.values) + 1, np.int32)
        change[at] = 1
        change[at + length] -= 1
        return finish(table, np.cumsum(change[:-1]) > 0)

    def answered(questions: DataFrame) -> DataFrame:
        return questions.groupBy("h").applyInArrow(_answer, _ANSWERS)

    runs = answered(rows.applyInArrow(ask, _QUESTIONS))
    windows = answered(rows.cogroup(runs.groupBy("b")).applyInArrow(ask_again, _QUESTIONS))
    return rows.cogroup(windows.groupBy("b")).applyInArrow(remove, schema)


def _pack(*parts: bytes) -> bytes:
    sizes = np.array([len(p) for p in parts], np.int64)
    return zlib.compress(sizes.tobytes() + b"".join(parts), 1)


def _unpack(data: bytes) -> list[bytes]:
    data = zlib.decompress(data)
    ends = 24 + np.concatenate([[0], np.cumsum(np.frombuffer(data[:24], np.int64))])
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
