"""Near duplicates by SimHash fingerprints: documents whose fingerprints differ in few bits.

A fingerprint is cut into three segments.  If two differ in at most ``MOST_BITS`` = 4 bits,
then either

- one segment is equal, and of the other two one differs in at most 2 bits, or
- every segment differs, and so each in at most 2.

Segments that differ in at most 2 bits share a key of the Golay code (see ``golay``).  So
each distinct fingerprint gets keys of an exact segment and a Golay key, and keys of three
Golay keys: about 180 of 33 and more bits.  Fingerprints that meet under a key are compared.

A large group of near copies has far more links than members.  So a first pass keeps one link
of each fingerprint, which joins nearly all of such a group, and a second pass over
the linked fingerprints looks only for links between the groups of the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.llm.components import smallest_reachable
from pampa.llm.golay import close_keys
from pampa.session import read_table, ship_package, work_dir

WORDS, SEED = 4, 42
MOST_BITS = 4
# First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Fingerprints under one key that a task compares; more are linked by the values between them.
CROWD = 500_000
# Fingerprints under one key that are compared with all others at once; more are searched step by step.
SMALL = 8


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's ``WORDS``-word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1])
    ends = np.append(starts[WORDS:] - 1, len(joined)).tolist()
    view, counts, total = memoryview(joined), np.zeros(64, np.int64), len(ends)
    for i in range(0, total, 1 << 15):
        spans = zip(starts[i:i + (1 << 15)].tolist(), ends[i:i + (1 << 15)])
        hashes = np.array([xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py()) for t in batch["text"]), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])


def keys_of(prints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, in a row; unused places are -1."""
    parts = [(prints >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64) for first, size in SEGMENTS]
    near = [close_keys(part) for part in parts]
    keys = [np.where(near[j] < 0, -1, (3 * i + j) << 40 | parts[i][:, None] << 12 | near[j])
            for i in range(3) for j in range(3) if i != j]
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    every = np.where((a < 0) | (b < 0) | (c < 0), -1, 9 << 40 | a << 24 | b << 12 | c)
    return np.concatenate([*keys, every.reshape(len(prints), -1)], axis=1)


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 2000):
            prints, groups = (np.asarray(batch[c][i:i + 2000]) for c in ("print", "group"))
            keys = keys_of(prints.view(np.uint64))
            row, place = np.nonzero(keys >= 0)
            yield _batch(key=keys[row, place], print=prints[row], group=groups[row])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64))


def _spanning(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links (place, places) that join all close fingerprints, each compared only with those not linked yet."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for place in reached.pop():
                close = _apart(prints[left], prints[place:place + 1]) <= MOST_BITS
                if close.any():
                    yield place, left[close]
                    reached.append(left[close])
                    left = left[~close]


def _forest(a: np.ndarray, b: np.ndarray) -> list[int]:
    """The places of links that join the same components as all of them, without going round in circles."""
    above: dict[int, int] = {}
    kept = []

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    for place, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = top(x), top(y)
        if x != y:
            above[max(x, y)] = min(x, y)
            kept.append(place)
    return kept


def _compare(keys: np.ndarray, prints: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Links between the groups of close fingerprints under the same key; rows are sorted by key."""
    links = [np.empty((2, 0), np.int64)]
    for step in range(1, SMALL):
        close = (keys[step:] == keys[:-step]) & (_apart(prints[step:], prints[:-step]) <= MOST_BITS)
        links.append(np.stack([groups[:-step][close], groups[step:][close]]))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        own = groups[start:start + size]
        links += [np.stack([np.full(len(places), own[place]), own[places]]) for place, places in _spanning(prints[start:start + size])]
    links = np.sort(np.concatenate(links, axis=1), axis=0)
    a, b = np.unique(links[:, links[0] != links[1]], axis=1)
    kept = _forest(a, b)
    return _batch(a=a[kept], b=b[kept], print=pa.nulls(len(kept), pa.int64()))


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` from rows sorted by key; what lies under a crowded key comes as group ``a`` and ``print``."""
    def crowd(_, prints: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        return _batch(a=groups, b=pa.nulls(len(groups), pa.int64()), print=prints)

    rows, crowded = np.empty((3, 0), np.int64), None
    for batch in batches:
        rows = np.concatenate([rows, np.stack(batch.columns)], axis=1)
        if crowded is not None:
            end = np.searchsorted(rows[0], crowded, "right")
            yield crowd(*rows[:, :end])
            rows = rows[:, end:]
        if rows.size:
            crowded = None
            last = np.searchsorted(rows[0], rows[0, -1])  # the last key may go on in the next batch
            if last:
                yield _compare(*rows[:, :last])
            rows = rows[:, last:]
        if rows.shape[1] > CROWD:
            yield crowd(*rows)
            crowded, rows = rows[0, 0], rows[:, :0]
    if rows.size:
        yield _compare(*rows)


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint with all values at most ``MOST_BITS / 2`` bits from it as keys."""
    one = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    masks = np.unique(one[:, None] ^ one).view(np.int64)
    for batch in batches:
        for i in range(0, len(batch), 500):
            keys = np.asarray(batch["print"][i:i + 500])[:, None] ^ masks
            yield _batch(key=keys.reshape(-1), group=np.repeat(np.asarray(batch["group"][i:i + 500]), len(masks)))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours under the same key, in rows sorted by key."""
    rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rows, np.stack(batch.columns)], axis=1)
        same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])
        yield _batch(a=rows[1, :-1][same], b=rows[1, 1:][same])
        rows = rows[:, -1:]


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join the groups of all values at most ``MOST_BITS`` bits apart; ``prints`` has ``print, group``."""
    def by_key(rows: DataFrame) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key")

    keyed = by_key(prints.mapInArrow(_keyed, "key long, print long, group long"))
    found = keyed.mapInArrow(_link, "a long, b long, print long").distinct().checkpoint()
    links, crowd = found.where("b IS NOT NULL").select("a", "b"), found.where("b IS NULL").select("print", F.col("a").alias("group"))
    if crowd.isEmpty():
        return links
    # Two close values have one between them, and all values around that one are close to each other.
    return links.unionByName(by_key(crowd.mapInArrow(_between, "key long, group long")).mapInArrow(_chain, "a long, b long"))


def close_components(prints: DataFrame) -> DataFrame:
    """``print, component`` for the distinct values ``print`` that have a close one."""
    links = close_links(prints.select("print", F.col("print").alias("group")))
    one_each = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).groupBy("a").agg(F.min("b").alias("b"))
    groups = smallest_reachable(one_each).select(F.col("node").alias("print"), F.col("component").alias("group"))
    joined = smallest_reachable(close_links(groups)).select(F.col("node").alias("group"), "component")
    return groups.join(joined, "group", "left").select("print", F.coalesce("component", "group").alias("component"))


def close_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` has 16 hexadecimal digits, and ``component_id`` is the smallest
    ``doc_id`` reached by links between fingerprints at most ``MOST_BITS`` bits apart.
    Null and empty texts and texts without words have the fingerprint 0, linked like any
    other.  Rows that share a ``doc_id`` are documents of their own; rows without
    one take part, and a component of only such rows has a null ``component_id``.
    Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    work_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = rows.mapInArrow(_sign, "doc_id long, print long").checkpoint()
    prints = signed.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = close_components(prints)
    groups = linked.join(prints, "print").groupBy("component").agg(F.min("first").alias("component_id"))
    joined = linked.join(groups, "component").select("print", "component_id")
    found = prints.join(joined, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents with close fingerprints in the ``documents`` table."""
    return close_fingerprints(read_table(spark, sf_dir, "documents"))
