"""Joining documents whose sets of word n-grams are similar.

1. Documents with equal n-gram sets become one.
2. Sets that agree in one of ``BANDS`` bands of ``ROWS`` minimum hashes may be
   similar; linked sets form candidate clusters.  A pair at the threshold misses all
   bands with a probability below 1e-7.
3. A cluster's sets are compared exactly in blocks.  Similar sets are put in
   groups with the union of their tokens.  A set is compared with a group's members
   only if it shares enough tokens with that union, and if the pair isn't linked yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampa.llm.components import smallest_reachable
from pampa.llm.hashing import mix, rolling
from pampa.llm.textarrays import SPACED, text_bytes, word_hashes
from pampa.session import read_table, ship_package

WORDS = 5
# Similar: 100 * |both| >= PERCENT * |either|.
PERCENT = 75
BANDS, ROWS = 45, 4
# Sets that meet in one task, at most twice as many; sets in a group.
BLOCK, GROUP = 1000, 24
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def ngram_sets(texts: pa.Array | pa.ChunkedArray, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a shorter text has one, of all its words."""
    values, text_ends = text_bytes(pa.chunked_array([texts]) if isinstance(texts, pa.Array) else texts)
    hashes, ends, _, _ = word_hashes(_LOWER[values], text_ends, SPACED)
    grams, out, at = rolling(hashes, words), [], 0
    for end in ends:
        if end - at >= words:
            out.append(np.unique(grams[at:end - words + 1]))
        else:
            out.append(mix(rolling(hashes[at:end], end - at) + np.uint64(end - at)) if end > at else np.empty(0, np.uint64))
        at = int(end)
    return out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about ``SLICE_BYTES`` of text at a time."""
    filled = np.cumsum([len(t) for t in batch["text"].to_pylist()]) // SLICE_BYTES
    cuts = [*np.flatnonzero(np.diff(filled, prepend=-1)), len(batch)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, named, n_shingles``, a 128-bit key of the set and its bands."""
    for part in (p for batch in batches for p in _slices(batch)):
        sets = ngram_sets(part["text"])
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        keys, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
        if len(full):
            tokens, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
            for row, seed in zip(keys, (0, 77), strict=True):
                row[full] = np.add.reduceat(mix(tokens + np.uint64(seed)), starts)
            for i, seed in enumerate(_SEEDS):
                least = np.minimum.reduceat(tokens * seed, starts)
                bands[full, i // ROWS] = mix(bands[full, i // ROWS] + least + np.uint64(i))
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], part["named"], pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
        ], names=["doc_id", "named", "n_shingles", "key1", "key2", "bands"])


def link_similar(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all similar sets into the right components, found through a token-group matrix."""
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    own = np.split(tokens, starts[1:])
    # Sets with the same smallest tokens are likely alike and stand together.
    order = np.lexsort([[s[min(1, len(s) - 1)] for s in sets], [s[0] for s in sets]])
    component = np.arange(len(sets))
    links = []
    marked = np.zeros(tokens.max() + 1, bool)

    def shared(of: np.ndarray, which: np.ndarray) -> np.ndarray:
        """How many of the tokens ``of`` each of the sets ``which`` has."""
        marked[of] = True
        if len(which) == len(sets):
            found = np.add.reduceat(marked[tokens], starts, dtype=np.int64)
        else:
            ends = np.cumsum(sizes[which])
            found = np.add.reduceat(marked[np.concatenate([own[i] for i in which])], ends - sizes[which], dtype=np.int64)
        marked[of] = False
        return found

    every = np.arange(len(sets))
    for g in range(0, len(sets), GROUP):
        members = order[g:g + GROUP]
        bound = shared(np.concatenate([own[i] for i in members]), every)
        open_to = every[100 * bound >= PERCENT * sizes]
        for m in members:
            # Similar sets have similar sizes; a pair in one component needs no other link.
            near = open_to[(component[open_to] != component[m]) & (100 * np.minimum(sizes[open_to], sizes[m]) >= PERCENT * np.maximum(sizes[open_to], sizes[m]))]
            if len(near):
                both = shared(own[m], near)
                for i in near[100 * both >= PERCENT * (sizes[near] + sizes[m] - both)]:
                    if component[i] != component[m]:
                        component[component == component[i]] = component[m]
                        links.append((int(i), int(m)))
    return links


def _compare(table: pa.Table) -> pa.Table:
    # A document that shares its id with another may have no words.
    full = [(i, s) for i, s in zip(table["doc_id"].to_pylist(), ngram_sets(table["text"])) if len(s)]
    ids, sets = zip(*full) if full else ((), ())
    links = link_similar(list(sets)) if len(sets) > 1 else []
    return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``n_shingles`` is the size of its set of distinct ``WORDS``-word n-grams, and
    ``component_id`` the smallest ``doc_id`` that it reaches by links between similar
    sets.  A text of fewer words is one n-gram; a null or empty text has none and
    no links.  Rows that share a ``doc_id`` share their links.  Rows without
    a ``doc_id`` take part, each distinct text as a document whose id is returned as null;
    only beside such rows must ids be above -2 ** 62.  Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    # Ids from here down stand for missing ones, if there are any.
    missing = F.lit(-(1 << 62)).cast("bigint")
    text = F.coalesce("text", F.lit(""))
    unnamed = missing - F.pmod(F.xxhash64(text), F.lit(1 << 62))
    doc_id = F.col("doc_id").cast("bigint")
    rows = documents.select(F.coalesce(doc_id, unnamed).alias("doc_id"), doc_id.isNotNull().alias("named"), text.alias("text"))
    signed = rows.mapInArrow(_sign, "doc_id long, named boolean, n_shingles long, key1 long, key2 long, bands array<long>")
    # One row per distinct set goes on; the bands of equal sets are equal.
    signed = signed.withColumn("bands", F.when(F.col("n_shingles") > 0, F.col("bands"))).checkpoint()
    same = ["n_shingles", "key1", "key2"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    banded = sets.select(F.col("first").alias("a"), F.explode("bands").alias("hash"))
    likely = banded.select("a", F.min("a").over(Window.partitionBy("hash")).alias("b")).where("a != b")
    clusters = smallest_reachable(likely)

    # Large clusters are compared block by block; every two blocks meet in one task.
    blocks = F.ceil(F.count("*").over(Window.partitionBy("component")) / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = clusters.withColumn("blocks", blocks).withColumn("mine", mine).select(
        F.col("node").alias("doc_id"), "component", "blocks", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.where((F.col("mine") != F.col("other")) | (F.col("blocks") == 1)).select(
        "doc_id", "component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    links = rows.drop("named").join(placed, "doc_id").groupBy("component", "low", "high").applyInArrow(_compare, "a long, b long")
    joined = smallest_reachable(links)

    firsts = sets.select(*same, "first").join(joined, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    found = signed.drop("bands").join(firsts, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    if signed.agg(F.every("named")).head()[0] is not False:
        return found
    return found.select(*[F.when(F.col(c) > missing, F.col(c)).alias(c) for c in found.columns])


def keep_one_of_similar(documents: DataFrame) -> DataFrame:
    """``documents`` with only the first, by ``doc_id``, of each component of similar ones."""
    found = similar_documents(documents)
    extra = found.where("component_id < doc_id OR component_id IS NULL AND doc_id IS NOT NULL").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti")


def similar_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of similar documents in the ``documents`` table."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
