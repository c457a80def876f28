"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards, and queries to blocks; every shard meets every block
once.  A shard builds a KD-tree by median splits with tight bounding boxes.  A
query visits the boxes from the highest possible product down and stops when no
box can beat its k-th best.  Each query first searches one shard; the k-th best found
there goes with it to all others, so that they can skip boxes from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampa.session import read_table, ship_package

K = 20
EVERY = 20
# Vectors in a shard and queries in a block, about; vectors in a leaf of the tree.
SHARD, BLOCK, LEAF = 4096, 4096, 128
# Queries that search a tree together, and those of them that may search one leaf at a time.
GROUP, CROWD = 1024, 128
_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Tree:
    """Boxes of a KD-tree in rows; the children of an inner box i are ``children[i]``, a leaf holds ``rows[i]``."""

    low: np.ndarray
    high: np.ndarray
    children: dict[int, tuple[int, int]]
    rows: dict[int, np.ndarray]


def build_tree(vectors: np.ndarray) -> Tree:
    low, high, children, rows = [], [], {}, {}

    def add(at: np.ndarray) -> int:
        box = len(low)
        low.append(vectors[at].min(axis=0))
        high.append(vectors[at].max(axis=0))
        if len(at) <= LEAF:
            rows[box] = at
        else:
            order = at[np.argsort(vectors[at, np.argmax(high[box] - low[box])], kind="stable")]
            children[box] = add(order[:len(at) // 2]), add(order[len(at) // 2:])
        return box

    add(np.arange(len(vectors)))
    return Tree(np.array(low), np.array(high), children, rows)


def best(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` finds of each query with the highest scores, in order; a find is a query, a vector id and a score."""
    queries, names, scores = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort([names, -scores, queries])
    queries = queries[order]
    first = np.arange(len(order)) - np.searchsorted(queries, queries) < k
    return queries[first], names[order[first]], scores[order[first]]


def search(tree: Tree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, vector ids and scores: each query's k best vectors that reach its floor.

    The queries take their steps together, each into its own best box, and those that
    meet in a leaf share one matrix product.
    """
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    waiting = np.full_like(bounds, -np.inf)
    waiting[:, 0] = bounds[:, 0]
    # A find must beat the score of the query's k-th best, or equal it with a smaller id.
    kth, kth_id = floors.copy(), np.full(len(queries), np.iinfo(np.int64).max)
    found, fresh = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, vectors.dtype))], 0
    while True:
        box = waiting.argmax(axis=1)
        searching = np.flatnonzero(waiting[np.arange(len(queries)), box] >= kth)
        if not len(searching):
            return best(found, k)
        for at in np.unique(box[searching]):
            here = searching[box[searching] == at]
            if at in tree.children:
                waiting[here, at] = -np.inf
                for child in tree.children[at]:
                    waiting[here, child] = bounds[here, child]
                continue
            # The rest of a crowd waits for the next turn, which bounds the product.
            here, rows = here[:CROWD], tree.rows[at]
            waiting[here, at] = -np.inf
            scores = queries[here] @ vectors[rows].T
            q, v = np.nonzero(scores >= kth[here, None])
            asking, names, scores = here[q], ids[rows[v]], scores[q, v]
            good = (names != query_ids[asking]) & ((scores > kth[asking]) | (names <= kth_id[asking]))
            found.append((asking[good], names[good], scores[good]))
            fresh += len(found[-1][0])
            # Sorting the finds raises the bars; it pays once there are many new ones.
            if fresh > k * len(queries):
                found, fresh = [best(found, k)], 0
                full = np.flatnonzero(np.bincount(found[0][0], minlength=len(queries)) == k)
                last = np.searchsorted(found[0][0], full, side="right") - 1
                kth_id[full], kth[full] = found[0][1][last], found[0][2][last]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles; missing places of short lists are 0."""
    rows = column.combine_chunks()
    sizes = np.asarray(rows.value_lengths())
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = np.asarray(rows.flatten())
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``components``, an array of whole numbers;
    products must stay below 2 ** 53.  A query's own ``vec_id`` is left out, and ties
    go to the smaller one.  Shorter vectors count as filled up with zeros.  Rows
    without an id, or with null among their components, take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = "vec_id IS NOT NULL AND components IS NOT NULL AND NOT exists(components, x -> x IS NULL)"
    vectors, queries = (df.where(sound).select("vec_id", "components") for df in (vectors, queries))
    shards, blocks = vectors.count() // SHARD + 1, queries.count() // BLOCK + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = vectors.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.select(F.col("vec_id").alias("query"), F.col("components").alias("wanted"), shard.alias("home"),
                           F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    def answer(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(mine) and len(theirs):
            width = max(1, *(int(np.max(c.combine_chunks().value_lengths())) for c in (mine["components"], theirs["wanted"])))
            data, ids = _matrix(mine["components"], width), np.asarray(mine["vec_id"])
            query_ids = np.asarray(theirs["query"])
            floors = np.asarray(theirs["floor"].fill_null(-(1 << 62))).astype(float)
            tree, wanted = build_tree(data), _matrix(theirs["wanted"], width)
            for start in range(0, len(wanted), GROUP):
                part = slice(start, start + GROUP)
                q, names, scores = search(tree, data, ids, wanted[part], query_ids[part], floors[part], k)
                found.append((query_ids[part][q], names, scores.astype(np.int64)))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*found, strict=True), strict=True)})

    def met(questions: DataFrame) -> DataFrame:
        return dealt.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block")).applyInArrow(answer, _FOUND)

    first = met(asked.select("query", "wanted", "block", F.col("home").alias("shard"), F.lit(None).cast("long").alias("floor"))).checkpoint()
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = asked.join(kth, F.col("query") == F.col("query_id"), "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    found = first.unionByName(met(others.select("query", "wanted", "block", "shard", "floor")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth row of the ``embeddings`` table, on components in steps of 1/64."""
    rows = read_table(spark, sf_dir, "embeddings")
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("bigint"))
    vectors = rows.where(finite).select("vec_id", steps.alias("components"))
    return top_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
