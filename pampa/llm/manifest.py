"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, in order within their source.  Every ``FAN`` neighbours become one node,
level by level, until one node per source is left; the sources' nodes are joined likewise
to the root.  Whoever holds the root can check a row with its proof alone.

A leaf's place, written in digits of base ``FAN``, names the nodes above it.  Within a
block of ``FAN ** LEVELS`` leaves, grouping by ever fewer digits nests the nodes as structs;
a transform over the nested struct then gives each leaf its siblings, without a join.  Blocks
are the leaves of the next tier, so no row holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampa.operators.joins import bounded_broadcast
from pampa.operators.ordering import consecutive_positions
from pampa.session import work_dir

FAN, LEVELS = 3, 5
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before:string,after:string>>"


def row_digest(**changed: Column) -> Column:
    """The leaf of a row: each field as ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _nest(nodes: DataFrame) -> DataFrame:
    """A row per block: ``tree, size, block`` and ``node``, which nests all nodes below it.

    ``size`` is the number of leaves in the whole tree: a level of it is made only while
    several nodes remain.
    """
    digits = [f"_digit{level}" for level in range(LEVELS)]
    rows = nodes.select(
        "tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), F.struct("digest", "item").alias("node"),
        *[F.pmod(F.floor(F.col("place") / FAN**level), F.lit(FAN)).alias(digit) for level, digit in enumerate(digits)])
    rows = rows.repartition("tree", "block")
    for level, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1:]).agg(children["node"].alias("children"))
        digest = F.when(F.col("size") > FAN**level, F.sha2(_joined(F.col("children.digest")), 256)).otherwise(F.get("children.digest", F.lit(0)))
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), "children")).drop("children")
    return rows


def _leaves(node: Column, level: int = LEVELS) -> Column:
    """The ``item`` of every leaf below ``node`` with the siblings on its way up, as ``steps``."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), F.array().cast(_STEPS).alias("steps")))
    children = node["children"]

    def below(child: Column, place: Column) -> Column:
        siblings = F.struct(_joined(F.slice(children["digest"], F.lit(1), place)).alias("before"),
                            _joined(F.slice(children["digest"], place + 2, F.lit(FAN))).alias("after"))
        step = F.when(F.col("size") > FAN**(level - 1), F.array(siblings)).otherwise(F.array().cast(_STEPS))
        return F.transform(_leaves(child, level - 1), lambda leaf: F.struct(
            leaf["item"].alias("item"), F.concat(leaf["steps"], step).alias("steps")))

    return F.flatten(F.transform(children, below))


def prove(nodes: DataFrame, most: int, above_trees: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The fields of each node's ``item`` with its ``steps`` up and its ``root``.

    ``nodes`` has ``tree, size, place, digest, item``; no tree has more than ``most``
    nodes.  ``above_trees`` gets the finished trees (``tree, root``) and returns them with
    further ``steps`` and columns.
    """
    blocks = _nest(nodes).checkpoint()
    inside = blocks.select("tree", "block", F.inline(_leaves(F.col("node")))).select("tree", "block", "item.*", F.col("steps").alias("_inside"))
    if most > BLOCK:
        next_tier = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "node.digest",
                                  F.struct(F.col("block").alias("_lower_block")).alias("item"))
        above = prove(next_tier, -(-most // BLOCK), above_trees).withColumnRenamed("_lower_block", "block")
        on = ["tree", "block"]
    else:
        above, on = blocks.select("tree", F.col("node.digest").alias("root")), ["tree"]
        above = above_trees(above) if above_trees else above.withColumn("steps", F.array().cast(_STEPS))
    own = [c for c in inside.columns if c not in ("tree", "block", "_inside")]
    return inside.join(above, on).select(*dict.fromkeys([*own, *[c for c in above.columns if c not in ("steps", "block")]]),
                                         F.concat("_inside", "steps").alias("steps"))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def dataset_manifest(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id, leaf, steps, subroot, root`` for every row, and ``received``, a digest to check against them.

    Leaves ascend by ``doc_id`` (null first, ties by digest) within their source.
    ``steps`` holds, from the leaf up, the digests before and after it that are hashed
    with it.  ``subroot`` is the node of its source.  ``received`` is the leaf unless
    given.  Repeated rows are leaves of their own.  Null is a source like any other.
    Columns other than ``FIELDS`` are ignored; an empty table has no manifest rows.
    """
    work_dir(documents.sparkSession)
    leaf = row_digest()
    # "" stands for no source, and comes first.
    source = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    rows = documents.select(source.alias("_source"), "doc_id", leaf.alias("leaf"), (leaf if received is None else received).alias("received"))
    rows = consecutive_positions(rows, ["_source"], ["doc_id", "leaf"], "place")
    sources = rows.groupBy("_source").agg(F.count("*").alias("size")).withColumn("_all", F.lit(0))
    sources = consecutive_positions(sources, ["_all"], ["_source"], "tree")
    most, trees = sources.agg(F.max("size"), F.count("*")).head()

    def join_sources(tops: DataFrame) -> DataFrame:
        nodes = tops.select(F.lit(0).alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("place"), F.col("root").alias("digest"),
                            F.struct(F.col("tree").alias("source_tree"), F.col("root").alias("subroot")).alias("item"))
        return prove(nodes, trees).drop("tree").withColumnRenamed("source_tree", "tree")

    nodes = rows.join(bounded_broadcast(sources.drop("_all")), "_source").select(
        "tree", "size", "place", F.col("leaf").alias("digest"), F.struct("doc_id", "leaf", "received").alias("item"))
    return prove(nodes, most or 0, join_sources).select("doc_id", "leaf", "received", "steps", "subroot", "root")


def check_rows(manifest: DataFrame) -> DataFrame:
    """Each row's proof as one digest, the root its ``received`` digest leads to, and whether that is the ``root``."""
    siblings = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(_joined(siblings), 256).alias("proof_sha256"),
                           fold(F.col("received"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
