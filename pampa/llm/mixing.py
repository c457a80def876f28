"""Mixing sources to target weights.

Every source gets a target number of words: its share of all words by weight, at
most ``MAX_REPEATS`` times what it has.  A source above its size is repeated; a
source below it is thinned.  Documents are taken whole.

A hash places each document of a source at a fixed random point.  Consecutive
points form blocks.  One pass over a source takes all its blocks; the last pass
stops at the point where the words taken meet the target.  The blocks drawn are
dealt to output shards by a splitting tree: each node sends a random half of its
blocks left and the rest right, so a source's quota splits by the multivariate
hypergeometric distribution and all quotas stay exact.  Each shard then draws that
many blocks from the source's permuted blocks, disjoint from all other shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampa.llm.words import count_spaced_words
from pampa.operators.joins import bounded_broadcast
from pampa.session import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARDS = 64
# A point has 36 bits; the first 6 are its block, and 12 at a time are searched for the end of the last pass.
_POINT_BITS, _BLOCK_BITS, _STEP_BITS = 36, 6, 12


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with their ``size`` in words and their ``point`` in the source's random order."""
    point = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 64 - _POINT_BITS)
    return documents.withColumns({"size": count_spaced_words(F.col("text")), "point": point})


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, weight, target`` of each source.

    Sources in code point order, null last, take the ``weights`` in turn.  What a
    target would exceed ``MAX_REPEATS`` times its source is shared by weight among
    the others, until none is above.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))).checkpoint()
    most = MAX_REPEATS * F.col("source_size")
    level, last = 0.0, None
    while level != last:
        full = most <= F.lit(level) * F.col("weight")
        total, held, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        last, level = level, max(level, ((total or 0) - (held or 0)) / open_weight) if open_weight else level
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight")))


def _with_last_points(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the full ``passes`` over each source and the point ``until`` which one more pass takes."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ends = targets.withColumn("passes", passes.cast("int")).withColumns(
        {"until": F.lit(0).cast("bigint"), "missing": F.col("target") - F.col("passes") * F.col("source_size")})
    for shift in range(_POINT_BITS - _STEP_BITS, -1, -_STEP_BITS):
        near = sizes.alias("d").join(bounded_broadcast(ends.select("source", "until", "missing")).alias("e"),
                                     F.col("d.source").eqNullSafe(F.col("e.source")))
        step = F.shiftright(F.col("point") - F.col("until"), shift)
        near = near.where((F.col("point") >= F.col("until")) & (step < 1 << _STEP_BITS))
        steps = near.groupBy(F.col("d.source").alias("of"), step.alias("step")).agg(F.sum("size").alias("words"))
        before = Window.partitionBy("of").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        last = steps.join(bounded_broadcast(ends.select("source", "missing")),
                          F.col("of").eqNullSafe(F.col("source")) & (F.col("before") <= F.col("missing")))
        last = last.groupBy("of").agg(F.max_by(F.struct("step", "before", "words"), "step").alias("last"))
        ends = ends.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
            *[c for c in ends.columns if c not in ("until", "missing", "words")],
            (F.col("until") + F.coalesce(F.col("last.step"), F.lit(0)) * (1 << shift)).alias("until"),
            (F.col("missing") - F.coalesce(F.col("last.before"), F.lit(0))).alias("missing"),
            F.coalesce("last.words", F.lit(0)).alias("words"),
        ).checkpoint()
    # The document at the last point is taken if that comes nearer to the target.
    near_end = (F.col("missing") > 0) & (2 * F.col("missing") >= F.col("words"))
    return ends.withColumn("until", F.col("until") + near_end.cast("int")).drop("missing", "words")


def _shard_quotas(drawn: DataFrame, shards: int) -> DataFrame:
    """``drawn`` blocks with the ``shard`` each goes to; sources keep exact quotas in every subtree."""
    units = drawn.withColumn("node", F.lit(0))
    for level in range((shards - 1).bit_length()):
        order = F.xxhash64(F.lit(level), "source", "pass", "block")
        at = Window.partitionBy("node")
        rank = F.row_number().over(at.orderBy(order, "source", "pass", "block"))
        units = units.withColumns({"rank": rank, "half": F.count("*").over(at) / 2})
        units = units.withColumn("node", 2 * F.col("node") + (F.col("rank") > F.col("half")).cast("int"))
    # The tree fixes how many blocks of a source a shard gets; a second permutation says which.
    quota = Window.partitionBy("source").orderBy("node", "pass", "block")
    draw = Window.partitionBy("source").orderBy(F.xxhash64(F.lit("draw"), "source", "pass", "block"), "pass", "block")
    quotas = units.select(F.col("source").alias("of"), (F.col("node") % shards).alias("shard"), F.row_number().over(quota).alias("n"))
    blocks = drawn.withColumn("n", F.row_number().over(draw))
    return blocks.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (blocks["n"] == quotas["n"])).select(
        "source", "pass", "block", "shard")


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """``sized`` documents (see ``measured``) with ``source_size``, ``target`` and ``shards``.

    ``shards`` has one entry for each time the mix takes the document: the output
    shard it goes to.  It is empty for a document that the mix leaves out, and
    never longer than ``MAX_REPEATS``.  Existing columns of these names are replaced.

    Null is a source of its own.  Documents without words are taken like others and
    add nothing.  Identical rows share a point, so the last pass takes all or none
    of them.  An empty table stays empty.  Reruns agree.
    """
    sizes = sized.select("source", "size", "point").checkpoint()
    ends = _with_last_points(sizes, source_targets(sizes, weights)).checkpoint()
    last_block = F.shiftright("until", _POINT_BITS - _BLOCK_BITS)
    all_blocks = F.sequence(F.lit(0), F.lit((1 << _BLOCK_BITS) - 1))
    drawn = ends.select("source", "until", "passes", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("pass"))
    drawn = drawn.select("source", "until", "passes", "pass", F.explode(all_blocks).alias("block")).where(
        (F.col("pass") < F.col("passes")) | ((F.col("until") > 0) & (F.col("block") <= last_block)))
    dealt = _shard_quotas(drawn.select("source", "pass", "block"), shards).groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("deals"))
    plan = ends.alias("e").join(dealt.alias("b"), F.col("e.source").eqNullSafe(F.col("b.source")), "left").select(
        F.col("e.source").alias("_source"), F.col("source_size"), "target", "passes", "until",
        F.col("block").alias("_block"), F.col("deals.shard").alias("_deals")).checkpoint()
    sources = plan.select("_source", "source_size", "target", "passes", "until").distinct()
    blocks = plan.where(F.col("_block").isNotNull()).select(F.col("_source").alias("_of"), "_block", "_deals")
    columns = [c for c in sized.columns if c not in ("source_size", "target", "shards")]
    block = F.shiftright("point", _POINT_BITS - _BLOCK_BITS)
    taken = F.col("passes") + (F.col("point") < F.col("until")).cast("int")
    out = sized.select(*columns).join(bounded_broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
    out = out.join(bounded_broadcast(blocks), F.col("source").eqNullSafe(F.col("_of")) & (block == F.col("_block")), "left")
    return out.select(*columns, "source_size", "target",
                      F.coalesce(F.slice("_deals", F.lit(1), taken), F.array().cast("array<int>")).alias("shards"))


def draw_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """The mixed corpus: each document once per time it is taken, with its ``shard``, shuffled within the shard."""
    mixed = mix_sources(measured(documents.drop("size", "point", "shard")), weights, shards)
    copies = mixed.select("*", F.posexplode("shards").alias("pass", "shard")).drop("shards", "source_size", "target")
    order = F.xxhash64("point", "pass", F.lit("shuffle"))
    return copies.repartition("shard").sortWithinPartitions("shard", order).drop("point", "pass")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: how many of its words the mix takes, and its source's target."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(measured(documents).drop("text").checkpoint())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
