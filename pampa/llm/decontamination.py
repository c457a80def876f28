"""Removing benchmark passages from training text.

Every benchmark item is cut into windows of consecutive normalised words.  The
distinct windows form a hash table that is broadcast to the tasks; each task
slides over the words of its documents and looks every window up.  The table
holds the windows themselves, so a lookup compares words, not only hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.llm.words import alnum_words, text_key
from pampa.operators.joins import bounded_broadcast
from pampa.session import read_table

WINDOW = 13
# A document is contaminated when at least 1 / MIN_SHARE of its words are hit.
MIN_SHARE = 20
_SPANS = "array<struct<pos:int,len:int>>"


def _windows(words: Column, length: Column) -> Column:
    """All runs of ``length`` words, each joined by spaces, in order."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows ``(size, gram, items)`` of the benchmark texts.

    An item with fewer words than ``window`` is one window of all its words; an
    item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), alnum_words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    grams = items.where(F.size("words") > 0).select("item", size.alias("size"), F.explode(_windows(F.col("words"), size)).alias("gram"))
    return grams.groupBy("size", "gram").agg(F.collect_set("item").alias("items"))


def _probes(words: Column, size: int) -> Column:
    """Adjoining blocks of ``words`` such that every window of ``size`` words holds one of them whole."""
    block = (size + 1) // 2
    return F.transform(
        F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - block + 1, F.lit(block))),
        lambda i: F.array_join(F.slice(words, i, block), " "),
    )


def _probed(words: Column, sizes: list[int]) -> Column:
    """The probes for all ``sizes`` and one empty string, so that every document has at least one."""
    none = F.array().cast("array<string>")
    return F.concat(F.array(F.lit("")), *[F.coalesce(_probes(words, s), none) for s in sizes])


def scan_documents(documents: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """One row per document: ``keep``, ``text_key``, ``n_words``, the hit ``spans`` and the ``items`` found.

    ``spans`` are the maximal runs of words inside any occurrence of a benchmark
    window, as ``struct<pos, len>`` counted from word 0.

    Half a window's words, looked up at every half window, tell which documents
    can hold a window at all.  Only those are searched at every word, each
    distinct text once.

    Repeated documents each keep their row.  A null text has no words.  An empty
    benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark, window).checkpoint()
    # Windows shorter than the full length come only from short items: at most `window` sizes exist.
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    blocks = [windows.where(F.col("size") == s).select(F.explode(_windows(F.split("gram", " "), F.lit((s + 1) // 2))).alias("gram"))
              for s in sizes]
    table = documents.sparkSession.range(1).select(F.lit("").alias("gram"))
    for b in blocks:
        table = table.unionByName(b)
    table = table.distinct()

    rows = documents.select(
        F.monotonically_increasing_id().alias("_row"), *keep, text_key(F.col("text")).alias("text_key"),
        alnum_words(F.col("text")).alias("_words"),
    ).withColumn("n_words", F.size("_words").cast("bigint"))
    probes = rows.select("_row", *keep, "text_key", "n_words", F.explode(_probed(F.col("_words"), sizes)).alias("gram"))
    found = probes.join(bounded_broadcast(table), "gram").groupBy("_row", *keep, "text_key", "n_words").agg(
        F.max(F.col("gram") != "").alias("_suspect")
    ).checkpoint()

    suspects = found.where("_suspect").select("text_key").distinct()
    texts = documents.select(text_key(F.col("text")).alias("text_key"), "text").join(
        bounded_broadcast(suspects), "text_key", "left_semi"
    ).groupBy("text_key").agg(F.first("text").alias("text"))
    hits = texts.select("text_key", alnum_words(F.col("text")).alias("_words")).select(
        "text_key", F.explode(F.array(*[F.lit(s) for s in sizes or [window]])).alias("size"), "_words"
    ).select("text_key", "size", F.posexplode(_windows(F.col("_words"), F.col("size"))).alias("pos", "gram"))
    hits = hits.join(bounded_broadcast(windows), ["size", "gram"]).groupBy("text_key").agg(
        _merged(F.sort_array(F.collect_list(F.struct("pos", F.col("size").alias("len"))))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return found.join(bounded_broadcast(hits.checkpoint()), "text_key", "left").select(
        *keep, "text_key", "n_words",
        F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""

    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        end = last["pos"] + last["len"]
        longer = F.struct(last["pos"].alias("pos"), (F.greatest(end, s["pos"] + s["len"]) - last["pos"]).alias("len"))
        return F.when(end >= s["pos"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(s))
        )

    return F.aggregate(spans, F.array().cast(_SPANS), add)


def n_hit() -> Column:
    """Words inside the ``spans`` of a scanned document."""
    return F.aggregate("spans.len", F.lit(0).cast("bigint"), lambda a, x: a + x)


def is_contaminated() -> Column:
    return (n_hit() > 0) & (MIN_SHARE * n_hit() >= F.col("n_words"))


def remove_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the contaminated ones."""
    bad = scan_documents(documents, benchmark, [], window).where(is_contaminated()).select(
        F.col("text_key").alias("_bad")).distinct().checkpoint()
    return documents.join(bounded_broadcast(bad), text_key(F.col("text")) == F.col("_bad"), "left_anti")


def remove_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with every hit word cut out of its text, with the separators before it."""
    hit = scan_documents(documents, benchmark, [], window).where(F.size("spans") > 0).select(
        F.col("text_key").alias("_hit"), F.col("spans").alias("_spans")).dropDuplicates(["_hit"]).checkpoint()
    marked = documents.join(bounded_broadcast(hit), text_key(F.col("text")) == F.col("_hit"), "left")
    word = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    pieces = F.regexp_extract_all("text", F.lit(word), F.lit(0))
    tail = F.regexp_extract("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (i >= s["pos"]) & (i < s["pos"] + s["len"])))
    text = F.when(F.col("_hit").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return marked.withColumn("text", text).select(*documents.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: its words, those hit by ``benchmark`` items, and which items."""
    found = scan_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
