"""Capture selection: URL patterns, stored-URL skipping and shard assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampa.functions.urls import (
    host_filter,
    host_suffixes,
    match_key,
    pattern_filter,
    server_key_range,
    strip_www,
    url_host,
    validate_patterns,
)
from pampa.functions.text import materialize
from pampa.operators.joins import bounded_broadcast
from pampa.operators.ordering import consecutive_positions
from pampa.session import work_dir


def with_match_key(index: DataFrame) -> DataFrame:
    """Add ``host`` and ``match_key`` derived from ``url``."""
    return index.select("*", url_host("url").alias("host"), match_key("url").alias("match_key"))


def match_pattern(index: DataFrame, pattern: str) -> DataFrame:
    """Captures whose URL one pattern selects; a plain filter Catalyst can push down.

    On an index with reversed hosts in ``rhost`` (see ``write_host_index``) the scan skips the row
    groups of other sites, and only the rows left have their URL taken apart.
    """
    by_host = host_filter(pattern, "rhost") if "rhost" in index.columns else None
    if by_host is not None:
        index = index.where(by_host)
    return index.where(pattern_filter(pattern, "url"))


def match_server_pattern(index: DataFrame, pattern: str) -> DataFrame:
    """Captures an index server returns for one pattern, judged by the index's ``urlkey``.

    The condition is a key range (or equality) on the stored column, so Parquet
    skips row groups whose key statistics lie outside it; on an index sorted by
    ``urlkey`` a domain query reads only that domain's part.
    """
    start, end = server_key_range(pattern)
    key = F.col("urlkey")
    cond = key == F.lit(start) if end is None else (key >= F.lit(start)) & (key < F.lit(end))
    return index.where(cond)


def match_patterns(index: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every (accepted pattern, capture) pair where the pattern selects the capture.

    Matching is an equi-join, not a scan of all pairs: each capture is
    expanded into the keys a pattern could equal (every label suffix of its
    host for domain patterns, its match key for exact patterns, its host for
    prefix patterns that name a host) and joined with the patterns on
    ``(kind, key)``.  Prefix patterns that end inside the host name
    (``portal*``) are keyed by their first character and checked with
    ``startswith``.
    """
    pats = validate_patterns(patterns).where("ok")
    p_body = F.regexp_replace("norm", r"\*$", "")
    host_part = F.regexp_extract(p_body, r"^([^/?#]*)([/?#].*)?$", 1)
    names_host = p_body.rlike(r"^[^/?#]*[/?#]")
    pat_keys = pats.select(
        "pattern_id",
        F.when(F.col("kind") == "domain", F.lit("d"))
        .when(F.col("kind") == "exact", F.lit("e"))
        .when(names_host, F.lit("p"))
        .otherwise(F.lit("q"))
        .alias("_kind"),
        F.when(F.col("kind") == "domain", F.substring("norm", 3, 1 << 30))
        .when(F.col("kind") == "exact", F.col("norm"))
        .when(names_host, host_part)
        .otherwise(F.substring(p_body, 1, 1))
        .alias("_key"),
        F.when(F.col("kind") == "prefix", p_body).alias("_prefix"),
    )
    # Host and key are computed once behind a barrier; inlined into every
    # expression below they would push the generated code past the JVM limit.
    keyed = materialize(index, "_k", F.struct(url_host("url").alias("host"), match_key("url").alias("match_key")))
    caps = keyed.select(*index.columns, "_k.host", "_k.match_key").where(F.col("host").isNotNull())
    hnw = strip_www("host")
    cap_keys = F.concat(
        F.transform(host_suffixes(hnw), lambda s: F.struct(F.lit("d").alias("k"), s.alias("v"))),
        F.array(
            F.struct(F.lit("e").alias("k"), F.col("match_key").alias("v")),
            F.struct(F.lit("p").alias("k"), hnw.alias("v")),
            F.struct(F.lit("q").alias("k"), F.substring(hnw, 1, 1).alias("v")),
        ),
    )
    exploded = caps.select("*", F.explode(cap_keys).alias("_ck")).select(
        "*", F.col("_ck.k").alias("_kind"), F.col("_ck.v").alias("_key")
    ).drop("_ck")
    # Every capture of a domain shares its top-level key ("ar"), so the join
    # must not shuffle captures by key: the patterns, a short user list, are
    # broadcast once their size is checked.
    joined = exploded.join(bounded_broadcast(pat_keys), ["_kind", "_key"])
    keep = F.col("_prefix").isNull() | F.col("match_key").startswith(F.col("_prefix"))
    return joined.where(keep).drop("_kind", "_key", "_prefix")


def skip_stored(captures: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Captures whose exact URL is not stored; every repeat of an unstored URL stays.

    ``stored_urls`` may repeat URLs: an anti-join needs no deduplication, and
    without an aggregate under it both join sides stay plain shuffles, so
    adaptive execution can split the partition of a URL that holds a large
    share of the captures across many tasks.
    """
    return captures.join(stored_urls.select("url"), "url", "left_anti")


def assign_shards(matches: DataFrame, n: int) -> DataFrame:
    """Number each crawl's captures from 0 in ``seq`` order; shard is position mod n."""
    if n is None or n < 1:
        raise ValueError("the number of workers must be at least 1")
    df = consecutive_positions(matches, ["crawl_id"], ["seq"], "position")
    return df.withColumn("shard", F.pmod(F.col("position"), F.lit(n)).cast("int"))


def url_shards(matches: DataFrame, n: int) -> DataFrame:
    """Shard by a hash of the exact URL: stable between runs, all repeats together."""
    if n is None or n < 1:
        raise ValueError("the number of shards must be at least 1")
    return matches.withColumn("shard", F.pmod(F.xxhash64("url"), F.lit(n)).cast("int"))


def first_capture_per_url(candidates: DataFrame) -> DataFrame:
    """Per exact URL, the capture with the smallest ``(crawl_rank, seq)`` and the count.

    An aggregate rather than a window, so a URL listed millions of times is
    reduced map-side before the exchange.
    """
    agg = candidates.groupBy("url").agg(
        F.min(F.struct("crawl_rank", "seq", "crawl_id")).alias("_w"),
        F.count("*").alias("n_captures"),
    )
    return agg.select("url", F.col("_w.crawl_id").alias("crawl_id"), F.col("_w.seq").alias("seq"),
                      F.col("_w.crawl_rank").alias("crawl_rank"), "n_captures")


def crawl_plan(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """The order of crawls in which each next one adds the most URLs that none before it has.

    Ties go to the smaller ``crawl_rank``, then to the smaller ``crawl_id``.  URLs with the same set
    of crawls are counted once together, and each place is chosen from these counts.
    Returns ``place, crawl_id, open_urls, new_urls, covered`` for every crawl of the catalog.
    """
    spark = captures.sparkSession
    work_dir(spark)
    crawls = [(r["crawl_rank"], r["crawl_id"]) for r in catalog.select("crawl_rank", "crawl_id").collect()]  # a short list
    owners = captures.join(bounded_broadcast(catalog.select("crawl_id")), "crawl_id").groupBy("url").agg(
        F.sort_array(F.collect_set("crawl_id")).alias("crawls"))
    sets = owners.groupBy("crawls").agg(F.count("*").alias("n")).checkpoint()

    def new_urls(placed: list[str]) -> dict[str, int]:
        left = sets.where(~F.arrays_overlap("crawls", F.array(*map(F.lit, placed)))) if placed else sets
        return dict(left.select(F.explode("crawls").alias("crawl"), "n").groupBy("crawl").agg(F.sum("n")).collect())

    every = new = new_urls([])
    plan, covered = [], 0
    while crawls:
        rank, best = min(crawls, key=lambda c: (-new.get(c[1], 0), *c))
        crawls.remove((rank, best))
        covered += new.get(best, 0)
        plan.append((len(plan) + 1, best, every.get(best, 0), new.get(best, 0), covered))
        new = new_urls([p[1] for p in plan]) if new else new
    return spark.createDataFrame(plan, "place int, crawl_id string, open_urls bigint, new_urls bigint, covered bigint")
