"""Selection jobs: URL patterns, stored-URL skipping, shards and run sizing.

Each ``*_SQL`` constant states in DuckDB SQL, over the same tables, what the
job beside it returns with its default parameters; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pampa.functions.urls import url_host, validate_patterns
from pampa.jobs.corpus import STORED_SET_SQL
from pampa.jobs.index import keyed_sql, ranged_sql
from pampa.jobs.tables import (
    DEFAULT_PATTERN,
    DEFAULT_SHARDS,
    catalog,
    matched,
    stored_set,
    stored_url_rows,
    table,
)
from pampa.jobs.text import WS_SQL
from pampa.operators import selection
from pampa.sources import index

PATTERN_VALIDATION_SQL = f"""
SELECT pattern_id, pattern,
       CASE WHEN k IS NULL THEN NULL WHEN k = 'exact' AND NOT contains(n, '/') THEN n || '/' ELSE n END AS norm,
       k AS kind, k IS NOT NULL AS ok
FROM (
  SELECT *, CASE WHEN regexp_full_match(n, '\\*\\.[^*]+') THEN 'domain'
                 WHEN regexp_full_match(n, '[^*]+\\*') THEN 'prefix'
                 WHEN regexp_full_match(n, '[^*]+') THEN 'exact' END AS k
  FROM (
    SELECT *, lower(regexp_extract(s, '(?s)^([^/?#]*)(.*)$', 1)) || regexp_extract(s, '(?s)^([^/?#]*)(.*)$', 2) AS n
    FROM (
      SELECT pattern_id, pattern,
             regexp_replace(regexp_replace(regexp_replace(pattern, '^{WS_SQL}+|{WS_SQL}+$', '', 'g'),
                                           '^[^:/?#]+://', ''), '^www\\.', '') AS s
      FROM url_patterns)))
"""

_PAIRS_SQL = f"""
SELECT p.pattern_id, c.crawl_id, c.seq, c.url, c.host
FROM ({PATTERN_VALIDATION_SQL}) p JOIN ({keyed_sql('capture_index')}) c
  ON p.ok AND c.host IS NOT NULL AND (
     (p.kind = 'domain' AND (c.hnw = substr(p.norm, 3) OR ends_with(c.hnw, '.' || substr(p.norm, 3))))
  OR (p.kind = 'prefix' AND starts_with(c.match_key, substr(p.norm, 1, length(p.norm) - 1)))
  OR (p.kind = 'exact' AND c.match_key = p.norm))
"""

URL_PATTERN_MATCH_SQL = f"SELECT pattern_id, crawl_id, seq, url FROM ({_PAIRS_SQL})"

PATTERN_MATCH_COUNTS_SQL = f"""
SELECT p.pattern_id,
       CASE WHEN p.ok THEN coalesce(x.captures, 0) END AS captures,
       CASE WHEN p.ok THEN coalesce(x.urls, 0) END AS urls,
       CASE WHEN p.ok THEN coalesce(x.hosts, 0) END AS hosts,
       CASE WHEN p.ok THEN coalesce(x.stored_urls, 0) END AS stored_urls
FROM ({PATTERN_VALIDATION_SQL}) p LEFT JOIN (
  SELECT pattern_id, count(*) AS captures, count(DISTINCT url) AS urls, count(DISTINCT host) AS hosts,
         count(DISTINCT url) FILTER (WHERE url IN (SELECT url FROM ({STORED_SET_SQL}))) AS stored_urls
  FROM ({_PAIRS_SQL}) GROUP BY pattern_id) x ON p.pattern_id = x.pattern_id
"""

# Captures matching the default pattern *.ar: the host without www. is ar or ends in .ar.
MATCHED_SQL = f"""
SELECT * FROM ({keyed_sql('capture_index')})
WHERE host IS NOT NULL AND (hnw = 'ar' OR ends_with(hnw, '.ar'))
"""

SKIP_STORED_SQL = f"""
SELECT crawl_id, seq, url FROM ({MATCHED_SQL})
WHERE url NOT IN (SELECT url FROM ({STORED_SET_SQL}))
"""

ASSIGN_SHARDS_SQL = f"""
SELECT crawl_id, seq, url, position, CAST(position % {DEFAULT_SHARDS} AS INT) AS shard
FROM (SELECT crawl_id, seq, url, row_number() OVER (PARTITION BY crawl_id ORDER BY seq) - 1 AS position
      FROM ({MATCHED_SQL}))
"""

MATCH_COUNTS_SQL = f"""
WITH s AS ({ASSIGN_SHARDS_SQL})
SELECT crawl_id, shard, count(*) AS n_captures, (SELECT count(DISTINCT crawl_id) FROM s) AS n_crawls
FROM s GROUP BY ROLLUP (crawl_id, shard)
"""

DEDUP_BEFORE_FETCH_SQL = f"""
SELECT url, crawl_id, seq, n_captures FROM (
  SELECT m.url, m.crawl_id, m.seq,
         row_number() OVER (PARTITION BY m.url ORDER BY c.crawl_rank, m.seq) AS rn,
         count(*) OVER (PARTITION BY m.url) AS n_captures
  FROM ({MATCHED_SQL}) m JOIN crawl_catalog c ON m.crawl_id = c.crawl_id
  WHERE m.url NOT IN (SELECT url FROM ({STORED_SET_SQL})))
WHERE rn = 1
"""

PENDING_BY_CRAWL_SQL = f"""
WITH m AS (
  SELECT crawl_id, url, valid, url IN (SELECT url FROM ({STORED_SET_SQL})) AS st
  FROM ({ranged_sql('(' + MATCHED_SQL + ')')})),
per AS (
  SELECT crawl_id, count(*) AS matched, count(*) FILTER (WHERE st) AS stored,
         count(*) FILTER (WHERE NOT st) AS pending,
         count(*) FILTER (WHERE NOT st AND NOT valid) AS invalid,
         count(DISTINCT url) FILTER (WHERE NOT st) AS distinct_pending
  FROM m GROUP BY crawl_id)
SELECT c.crawl_id, CAST(c.crawl_rank AS INT) AS crawl_rank,
       coalesce(per.matched, 0) AS matched, coalesce(per.stored, 0) AS stored,
       coalesce(per.pending, 0) AS pending, coalesce(per.invalid, 0) AS invalid,
       coalesce(per.distinct_pending, 0) AS distinct_pending
FROM crawl_catalog c LEFT JOIN per ON c.crawl_id = per.crawl_id
"""

# The key range the index server scans for the default pattern ``*.ar``.
CRAWL_CHANGES_SQL = f"""
WITH m AS (SELECT m.url, m.digest, c.crawl_id, c.crawl_rank
           FROM ({MATCHED_SQL}) m JOIN crawl_catalog c ON m.crawl_id = c.crawl_id),
u AS (
  SELECT crawl_id, url,
         NOT EXISTS (SELECT 1 FROM m e WHERE e.url = m.url AND e.crawl_rank > m.crawl_rank) AS is_new,
         bool_or(digest IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM m e WHERE e.url = m.url AND e.digest = m.digest AND e.crawl_rank > m.crawl_rank)) AS fresh
  FROM m GROUP BY ALL)
SELECT c.crawl_id, c.crawl_rank, count(u.url) AS urls, count(*) FILTER (WHERE is_new) AS new_urls,
       count(*) FILTER (WHERE NOT is_new AND fresh) AS changed_urls,
       count(*) FILTER (WHERE NOT is_new AND NOT fresh) AS same_urls
FROM crawl_catalog c LEFT JOIN u ON c.crawl_id = u.crawl_id GROUP BY c.crawl_id, c.crawl_rank
"""

SERVER_PATTERN_MATCH_SQL = """
SELECT crawl_id, seq, url, urlkey FROM capture_index WHERE urlkey >= 'ar,' AND urlkey < 'ar-'
"""

CRAWL_COVERAGE_SQL = """
SELECT url, count(*) AS captures, count(DISTINCT crawl_id) AS crawls,
       CAST(min(crawl_rank) AS INT) AS first_rank, CAST(max(crawl_rank) AS INT) AS last_rank,
       min(seq) FILTER (WHERE crawl_rank = r0) AS first_seq
FROM (SELECT i.url, i.crawl_id, i.seq, c.crawl_rank, min(c.crawl_rank) OVER (PARTITION BY i.url) AS r0
      FROM capture_index i JOIN crawl_catalog c ON i.crawl_id = c.crawl_id)
GROUP BY url
"""


def pattern_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every user pattern with its normal form and kind, or rejected."""
    return validate_patterns(table(spark, base, "url_patterns")).select(
        "pattern_id", "pattern", "norm", "kind", "ok"
    )


def url_pattern_match(spark: SparkSession, base: str) -> DataFrame:
    """(pattern, capture) pairs for every accepted pattern."""
    return selection.match_patterns(
        table(spark, base, "capture_index"), table(spark, base, "url_patterns")
    ).select("pattern_id", "crawl_id", "seq", "url")


def server_pattern_match(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Captures selected as the remote index server selects them, by their sort key.

    For parity with corpora built from server searches: the server matches
    the index's own ``urlkey`` (reversed host labels, ``)``, the rest of the
    URL) against a key range, so loose or odd keys decide, not the URL.
    """
    caps = table(spark, base, "capture_index")
    return selection.match_server_pattern(caps, pattern).select("crawl_id", "seq", "url", "urlkey")


def pattern_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Captures, URLs, hosts and stored URLs each pattern selects."""
    pats = validate_patterns(table(spark, base, "url_patterns"))
    pairs = selection.match_patterns(table(spark, base, "capture_index"), table(spark, base, "url_patterns"))
    stored = stored_set(spark, base).select("url", F.lit(True).alias("_stored"))
    # Per (pattern, url) first: a URL repeated in a third of the index is one row here.
    per_url = pairs.groupBy("pattern_id", "url").agg(
        F.count("*").alias("_n"), F.first("host").alias("host")
    )
    per_url = per_url.join(stored, "url", "left")
    counts = per_url.groupBy("pattern_id").agg(
        F.sum("_n").cast("bigint").alias("captures"),
        F.count("*").alias("urls"),
        F.count_distinct("host").alias("hosts"),
        F.count(F.when(F.col("_stored"), 1)).alias("stored_urls"),
    )
    out = pats.select("pattern_id", "ok").join(counts, "pattern_id", "left")

    def num(c):
        return F.when(F.col("ok"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return out.select("pattern_id", num("captures"), num("urls"), num("hosts"), num("stored_urls"))


def skip_stored(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Matching captures whose exact URL is not stored."""
    return selection.skip_stored(matched(spark, base, pattern), stored_url_rows(spark, base)).select(
        "crawl_id", "seq", "url"
    )


def assign_shards(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                  n: int = DEFAULT_SHARDS) -> DataFrame:
    """Round-robin shards over each crawl's matching captures in listing order."""
    m = matched(spark, base, pattern).select("crawl_id", "seq", "url")
    return selection.assign_shards(m, n).select("crawl_id", "seq", "url", "position", "shard")


def url_shards(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
               n: int = DEFAULT_SHARDS) -> DataFrame:
    """Shards by URL hash: every capture of a URL in the same shard."""
    m = matched(spark, base, pattern).select("crawl_id", "seq", "url")
    return selection.url_shards(m, n)


def match_counts(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                 n: int = DEFAULT_SHARDS) -> DataFrame:
    """Matching captures per crawl and shard, crawl totals and a grand total.

    Shards are dealt in turn, so their sizes follow from each crawl's total and
    no capture needs a position.
    """
    if n is None or n < 1:
        raise ValueError("the number of workers must be at least 1")
    totals = matched(spark, base, pattern).groupBy("crawl_id").agg(F.count("*").alias("_total"))
    dealt = totals.select("crawl_id", "_total", F.explode(F.sequence(F.lit(0), F.least(F.col("_total"), F.lit(n)) - 1)).alias("shard"))
    in_shard = F.floor((F.col("_total") - F.col("shard") - 1) / n) + 1
    counts = dealt.rollup("crawl_id", "shard").agg(F.sum(in_shard).cast("bigint").alias("n_captures"))
    # The rollup holds one row per crawl and shard, so one window over it is small.
    is_crawl_total = F.col("crawl_id").isNotNull() & F.col("shard").isNull()
    n_crawls = F.count(F.when(is_crawl_total, 1)).over(Window.partitionBy())
    return counts.select(
        "crawl_id", F.col("shard").cast("int"), "n_captures", n_crawls.alias("n_crawls")
    )


def dedup_before_fetch(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per unstored matching URL, the one capture a merge would keep."""
    caps = index.catalog_captures(matched(spark, base, pattern), table(spark, base, "crawl_catalog"))
    cands = selection.skip_stored(caps, stored_url_rows(spark, base))
    return selection.first_capture_per_url(cands).select("url", "crawl_id", "seq", "n_captures")


def crawl_plan(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The order of crawls in which each next one adds the most URLs that can be fetched and are not covered yet."""
    wanted = index.with_range(matched(spark, base, pattern)).where("valid").select("crawl_id", "url")
    return selection.crawl_plan(selection.skip_stored(wanted, stored_url_rows(spark, base)), catalog(spark, base))


def pending_by_crawl(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per crawl: matching, already stored, pending, invalid and distinct pending captures."""
    cat = catalog(spark, base).select("crawl_id", F.col("crawl_rank").cast("int"))
    m = index.with_range(matched(spark, base, pattern)).select("crawl_id", "url", "valid")
    # Counted per (crawl, url) first, with map-side partial counts, so a URL
    # holding a large share of the index is one row before the join.
    per_url = m.groupBy("crawl_id", "url").agg(
        F.count("*").alias("_n"), F.count(F.when(~F.col("valid"), 1)).alias("_bad")
    )
    stored = stored_set(spark, base).select("url", F.lit(True).alias("_stored"))
    per_url = per_url.join(stored, "url", "left")
    pending = F.col("_stored").isNull()
    per = per_url.groupBy("crawl_id").agg(
        F.sum("_n").alias("matched"),
        F.sum(F.when(~pending, F.col("_n")).otherwise(0)).alias("stored"),
        F.sum(F.when(pending, F.col("_n")).otherwise(0)).alias("pending"),
        F.sum(F.when(pending, F.col("_bad")).otherwise(0)).alias("invalid"),
        F.count(F.when(pending, 1)).alias("distinct_pending"),
    )
    out = cat.join(per, "crawl_id", "left")
    cols = ["matched", "stored", "pending", "invalid", "distinct_pending"]
    return out.select("crawl_id", "crawl_rank",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per URL: captures, crawls, first and last catalog position, first listing position."""
    caps = index.catalog_captures(table(spark, base, "capture_index"), table(spark, base, "crawl_catalog"))
    agg = caps.groupBy("url").agg(
        F.count("*").alias("captures"),
        F.count_distinct("crawl_id").alias("crawls"),
        F.min(F.struct("crawl_rank", "seq")).alias("_first"),
        F.max("crawl_rank").alias("last_rank"),
    )
    return agg.select(
        "url", "captures", "crawls",
        F.col("_first.crawl_rank").cast("int").alias("first_rank"),
        F.col("last_rank").cast("int"),
        F.col("_first.seq").alias("first_seq"),
    )


def crawl_changes(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per crawl, its matching URLs that are new, have new content or are known as they are.

    Earlier crawls are those with a greater catalog position.  Content counts
    as new when no earlier crawl lists its digest for that URL; null digests
    are ignored.
    """
    cat = catalog(spark, base).select("crawl_id", F.col("crawl_rank").cast("int"))
    caps = index.catalog_captures(matched(spark, base, pattern), cat)
    # One row per URL, crawl and digest, however often the index repeats it.
    seen = caps.select("url", "crawl_rank", "digest").distinct()
    first_seen = seen.where(F.col("digest").isNotNull()).groupBy("url", "digest").agg(
        F.max("crawl_rank").alias("crawl_rank")
    )
    marked = seen.select("url", "crawl_rank", F.lit(False).alias("_fresh")).unionByName(
        first_seen.select("url", "crawl_rank", F.lit(True).alias("_fresh"))
    )
    per_url = marked.groupBy("url", "crawl_rank").agg(F.max("_fresh").alias("_fresh"))
    # A URL has at most one row per crawl here, so its window stays short.
    first_rank = F.max("crawl_rank").over(Window.partitionBy("url"))
    per_url = per_url.withColumn("_new", F.col("crawl_rank") == first_rank)
    counts = per_url.groupBy("crawl_rank").agg(
        F.count("*").alias("urls"),
        F.count(F.when(F.col("_new"), 1)).alias("new_urls"),
        F.count(F.when(~F.col("_new") & F.col("_fresh"), 1)).alias("changed_urls"),
        F.count(F.when(~F.col("_new") & ~F.col("_fresh"), 1)).alias("same_urls"),
    )
    out = cat.join(counts, "crawl_rank", "left")
    return out.select("crawl_id", "crawl_rank", *[
        F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("urls", "new_urls", "changed_urls", "same_urls")
    ])


def approx_distinct_urls(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Estimated distinct URLs and hosts per crawl among matching captures (HyperLogLog++)."""
    m = matched(spark, base, pattern)
    return m.groupBy("crawl_id").agg(
        F.count("*").alias("captures"),
        F.approx_count_distinct("url", 0.01).cast("double").alias("urls"),
        F.approx_count_distinct(url_host("url"), 0.01).cast("double").alias("hosts"),
    )


def approx_top_hosts(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                     k: int = 20) -> DataFrame:
    """The k hosts with the most matching captures.

    Counting per host is an aggregate with map-side partial counts, so a host
    holding a third of the index costs one counter per task; only the per-host
    totals are ranked, and the counts reported are exact.
    """
    m = matched(spark, base, pattern).select(url_host("url").alias("host"))
    counts = m.groupBy("host").agg(F.count("*").cast("double").alias("captures"))
    return counts.orderBy(F.col("captures").desc(), F.col("host")).limit(k)
