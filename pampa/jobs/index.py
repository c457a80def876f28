"""Catalog and capture-index jobs: typed scans, ranges, keys and quarantine.

Each ``*_SQL`` constant states in DuckDB SQL, over the same tables, what the
job beside it returns; the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.jobs.tables import catalog, first_crawl_id, table
from pampa.jobs.text import WS_SQL
from pampa.operators import selection
from pampa.session import new_run_dir
from pampa.sources import index

# scheme "://" [user info "@"] host [":" port] path ["?" query]
URL_RE_SQL = r"^[^:/?#]+://(?:[^/?#]*@)?([^/?#:]+)(?::[^/?#]*)?([^?#]*)(\?[^#]*)?"


def keyed_sql(source: str) -> str:
    """Rows of ``source`` (which has ``url``) plus ``host``, ``hnw`` and ``match_key``."""
    return f"""
SELECT *,
  CASE WHEN _h <> '' THEN lower(_h) END AS host,
  CASE WHEN _h <> '' THEN regexp_replace(lower(_h), '^www\\.', '') END AS hnw,
  CASE WHEN _h <> '' THEN regexp_replace(lower(_h), '^www\\.', '')
       || CASE WHEN _p = '' THEN '/' ELSE _p END || _q END AS match_key
FROM (SELECT *, regexp_extract(url, '{URL_RE_SQL}', 1) AS _h,
                regexp_extract(url, '{URL_RE_SQL}', 2) AS _p,
                regexp_extract(url, '{URL_RE_SQL}', 3) AS _q
      FROM {source})
"""


def parse_int_sql(col: str) -> str:
    """Base-10 integer text with optional sign and surrounding white space, else NULL."""
    t = f"regexp_replace(CAST({col} AS VARCHAR), '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def ranged_sql(source: str) -> str:
    """Rows of ``source`` plus ``o``, ``l``, ``valid``, ``first`` and ``last``."""
    return f"""
SELECT *, CASE WHEN valid THEN o END AS first,
          CASE WHEN valid THEN TRY_CAST(o::HUGEINT + l - 1 AS BIGINT) END AS last
FROM (SELECT *, coalesce(o >= 0 AND l > 0 AND o::HUGEINT + l - 1 <= 9223372036854775807, false) AS valid
      FROM (SELECT *, {parse_int_sql('"offset"')} AS o, {parse_int_sql('"length"')} AS l FROM {source}))
"""


CATALOG_ORDER_SQL = "SELECT crawl_id, CAST(crawl_rank AS INT) AS crawl_rank FROM crawl_catalog"

FIRST_CRAWL_SQL = (
    "SELECT crawl_id, CAST(crawl_rank AS INT) AS crawl_rank FROM crawl_catalog "
    "ORDER BY crawl_rank LIMIT 1"
)

RANGE_REQUESTS_SQL = f"""
SELECT crawl_id, seq, filename, first, last,
       CASE WHEN valid THEN 'bytes=' || first || '-' || last END AS byte_range
FROM ({ranged_sql('capture_index')})
"""

INDEX_SCAN_SQL = f"""
SELECT r.crawl_id, CAST(c.crawl_rank AS INT) AS crawl_rank, r.seq, r.url, r.filename,
       r.o AS offset_n, r.l AS length_n, r.valid
FROM ({ranged_sql('capture_index')}) r LEFT JOIN crawl_catalog c ON r.crawl_id = c.crawl_id
"""

INDEX_QUARANTINE_SQL = f"""
SELECT crawl_id, seq, url, reason FROM (
  SELECT r.crawl_id, r.seq, r.url,
         CASE WHEN c.crawl_id IS NULL THEN 'unknown_crawl'
              WHEN r.host IS NULL THEN 'bad_url'
              WHEN NOT r.valid THEN 'invalid_range' END AS reason
  FROM ({keyed_sql('(' + ranged_sql('capture_index') + ')')}) r
  LEFT JOIN crawl_catalog c ON r.crawl_id = c.crawl_id)
WHERE reason IS NOT NULL
"""

SELECT_CRAWL_SQL = """
SELECT crawl_id, seq, url FROM capture_index
WHERE crawl_id = upper(lower((SELECT crawl_id FROM crawl_catalog ORDER BY crawl_rank LIMIT 1)))
"""

CATALOG_CAPTURES_SQL = """
SELECT i.crawl_id, CAST(c.crawl_rank AS INT) AS crawl_rank, i.seq, i.url
FROM capture_index i JOIN crawl_catalog c ON i.crawl_id = c.crawl_id
"""

MATCH_KEY_SQL = f"SELECT crawl_id, seq, url, host, match_key FROM ({keyed_sql('capture_index')})"

REVERSED_HOST_INDEX_SQL = f"""
SELECT crawl_id, seq, url, array_to_string(list_reverse(string_split(hnw, '.')), ',') || ',' AS rhost,
       filename, "offset", "length"
FROM ({keyed_sql('capture_index')}) WHERE host IS NOT NULL
"""


def catalog_order(spark: SparkSession, base: str) -> DataFrame:
    """Crawls with their catalog positions."""
    return index.catalog_order(catalog(spark, base))


def first_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The first catalog crawl, the one a trial run processes."""
    return index.first_crawl(catalog(spark, base))


def index_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed capture rows with integer range and catalog position, stored by crawl.

    Rows with an unusable range stay in their crawl with ``valid`` false, so
    one crawl can be read alone and nothing is silently dropped.
    """
    typed = index.index_scan(table(spark, base, "capture_index"), table(spark, base, "crawl_catalog"))
    out = os.path.join(new_run_dir(spark, "index_scan"), "index")
    index.write_by_crawl(typed.repartitionByRange("crawl_id", "seq").sortWithinPartitions("crawl_id", "seq"), out)
    back = spark.read.schema(typed.schema).parquet(out)
    return back.select("crawl_id", "crawl_rank", "seq", "url", "filename", "offset_n", "length_n", "valid")


def index_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Capture rows no job can fetch, with the reason."""
    return index.index_quarantine(table(spark, base, "capture_index"), table(spark, base, "crawl_catalog"))


def select_crawl(spark: SparkSession, base: str, crawl: str | None = None) -> DataFrame:
    """Captures of one crawl; by default the first catalog crawl, given in lower case."""
    crawl = crawl if crawl is not None else first_crawl_id(spark, base).lower()
    return index.select_crawl(table(spark, base, "capture_index"), crawl).select("crawl_id", "seq", "url")


def catalog_captures(spark: SparkSession, base: str) -> DataFrame:
    """Captures of catalog crawls with the catalog position."""
    return index.catalog_captures(
        table(spark, base, "capture_index"), table(spark, base, "crawl_catalog")
    ).select("crawl_id", "crawl_rank", "seq", "url")


def range_requests(spark: SparkSession, base: str) -> DataFrame:
    """The archive byte range each capture needs."""
    return index.range_requests(table(spark, base, "capture_index"))


def match_key(spark: SparkSession, base: str) -> DataFrame:
    """Host and match key of every captured URL."""
    return selection.with_match_key(table(spark, base, "capture_index")).select(
        "crawl_id", "seq", "url", "host", "match_key"
    )


def reversed_host_index(spark: SparkSession, base: str) -> DataFrame:
    """The capture index with a reversed-host key, stored by crawl, for builds that read only some sites."""
    idx = table(spark, base, "capture_index").select("crawl_id", "seq", "url", "filename", "offset", "length")
    stored = index.write_host_index(idx, os.path.join(new_run_dir(spark, "reversed_host_index"), "index"))
    return stored.select("crawl_id", "seq", "url", "rhost", "filename", "offset", "length")
