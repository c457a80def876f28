"""Crawl catalog and capture index: typed scans, ranges and quarantine.

The capture index lists one archived page per row; its ``offset`` and
``length`` arrive as text and are parsed here once into 64-bit integers and an
inclusive byte range ``[first, last]``.  Order inside a crawl is data
(``seq``), and the order of crawls is the catalog position ``crawl_rank``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.functions.text import trim_text
from pampa.functions.urls import reversed_host, url_host
from pampa.operators.joins import bounded_broadcast
from pampa.operators.ordering import consecutive_positions
from pampa.sources.corpus import parse_lines, read_corpus_files

INT_TEXT_RE = r"^[+-]?[0-9]+$"


def parse_int64(c: Column | str) -> Column:
    """Base-10 integer with optional sign and surrounding white space, else null.

    Values outside 64 bits, empty text and non-integers give null.
    """
    x = F.col(c) if isinstance(c, str) else c
    s = trim_text(x.cast("string"))
    return F.when(s.rlike(INT_TEXT_RE), s.try_cast("bigint"))


def checked_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog, failing clearly when it is empty.

    The catalog is a short list of crawls, so one row is read eagerly.
    """
    if not catalog.select("crawl_id").head(1):
        raise ValueError("the crawl catalog is empty")
    return catalog


def catalog_order(catalog: DataFrame) -> DataFrame:
    """Crawls with their catalog position, the order multi-crawl jobs use."""
    return checked_catalog(catalog).select("crawl_id", F.col("crawl_rank").cast("int"))


def first_crawl(catalog: DataFrame) -> DataFrame:
    """The catalog entry with the smallest ``crawl_rank``, as a trial run takes it."""
    return catalog_order(catalog).orderBy("crawl_rank").limit(1)


def with_range(index: DataFrame) -> DataFrame:
    """Add ``offset_n``, ``length_n``, ``valid``, ``first`` and ``last``."""
    off = parse_int64("offset")
    ln = parse_int64("length")
    df = index.select("*", off.alias("offset_n"), ln.alias("length_n"))
    last = F.try_add(F.col("offset_n"), F.col("length_n") - 1)
    valid = F.coalesce(
        (F.col("offset_n") >= 0) & (F.col("length_n") > 0) & last.isNotNull(), F.lit(False)
    )
    return df.select(
        "*",
        valid.alias("valid"),
        F.when(valid, F.col("offset_n")).alias("first"),
        F.when(valid, last).alias("last"),
    )


def write_host_index(index: DataFrame, path: str) -> DataFrame:
    """Store the captures that have a host by crawl, sorted by their reversed host ``rhost``; return them read back.

    Row-group statistics then let builds for one pattern skip most of a crawl (see ``match_pattern``).
    """
    df = index.withColumn("rhost", reversed_host(url_host("url"))).where(F.col("rhost").isNotNull())
    # seq breaks ties, so a host holding a large share of a crawl still spreads over several range partitions.
    ordered = df.repartitionByRange("crawl_id", "rhost", "seq").sortWithinPartitions("crawl_id", "rhost")
    ordered.write.partitionBy("crawl_id").parquet(path)
    return index.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def range_requests(index: DataFrame) -> DataFrame:
    """Byte range to read per capture: ``first``, ``last`` and ``bytes=first-last``."""
    df = with_range(index)
    return df.select(
        "crawl_id",
        "seq",
        "filename",
        "first",
        "last",
        F.when(F.col("valid"), F.format_string("bytes=%d-%d", "first", "last")).alias("byte_range"),
    )


def with_rank(index: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Attach the catalog position; the catalog is broadcast when it is as short as expected."""
    ranks = catalog.select("crawl_id", F.col("crawl_rank").cast("int").alias("crawl_rank"))
    return index.join(bounded_broadcast(ranks), "crawl_id", how)


def index_scan(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed capture rows with integer offset and length, rank and range validity."""
    df = with_rank(with_range(index), catalog, "left")
    return df.select(
        "crawl_id", "crawl_rank", "seq", "url", "filename", "offset_n", "length_n", "valid"
    )


def index_quarantine(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows no job can fetch, with the first reason that applies."""
    ranks = catalog.select("crawl_id", F.lit(True).alias("_known"))
    df = with_range(index).join(bounded_broadcast(ranks), "crawl_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_crawl"))
        .when(url_host("url").isNull(), F.lit("bad_url"))
        .when(~F.col("valid"), F.lit("invalid_range"))
    )
    return df.select("crawl_id", "seq", "url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def select_crawl(index: DataFrame, crawl: str | None) -> DataFrame:
    """Captures of the one crawl named by ``crawl``, upper-cased, not trimmed."""
    if crawl is None or crawl == "":
        raise ValueError("a crawl ID is required")
    return index.where(F.col("crawl_id") == F.lit(crawl.upper()))


def catalog_captures(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Captures of catalog crawls, with the catalog position."""
    return with_rank(index, catalog, "inner")


def write_by_crawl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store an index laid out by crawl, so one crawl can be read alone."""
    df.write.mode(mode).partitionBy("crawl_id").parquet(path)


# ------------------------------------------------------------ raw formats

# Fields of one capture index line (a JSON object per line); offset and
# length may be JSON strings or numbers and are kept as text.
INDEX_LINE_SCHEMA = (
    "urlkey string, timestamp string, url string, mime string, status string, digest string, "
    "length string, offset string, filename string, languages string"
)


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """The crawl catalog from a JSON array of objects with an ``id`` each.

    The array position is the processing order, ``crawl_rank`` 0 first.  The
    file is one small list, read whole; an unreadable, malformed or empty
    catalog is an error rather than an empty run.
    """
    try:
        raw = spark.read.text(path, wholetext=True)
        entries = F.from_json("value", "array<struct<id: string>>")
        df = raw.select(F.posexplode(entries).alias("crawl_rank", "c")).select(
            F.col("c.id").alias("crawl_id"), F.col("crawl_rank").cast("int")
        )
        df = df.where(F.col("crawl_id").isNotNull())
        checked_catalog(df)
    except ValueError:
        raise
    except Exception as exc:
        raise ValueError(f"the crawl catalog cannot be read from {path}: {exc}") from exc
    return df


def read_index_jsonl(spark: SparkSession, paths: list[str] | str, crawl_id: str | None = None,
                     crawl_from_path: str | None = None, glob: str = "*",
                     listed_seq: bool = False) -> DataFrame:
    """Capture index rows from JSON-lines files (plain or gzip-compressed).

    Each non-blank line gives one row; ``seq`` numbers a crawl's lines 0, 1, 2
    ... in file path and line order, which is the listing order, or is each
    line's own ``seq`` field with ``listed_seq``.  The crawl
    is ``crawl_id`` (upper-cased) or the first group of the regular expression
    ``crawl_from_path`` matched against each file path.  A line that is not a
    JSON object keeps its text in ``bad_line`` and null fields, so it can be
    set aside without discarding the rest of its crawl.
    """
    if (crawl_id is None) == (crawl_from_path is None):
        raise ValueError("give exactly one of crawl_id and crawl_from_path")
    if crawl_id is not None and crawl_id == "":
        raise ValueError("a crawl ID is required")
    lines = parse_lines(read_corpus_files(spark, paths, glob=glob)).where(~F.col("blank"))
    crawl = (
        F.lit(crawl_id.upper()) if crawl_id is not None
        else F.upper(F.regexp_extract("path", crawl_from_path, 1))
    )
    schema = INDEX_LINE_SCHEMA + (", seq bigint" if listed_seq else "")
    parsed = lines.select(
        crawl.alias("crawl_id"), "path", "line_no",
        F.when(F.col("ok"), F.from_json("line", schema)).alias("j"),
        F.when(~F.col("ok"), F.col("line")).alias("bad_line"),
    )
    if listed_seq:
        return parsed.select("crawl_id", "j.*", "bad_line")
    numbered = consecutive_positions(parsed, ["crawl_id"], ["path", "line_no"], "seq")
    return numbered.select("crawl_id", "seq", "j.*", "bad_line")
