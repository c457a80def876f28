"""Reading the input tables of the ready-to-run jobs.

Every job takes the folder that holds the Parquet tables (``crawl_catalog``,
``url_patterns``, ``capture_index``, ``archive_members``, ``stored_corpus``,
``pages``, ``documents``), each stored as ``{folder}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pampa.operators import selection
from pampa.session import read_table
from pampa.sources import corpus, index

DEFAULT_PATTERN = "*.ar"
DEFAULT_SHARDS = 3


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """The crawl catalog; an unreadable or empty catalog is an error."""
    try:
        cat = table(spark, base, "crawl_catalog")
    except Exception as exc:
        raise ValueError(f"the crawl catalog cannot be read: {exc}") from exc
    return index.checked_catalog(cat)


def first_crawl_id(spark: SparkSession, base: str) -> str:
    return index.first_crawl(catalog(spark, base)).head()["crawl_id"]


def corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stored corpus lines ``(path, line_no, line)``."""
    return table(spark, base, "stored_corpus").select("path", "line_no", "line")


def stored_url_rows(spark: SparkSession, base: str) -> DataFrame:
    """The url of every stored line that is a JSON object with a string url, repeats kept.

    For anti-joins, which need no deduplication (see ``skip_stored``).
    """
    return corpus.stored_url_lines(corpus_lines(spark, base))


def stored_set(spark: SparkSession, base: str) -> DataFrame:
    """Distinct URLs of every stored line that is a JSON object with a string url."""
    return corpus.stored_url_lines(corpus_lines(spark, base)).distinct()


def matched(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    """Capture index rows whose URL one pattern selects (a pushable filter)."""
    return selection.match_pattern(table(spark, base, "capture_index"), pattern)
