"""Corpus builds: from capture index to cleaned JSON-lines shards.

One lazy plan per build: pruned index scan, catalog join, URL-pattern filter,
shard numbering, anti-join against the stored URLs, then the fetch of the
remaining ranges, text extraction and cleaning.  Outcomes are written once
and the corpus, the rejects and the counts are all read from that table, so
no archive range is fetched twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.functions.html import main_text
from pampa.operators.outcomes import Extractor, fetch_payloads, with_clean_text, with_main_text
from pampa.operators.selection import assign_shards, match_pattern, skip_stored
from pampa.session import exists
from pampa.sources.archive import (
    DECODE_ERROR,
    FETCH_ERROR,
    GZIP_ERROR,
    INVALID_RANGE,
    MALFORMED_RECORD,
    NO_TEXT,
    OK,
    RANGE_TOO_LONG,
)
from pampa.sources.corpus import stored_url_lines
from pampa.sources.index import (
    catalog_captures,
    checked_catalog,
    read_catalog_json,
    read_index_jsonl,
    select_crawl,
)
from pampa.sources.url_table import folder_urls

DEFAULT_PATTERN = "*.ar"


def crawl_dir_name(crawl_id):
    """A crawl ID as a folder name: ``/`` becomes ``-``."""
    return F.regexp_replace(crawl_id, "/", "-")


def matching_captures(index: DataFrame, catalog: DataFrame, pattern: str,
                      crawl: str | None = None) -> DataFrame:
    """Captures of catalog crawls (or of one named crawl) that the pattern selects."""
    df = catalog_captures(index, checked_catalog(catalog))
    if crawl is not None:
        df = select_crawl(df, crawl)
    return match_pattern(df, pattern)


def stored_url_set(stored: DataFrame) -> DataFrame:
    """The stored URLs, taken once before any fetch (repeats kept; see ``skip_stored``).

    ``stored`` has a column ``url``, or raw corpus lines in ``line``.
    """
    return stored.select("url") if "url" in stored.columns else stored_url_lines(stored)


def with_written_urls(stored_lines: DataFrame, run_dir: str) -> DataFrame:
    """The URLs of the stored lines and of those that earlier builds wrote into ``run_dir``, so that a build adds only the rest."""
    spark, urls, corpus_dir = stored_lines.sparkSession, stored_url_set(stored_lines), os.path.join(run_dir, "corpus")
    if not exists(spark, corpus_dir):
        return urls
    return urls.unionByName(folder_urls(spark, corpus_dir, os.path.join(run_dir, "stored_urls")))


# Statuses of pages that yield no text at all; raw builds keep short pages.
RAW_REJECTS = (INVALID_RANGE, FETCH_ERROR, RANGE_TOO_LONG, GZIP_ERROR, DECODE_ERROR, MALFORMED_RECORD, NO_TEXT)


def raw_corpus(index: DataFrame, catalog: DataFrame, members: DataFrame | str,
               stored_lines: DataFrame, pattern: str = DEFAULT_PATTERN,
               extractor: Extractor = main_text) -> DataFrame:
    """Extracted (uncleaned) page text of pattern-matching captures not yet stored.

    Repeats of an unstored URL within the run all pass.  ``members`` is the
    archive member table or the location of the archive files.  Returns
    ``crawl_id, crawl_rank, seq, url, content``.
    """
    pending = skip_stored(matching_captures(index, catalog, pattern), stored_url_set(stored_lines))
    keep = ["crawl_id", "crawl_rank", "seq", "url"]
    df = with_main_text(fetch_payloads(pending, members, keep), extractor)
    return df.where(~F.col("status").isin(*RAW_REJECTS)).select(
        *keep, F.col("main").alias("content")
    )


def clean_outcomes(index: DataFrame, catalog: DataFrame, members: DataFrame | str,
                   stored_lines: DataFrame, pattern: str = DEFAULT_PATTERN, n: int = 1,
                   crawl: str | None = None, shard: int | None = None,
                   extractor: Extractor = main_text) -> DataFrame:
    """Outcome of every pattern-matching, unstored capture of a clean build.

    Shards are numbered per crawl before stored URLs are removed, so a shard
    keeps its captures between runs.  With ``shard`` only that shard is
    fetched.  Returns ``crawl_id, crawl_rank, shard, seq, url, status, text``.
    """
    if n is None or n < 1:
        raise ValueError("the number of workers must be at least 1")
    if crawl is not None and crawl == "":
        raise ValueError("a crawl ID must not be empty")
    if shard is not None and not 0 <= shard < n:
        raise ValueError(f"worker id must be in 0..{n - 1}")
    matched = matching_captures(index, catalog, pattern, crawl).select(
        "crawl_id", "crawl_rank", "seq", "url", "filename", "offset", "length"
    )
    # With one worker every position maps to shard 0: no numbering needed.
    sharded = matched.withColumn("shard", F.lit(0)) if n == 1 else assign_shards(matched, n)
    if shard is not None:
        sharded = sharded.where(F.col("shard") == shard)
    pending = skip_stored(sharded, stored_url_set(stored_lines))
    keep = ["crawl_id", "crawl_rank", "shard", "seq", "url"]
    df = with_clean_text(with_main_text(fetch_payloads(pending, members, keep), extractor))
    return df.select(*keep, "status", "text")


def write_outcomes(outcomes: DataFrame, run_dir: str) -> DataFrame:
    """Write outcomes once and return them read back, so later steps never refetch.

    Each build has a folder of its own under ``run_dir/outcomes``.
    """
    path = os.path.join(run_dir, "outcomes", uuid.uuid4().hex[:12])
    outcomes.write.parquet(path)
    return outcomes.sparkSession.read.parquet(path)


def write_clean_shards(ok_rows: DataFrame, corpus_dir: str, mode: str = "append") -> None:
    """Write ``{url, content}`` JSON lines laid out by crawl and shard.

    Rows are packed into files by size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so
    that their number follows the text, not the number of tasks times that of shards.
    A shard that holds a third of a crawl is still written by many tasks.
    """
    (
        ok_rows.select(
            crawl_dir_name(F.col("crawl_id")).alias("crawl"),
            "shard",
            "url",
            F.col("text").alias("content"),
        )
        .hint("rebalance", "crawl", "shard")
        .sortWithinPartitions("crawl", "shard")
        .write.mode(mode)
        .partitionBy("crawl", "shard")
        .json(corpus_dir)
    )


def write_jsonl(rows: DataFrame, corpus_dir: str, mode: str = "append") -> None:
    """Append ``{url, content}`` JSON lines in a folder per crawl rank, packed into files by size; existing files stay as they are."""
    rows.select("crawl_rank", "url", "content").hint("rebalance", "crawl_rank").write.mode(mode).partitionBy("crawl_rank").json(corpus_dir)


def build_raw_corpus(index: DataFrame, catalog: DataFrame, members: DataFrame | str, stored_lines: DataFrame,
                     run_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Run a raw build: its rows as a table, then their JSON lines under ``run_dir/corpus``.

    Each page is fetched and extracted once and its text never shuffled.
    Returns the rows added to those that ``run_dir`` held before.
    """
    corpus_dir = os.path.join(run_dir, "corpus")
    stored = with_written_urls(stored_lines, run_dir)
    written = write_outcomes(raw_corpus(index, catalog, members, stored, pattern), run_dir)
    write_jsonl(written, corpus_dir)
    return written.select("crawl_id", "seq", "url", "content")


def read_published(spark: SparkSession, catalog_path: str, index_paths: list[str] | str, crawl_from_path: str,
                   run_dir: str, listed_seq: bool = False) -> tuple[DataFrame, DataFrame]:
    """The capture index and the catalog from the files that a crawl archive publishes.

    These are the catalog (see ``read_catalog_json``) and JSON-lines index files
    (see ``read_index_jsonl``).  Index lines that are no JSON object are written to
    ``run_dir/set_aside``.
    """
    catalog = read_catalog_json(spark, catalog_path)
    index = read_index_jsonl(spark, index_paths, crawl_from_path=crawl_from_path, listed_seq=listed_seq)
    bad = F.col("bad_line").isNotNull()
    index.where(bad).select("crawl_id", "bad_line").write.mode("append").parquet(os.path.join(run_dir, "set_aside"))
    return index.where(~bad), catalog


def build_from_files(spark: SparkSession, catalog_path: str, index_paths: list[str] | str, crawl_from_path: str,
                     archive_uri: str, stored_lines: DataFrame, run_dir: str, pattern: str = DEFAULT_PATTERN,
                     listed_seq: bool = False) -> DataFrame:
    """A raw build from an archive's published files (see :func:`read_published`).

    Of the archive files, under ``archive_uri``, only the indexed ranges are read.
    """
    index, catalog = read_published(spark, catalog_path, index_paths, crawl_from_path, run_dir, listed_seq)
    return build_raw_corpus(index, catalog, archive_uri, stored_lines, run_dir, pattern)


def run_stats(outcomes: DataFrame) -> DataFrame:
    """Captures per crawl and outcome status."""
    return outcomes.groupBy("crawl_id", "status").agg(F.count("*").alias("n"))


def build_clean_corpus(spark: SparkSession, index: DataFrame, catalog: DataFrame,
                       members: DataFrame | str, stored_lines: DataFrame, run_dir: str,
                       pattern: str = DEFAULT_PATTERN, n: int = 1, crawl: str | None = None,
                       shard: int | None = None) -> dict[str, DataFrame]:
    """Run a clean build: outcomes table, JSONL shards, rejects and counts.

    Returns ``corpus`` (written rows), ``rejects`` and ``stats``; the JSONL
    shards are under ``run_dir/corpus/crawl=<id>/shard=<k>/``.  A build into the
    folder of an earlier one skips the URLs stored there and appends the rest.
    """
    corpus_dir = os.path.join(run_dir, "corpus")
    stored_lines = with_written_urls(stored_lines, run_dir)
    outcomes = write_outcomes(
        clean_outcomes(index, catalog, members, stored_lines, pattern, n, crawl, shard), run_dir
    )
    ok_rows = outcomes.where(F.col("status") == OK)
    write_clean_shards(ok_rows, corpus_dir)
    return {
        "corpus": ok_rows.select("crawl_id", "shard", "seq", "url", F.col("text").alias("content")),
        "rejects": outcomes.where(F.col("status") != OK).drop("text"),
        "stats": run_stats(outcomes),
    }


def build_clean_from_files(spark: SparkSession, catalog_path: str, index_paths: list[str] | str, crawl_from_path: str,
                           archive_uri: str, run_dir: str, pattern: str = DEFAULT_PATTERN, n: int = 1,
                           listed_seq: bool = False) -> dict[str, DataFrame]:
    """A clean build from an archive's published files, added to the corpus that ``run_dir/corpus`` holds.

    URLs in any file below that folder are skipped.  New documents go into new files
    by crawl and shard, so existing files keep their bytes, and an unfinished last line
    stays apart from what is added.  A second call adds nothing.  See :func:`read_published`
    for the inputs and :func:`build_clean_corpus` for what is returned.
    """
    index, catalog = read_published(spark, catalog_path, index_paths, crawl_from_path, run_dir, listed_seq)
    nothing_else = spark.createDataFrame([], "url string")
    return build_clean_corpus(spark, index, catalog, archive_uri, nothing_else, run_dir, pattern, n)
