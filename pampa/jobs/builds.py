"""Corpus build jobs: raw and clean builds, worker shards, trial runs, counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.jobs.tables import DEFAULT_PATTERN, catalog, corpus_lines, first_crawl_id, table
from pampa.plans import corpus_build, corpus_release as releases, recovery, withdrawal
from pampa.session import new_run_dir

# Sites that ``withdraw_sites`` takes out unless told otherwise.
WITHDRAWN_SITES = ["*.gob.ar", "portal-ejemplo.com.ar/*"]


def _build_inputs(spark: SparkSession, base: str):
    return (
        table(spark, base, "capture_index"),
        catalog(spark, base),
        table(spark, base, "archive_members"),
        corpus_lines(spark, base),
    )


def build_raw_corpus(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                     out_dir: str | None = None) -> DataFrame:
    """Extracted text of all matching, unstored captures, appended as JSON lines.

    With the ``out_dir`` of an earlier build, only URLs not yet stored there are
    added.  Returns the added rows.
    """
    idx, cat, members, lines = _build_inputs(spark, base)
    run = out_dir or new_run_dir(spark, "build_raw_corpus")
    return corpus_build.build_raw_corpus(idx, cat, members, lines, run, pattern)


def build_clean_corpus(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                       n: int = 1, crawl: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Cleaned text of matching, unstored captures, in round-robin shards per crawl.

    With the ``out_dir`` of an earlier build, only URLs not yet stored there are
    added.  Returns the added rows.
    """
    idx, cat, members, lines = _build_inputs(spark, base)
    run = out_dir or new_run_dir(spark, "build_clean_corpus")
    return corpus_build.build_clean_corpus(spark, idx, cat, members, lines, run, pattern, n, crawl)["corpus"]


def corpus_release(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                   out_dir: str | None = None) -> DataFrame:
    """The finished dataset: the stored corpus plus the new pages of all crawls, one document per URL."""
    idx, cat, members, lines = _build_inputs(spark, base)
    return releases.release_corpus(idx, cat, members, lines, out_dir or new_run_dir(spark, "corpus_release"), pattern)


def refresh_corpus(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The stored documents, each with the text of the latest good capture of its URL."""
    idx, _, members, lines = _build_inputs(spark, base)
    return releases.refresh_corpus(idx, members, lines, out_dir or new_run_dir(spark, "refresh_corpus"))


def recover_lost_pages(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                       out_dir: str | None = None) -> DataFrame:
    """Matching, unstored pages that only a more tolerant reading wins back, added to the corpus in ``out_dir``."""
    idx, cat, members, lines = _build_inputs(spark, base)
    return recovery.recover_lost_pages(idx, cat, members, lines, out_dir or new_run_dir(spark, "recover_lost_pages"), pattern)


def withdraw_sites(spark: SparkSession, base: str, patterns: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The corpus lines that stay when the sites selected by ``patterns`` are taken out."""
    patterns = WITHDRAWN_SITES if patterns is None else patterns
    return withdrawal.withdraw_sites(corpus_lines(spark, base), patterns, out_dir or new_run_dir(spark, "withdraw_sites"))


def sharded_write(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN, n: int = 3) -> DataFrame:
    """The JSON-lines shards a clean build writes, read back from their folders.

    A clean build lays its corpus out as ``crawl=<id>/shard=<k>/`` folders of
    ``{url, content}`` lines, a ``/`` in a crawl ID written as ``-``.  Reading
    the folders back shows what a downstream reader of the shards sees.
    """
    idx, cat, members, lines = _build_inputs(spark, base)
    run = new_run_dir(spark, "sharded_write")
    corpus_build.build_clean_corpus(spark, idx, cat, members, lines, run, pattern, n)
    back = spark.read.schema("url string, content string, crawl string, shard int").json(
        os.path.join(run, "corpus")
    )
    return back.select("crawl", "shard", "url", "content")


def shard_sizes(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN, n: int = 3) -> DataFrame:
    """Per crawl and worker shard of a clean build: documents written and their size.

    ``docs`` counts written documents, ``chars`` their code points and
    ``bytes`` their UTF-8 bytes, so worker counts can be balanced between
    runs.  A small aggregate over the build's rows; a shard holding most of a
    crawl is still counted by many tasks.
    """
    rows = build_clean_corpus(spark, base, pattern, n)
    return rows.groupBy("crawl_id", "shard").agg(
        F.count("*").alias("docs"),
        F.sum(F.char_length("content")).cast("bigint").alias("chars"),
        F.sum(F.octet_length("content")).cast("bigint").alias("bytes"),
    )


def run_stats(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN, n: int = 1,
              crawl: str | None = None) -> DataFrame:
    """Per crawl and status, the captures a clean build wrote or lost, counted from the build's own rows."""
    idx, cat, members, lines = _build_inputs(spark, base)
    run = new_run_dir(spark, "run_stats")
    return corpus_build.build_clean_corpus(spark, idx, cat, members, lines, run, pattern, n, crawl)["stats"]


def worker_shard(spark: SparkSession, base: str, crawl: str | None = None, worker_id: int = 0,
                 n: int = 1, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One worker's shard of one crawl; by default the first catalog crawl."""
    crawl = crawl if crawl is not None else first_crawl_id(spark, base)
    if crawl == "":
        raise ValueError("a crawl ID is required")
    idx, cat, members, lines = _build_inputs(spark, base)
    run = new_run_dir(spark, "worker_shard")
    return corpus_build.build_clean_corpus(
        spark, idx, cat, members, lines, run, pattern, n, crawl, worker_id
    )["corpus"]


def trial_run(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN, n: int = 1) -> DataFrame:
    """Shard 0 of the first catalog crawl, as the full build would produce it."""
    return worker_shard(spark, base, first_crawl_id(spark, base), 0, n, pattern)
