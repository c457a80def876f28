"""Finished and refreshed corpora: stored documents together with newly fetched pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampa.operators.dedup import merge_corpus
from pampa.operators.outcomes import capture_outcomes
from pampa.operators.selection import skip_stored
from pampa.plans.corpus_build import DEFAULT_PATTERN, matching_captures, write_outcomes
from pampa.sources.archive import OK
from pampa.sources.corpus import content_of, corpus_quarantine


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def json_line() -> Column:
    """The corpus line of a document with the columns ``url`` and ``content``."""
    return F.to_json(F.struct("url", "content"), {"ignoreNullFields": "false"})


def release_corpus(index: DataFrame, catalog: DataFrame, members: DataFrame, stored_lines: DataFrame,
                   out_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The stored corpus plus the new pages of all crawls, one document per exact URL.

    Stored documents keep their lines byte for byte.  A URL not stored yet takes
    its first good capture in catalog and listing order.  Under ``out_dir``
    there are then the JSON lines (``corpus``), the unusable stored lines
    (``set_aside``) and every fetched capture with its status (``outcomes``).
    Returns ``url, content, crawl_id, seq``; the last two name a new page's capture.
    """
    merged = _stored(merge_corpus(stored_lines).select("url", "line"), os.path.join(out_dir, "merged"))
    corpus_quarantine(stored_lines).write.parquet(os.path.join(out_dir, "set_aside"))
    pending = skip_stored(matching_captures(index, catalog, pattern), merged)
    outcomes = write_outcomes(
        capture_outcomes(pending, members, ["crawl_id", "crawl_rank", "seq", "url"]), out_dir
    )
    first = outcomes.where(F.col("status") == OK).groupBy("url").agg(
        F.min(F.struct("crawl_rank", "seq", "crawl_id", "text")).alias("_w")
    )
    new = first.select("url", F.col("_w.text").alias("content"), "_w.crawl_id", "_w.seq")
    new = new.withColumn("line", json_line())
    old = merged.select("url", content_of("line").alias("content"), F.lit(None).cast("string").alias("crawl_id"),
                        F.lit(None).cast("bigint").alias("seq"), "line")
    released = _stored(old.unionByName(new), os.path.join(out_dir, "documents"))
    released.select("line").write.text(os.path.join(out_dir, "corpus"))
    return released.drop("line")


def latest_good_captures(index: DataFrame, members: DataFrame | str, urls: DataFrame, out_dir: str) -> DataFrame:
    """Per exact URL in ``urls`` that has one, the latest capture that yields text: ``url, crawl_id, seq, text``.

    The latest capture has the greatest ``captured_at`` (null is earliest), then
    the smallest ``seq``.  Only captures of these URLs are fetched; their outcomes
    are written under ``out_dir``.
    """
    captures = index.join(urls.select("url"), "url", "left_semi")
    outcomes = write_outcomes(capture_outcomes(captures, members, ["crawl_id", "seq", "url", "captured_at"]), out_dir)
    latest = outcomes.where(F.col("status") == OK).groupBy("url").agg(
        F.max(F.struct("captured_at", (-F.col("seq")).alias("_order"), "crawl_id", "seq", "text")).alias("_w")
    )
    return latest.select("url", "_w.crawl_id", "_w.seq", "_w.text")


def refresh_corpus(index: DataFrame, members: DataFrame, stored_lines: DataFrame, out_dir: str) -> DataFrame:
    """The merged corpus with each document's text replaced by that of its URL's latest good capture.

    A document without a good capture, or whose text is
    still the same, keeps its line byte for byte.  The JSON lines are written to
    ``out_dir/corpus``.  Returns ``url, content, crawl_id, seq, changed``.
    """
    merged = _stored(merge_corpus(stored_lines).select("url", "line"), os.path.join(out_dir, "merged"))
    latest = latest_good_captures(index, members, merged, out_dir)
    old = merged.select("url", "line", content_of("line").alias("_old"))
    df = old.join(latest, "url", "left").select(
        "url", F.coalesce("text", "_old").alias("content"), "crawl_id", "seq", "line", "_old"
    )
    df = df.withColumn("changed", ~F.col("content").eqNullSafe(F.col("_old")))
    df = df.withColumn("line", F.when(F.col("changed"), json_line()).otherwise(F.col("line"))).drop("_old")
    refreshed = _stored(df, os.path.join(out_dir, "documents"))
    refreshed.select("line").write.text(os.path.join(out_dir, "corpus"))
    return refreshed.drop("line")
