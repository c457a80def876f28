"""Capture outcomes: every capture gets the first stage that rejects it.

``range check -> fetch -> gunzip -> UTF-8 -> WARC payload -> main text ->
cleaning + length gate``.  Rejected captures keep their status instead of
disappearing, so every lost page carries its reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampa.functions.html import main_text
from pampa.functions.text import clean_steps, long_enough, materialize
from pampa.operators.partitions import spread
from pampa.session import work_dir
from pampa.sources.archive import (
    NO_TEXT,
    OK,
    TOO_SHORT,
    decode_records,
    range_fetch,
    record_payload,
)
from pampa.sources.files import fetch_file_ranges
from pampa.sources.index import with_range

# A main-text extractor: HTML column in, text column out (null for no text).
Extractor = Callable[[Column], Column]
# The columns that name a capture's bytes.
RANGE = ("filename", "first", "last")


def fetch_captures(captures: DataFrame, members: DataFrame | str, keep: list[str],
                   extents: DataFrame | None = None) -> DataFrame:
    """``keep`` columns and ``filename, first, last`` with the range's bytes as ``raw``, and a ``status``.

    Only the ``keep`` columns and the range travel with each capture, so
    pattern filters and anti-joins applied to ``captures`` run before the
    fetch and no HTML is shuffled.  The narrow requests are computed once into
    the shared checkpoint folder, as the fetch reads them several times, and spread
    over the cluster when they arrive in few partitions, since decompression and
    extraction follow them.

    ``members`` is the archive member table, or the location of the archive
    files, from which each range is then read alone.
    """
    work_dir(captures.sparkSession)
    extra = [c for c in RANGE if c not in keep]
    req = spread(with_range(captures).select(*keep, *extra).checkpoint(eager=True))
    if isinstance(members, str):
        return fetch_file_ranges(req, members).drop("error")
    return range_fetch(req, members, extents)


def fetch_payloads(captures: DataFrame, members: DataFrame | str, keep: list[str],
                   extents: DataFrame | None = None) -> DataFrame:
    """``keep`` columns plus ``payload`` and ``status`` up to the WARC unwrap (see :func:`fetch_captures`)."""
    fetched = fetch_captures(captures, members, keep, extents)
    return record_payload(decode_records(fetched)).drop(*(c for c in RANGE if c not in keep))


def with_main_text(payloads: DataFrame, extractor: Extractor = main_text) -> DataFrame:
    """Add ``main`` (main text of ``payload``) and turn empty results into ``no_text``.

    ``extractor`` maps the HTML column to text; any ``Column -> Column``
    function will do, the built-in one is :func:`pampa.functions.html.main_text`.
    """
    df = materialize(payloads, "main", F.when(F.col("status") == OK, extractor(F.col("payload"))))
    status = F.when((F.col("status") == OK) & F.col("main").isNull(), F.lit(NO_TEXT)).otherwise(
        F.col("status")
    )
    return df.withColumn("status", status).drop("payload")


def with_clean_text(df: DataFrame) -> DataFrame:
    """Add ``text`` (cleaned main text) and apply the length gate as ``too_short``."""
    df = materialize(df, "_clean", F.when(F.col("status") == OK, clean_steps("main")))
    status = F.when((F.col("status") == OK) & ~long_enough("_clean"), F.lit(TOO_SHORT)).otherwise(
        F.col("status")
    )
    df = df.withColumn("status", status)
    return df.withColumn("text", F.when(F.col("status") == OK, F.col("_clean"))).drop("_clean")


def capture_outcomes(captures: DataFrame, members: DataFrame | str,
                     keep: list[str] | None = None, extractor: Extractor = main_text,
                     extents: DataFrame | None = None) -> DataFrame:
    """``keep`` columns plus ``status`` and cleaned ``text`` (null unless ``ok``).

    ``extents`` (a stored table of member positions) is passed to ``range_fetch``.
    """
    keep = keep or ["crawl_id", "seq", "url"]
    df = with_clean_text(with_main_text(
        fetch_payloads(captures, members, keep, extents), extractor
    ))
    return df.select(*keep, "status", "text")
