"""First-line-wins deduplication and merging of corpus lines by exact URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampa.sources.corpus import content_of, corpus_quarantine, merge_inputs, parse_lines


def first_line_per_url(usable: DataFrame) -> DataFrame:
    """Per exact URL, the line with the smallest ``(path, line_no)``.

    Paths compare by UTF-8 bytes, which is code-point order.  The winner is
    picked with an aggregate (``min`` of a struct), so map-side partial
    aggregation collapses a URL repeated across many files before the shuffle.
    Only the raw line travels with the candidates; the winner's ``content``
    is parsed from its line afterwards, so the text is not shuffled twice.
    """
    agg = usable.groupBy("url").agg(F.min(F.struct("path", "line_no", "line")).alias("_w"))
    return agg.select(
        "url",
        F.col("_w.path").alias("path"),
        F.col("_w.line_no").alias("line_no"),
        content_of("_w.line").alias("content"),
        F.col("_w.line").alias("line"),
    )


def usable_lines(lines: DataFrame) -> DataFrame:
    """Merge input lines that are JSON objects with a string ``url``."""
    return parse_lines(merge_inputs(lines)).where(F.col("url").isNotNull() & ~F.col("blank"))


def dedup_urls(lines: DataFrame) -> DataFrame:
    """One row per exact URL of the merge inputs: the first line, byte for byte."""
    return first_line_per_url(usable_lines(lines))


def merge_corpus(lines: DataFrame) -> DataFrame:
    """The merged corpus: ``url, path, line_no, line`` of each URL's first line."""
    return dedup_urls(lines).select("url", "path", "line_no", "line")


def merge_count(lines: DataFrame) -> DataFrame:
    """One row: lines read, merged, dropped as duplicates, set aside and blank.

    ``read = merged + duplicates + set_aside + blank`` by construction.
    """
    parsed = parse_lines(merge_inputs(lines))
    usable = F.col("url").isNotNull() & ~F.col("blank")
    return parsed.agg(
        F.count_distinct(F.when(usable, F.col("url"))).alias("merged"),
        F.count(F.when(usable, 1)).alias("_usable"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("set_aside"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
        F.count("*").alias("read"),
    ).select(
        F.col("merged").cast("bigint"),
        (F.col("_usable") - F.col("merged")).cast("bigint").alias("duplicates"),
        F.col("set_aside").cast("bigint"),
        F.col("blank").cast("bigint"),
        F.col("read").cast("bigint"),
    )


def upsert_lines(existing: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Existing merged rows unchanged, plus the first new line of each new URL.

    ``existing`` is a merged corpus (``url, path, line_no, line``);
    ``new_lines`` are raw lines of new files.  Applying the same new files
    again adds nothing, because their URLs are then all present.
    """
    fresh = first_line_per_url(
        parse_lines(new_lines).where(F.col("url").isNotNull() & ~F.col("blank"))
    ).select("url", "path", "line_no", "line")
    added = fresh.join(existing.select("url"), "url", "left_anti")
    return existing.select("url", "path", "line_no", "line").unionByName(added)


__all__ = [
    "corpus_quarantine",
    "dedup_urls",
    "first_line_per_url",
    "merge_corpus",
    "merge_count",
    "upsert_lines",
    "usable_lines",
]
