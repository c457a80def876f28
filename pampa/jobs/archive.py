"""Archive jobs: byte ranges, decompression, record payloads and outcomes.

``ARCHIVE_REFERENCE_CHECK_SQL`` states in DuckDB SQL, over the same tables,
what its job returns; the tests compare the two.  The other jobs decompress
and decode bytes, which the tests check against plain Python instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.jobs.index import ranged_sql
from pampa.jobs.tables import DEFAULT_PATTERN, matched, table
from pampa.operators.outcomes import capture_outcomes as outcomes_of
from pampa.operators.outcomes import fetch_payloads
from pampa.operators.partitions import spread
from pampa.plans import mirror
from pampa.session import new_run_dir, qualified
from pampa.sources import archive, files, index

ARCHIVE_REFERENCE_CHECK_SQL = f"""
WITH r AS (SELECT * FROM ({ranged_sql('capture_index')}) WHERE valid),
f AS (SELECT DISTINCT filename FROM archive_members),
m AS (SELECT DISTINCT filename, "offset" AS first, "offset" + octet_length(member) - 1 AS last
      FROM archive_members)
SELECT r.crawl_id, r.seq, r.filename, f.filename IS NOT NULL AS file_exists,
       CASE WHEN f.filename IS NOT NULL THEN EXISTS (
         SELECT 1 FROM m WHERE m.filename = r.filename AND m.first = r.first AND m.last = r.last) END
       AS exact_member
FROM r LEFT JOIN f ON r.filename = f.filename
"""


def _requests(spark: SparkSession, base: str, captures: DataFrame | None = None) -> DataFrame:
    caps = captures if captures is not None else table(spark, base, "capture_index")
    return index.with_range(caps)


def range_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Archive bytes of every capture's range, with a status per row."""
    req = _requests(spark, base).select("crawl_id", "seq", "filename", "first", "last")
    out = archive.range_fetch(req, table(spark, base, "archive_members"))
    return out.select("crawl_id", "seq", "raw", "status")


def export_raw_ranges(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Compressed ranges of matching captures, written as a table with a binary column."""
    req = _requests(spark, base, matched(spark, base, pattern)).select(
        "crawl_id", "seq", "url", "filename", "first", "last"
    )
    out = archive.range_fetch(req, table(spark, base, "archive_members")).select(
        "crawl_id", "seq", "url", "raw", "status"
    )
    path = os.path.join(new_run_dir(spark, "export_raw_ranges"), "ranges")
    out.write.parquet(path)
    return spark.read.parquet(path)


def _decoded(spark: SparkSession, base: str, latin1: bool) -> DataFrame:
    req = _requests(spark, base).select("crawl_id", "seq", "filename", "first", "last")
    fetched = archive.range_fetch(req, table(spark, base, "archive_members"))
    return archive.decode_records(fetched, latin1=latin1)


def decode_records(spark: SparkSession, base: str) -> DataFrame:
    """Decompressed records decoded as strict UTF-8."""
    return _decoded(spark, base, False).select("crawl_id", "seq", "record", "status")


def decode_records_latin1(spark: SparkSession, base: str) -> DataFrame:
    """Decompressed records, with Latin-1 for those that are not UTF-8."""
    return _decoded(spark, base, True).select("crawl_id", "seq", "record", "status")


def record_payload(spark: SparkSession, base: str) -> DataFrame:
    """Page bodies of the archive records, without WARC and HTTP headers."""
    df = fetch_payloads(table(spark, base, "capture_index"), table(spark, base, "archive_members"),
                        ["crawl_id", "seq"])
    return df.select("crawl_id", "seq", "payload", "status")


def capture_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every capture with the first stage that rejects it, and cleaned text when ok."""
    return outcomes_of(table(spark, base, "capture_index"), table(spark, base, "archive_members"))


def archive_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each valid range covers exactly one whole archive member.

    Only member metadata (file, offset, length) is read, never member bytes.
    """
    req = _requests(spark, base).where("valid").select("crawl_id", "seq", "filename", "first", "last")
    members = table(spark, base, "archive_members").select(
        "filename", F.col("offset").alias("first"), F.octet_length("member").alias("_len")
    )
    files = members.select("filename").distinct().withColumn("file_exists", F.lit(True))
    exact = members.select("filename", "first", (F.col("first") + F.col("_len") - 1).alias("last")).distinct()
    exact = exact.withColumn("_exact", F.lit(True))
    df = req.join(files, "filename", "left").join(exact, ["filename", "first", "last"], "left")
    fe = F.coalesce(F.col("file_exists"), F.lit(False))
    return df.select(
        "crawl_id", "seq", "filename", fe.alias("file_exists"),
        F.when(fe, F.coalesce(F.col("_exact"), F.lit(False))).alias("exact_member"),
    )


def rebuild_capture_index(spark: SparkSession, base: str) -> DataFrame:
    """The capture index made anew from the archive files, written as a table that fetches can use."""
    rebuilt = archive.index_members(spread(table(spark, base, "archive_members")))
    path = os.path.join(new_run_dir(spark, "rebuild_capture_index"), "index")
    rebuilt.write.parquet(path)
    return spark.read.parquet(path)


def mirror_captures(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN, out_dir: str | None = None) -> DataFrame:
    """Matching captures copied into archive files of one's own, each read back through the new index."""
    out_dir = out_dir or new_run_dir(spark, "mirror_captures")
    copied = mirror.mirror_captures(table(spark, base, "capture_index"), table(spark, base, "archive_members"), out_dir, pattern)
    wanted = index.with_range(copied).select("crawl_id", "seq", "url", "filename", "offset", "length", "first", "last")
    read = files.fetch_file_ranges(wanted, qualified(spark, os.path.join(out_dir, "archives")))
    return read.select("crawl_id", "seq", "url", "filename", "offset", "length", "raw")


def failures_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per archive file and status, the number and share of its captures."""
    caps = table(spark, base, "capture_index")
    out = outcomes_of(caps, table(spark, base, "archive_members"), ["crawl_id", "seq", "filename"])
    out = out.where(F.col("filename").isNotNull())
    per = out.groupBy("filename", "status").agg(F.count("*").alias("n"))
    tot = per.groupBy("filename").agg(F.sum("n").alias("_total"))
    return per.join(tot, "filename").select(
        "filename", "status", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl, the count and estimated 0.5/0.9/0.99 quantiles of cleaned text length."""
    out = capture_outcomes(spark, base).where(F.col("status") == archive.OK)
    ln = F.char_length("text")
    return out.groupBy("crawl_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx(ln, [0.5, 0.9, 0.99], 10000).alias("_q"),
    ).select(
        "crawl_id", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
