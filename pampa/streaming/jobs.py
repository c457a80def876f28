"""Streaming jobs with exactly-once results across restarts.

Every job reads its input with ``readStream`` and processes each micro-batch
in ``foreachBatch``.  A batch writes only into its own folder
``batch=<id>`` and overwrites it, so a batch replayed after a failure
replaces its earlier output instead of adding to it; the checkpoint records
which batches are done, so a restart neither loses nor repeats input.  State
that must span batches (the stored-URL set, URLs already merged) is the
job's own output, read back at the start of each batch with the current
batch's folder left out.  Inputs that do not change while a stream runs (the
archive member index, the URLs stored before it began) are written once per
start and read by every batch, so a micro-batch never rescans the whole archive or
corpus.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.operators.dedup import first_line_per_url
from pampa.operators.outcomes import capture_outcomes
from pampa.operators.selection import match_pattern, skip_stored
from pampa.sources.archive import OK, member_extents
from pampa.sources.corpus import merge_inputs, parse_lines, stored_url_lines
from pampa.sources.index import with_rank


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _earlier_batches(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """Output of all batches but ``batch_id`` (empty before the first batch)."""
    try:
        df = spark.read.schema(schema + ", batch int").parquet(root)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") != batch_id).drop("batch")


def read_output(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema + ", batch int").parquet(root).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def fixed_copy(df: DataFrame, path: str) -> DataFrame:
    """``df`` written under ``path`` and read back, for inputs that do not change while a stream runs.

    Micro-batches then read a narrow table instead of computing it from the full
    inputs.  Each start of a stream writes a copy of its own, so that archives
    and documents added while it was stopped are taken up.
    """
    copy = os.path.join(path, uuid.uuid4().hex[:12])
    df.write.parquet(copy)
    return df.sparkSession.read.schema(df.schema).parquet(copy)


def run_available(stream: DataFrame, handler, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------------ outcomes

OUTCOME_SCHEMA = "crawl_id string, seq bigint, url string, status string, text string"


def stream_capture_outcomes(index_stream: DataFrame, members: DataFrame, out_dir: str,
                            checkpoint: str) -> DataFrame:
    """Outcome and cleaned text for every arriving capture; late rows included."""
    spark = index_stream.sparkSession
    outcomes_dir = os.path.join(out_dir, "outcomes")
    extents = fixed_copy(member_extents(members), os.path.join(out_dir, "member_index"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = capture_outcomes(batch, members, extents=extents)
        out.write.mode("overwrite").parquet(_batch_dir(outcomes_dir, batch_id))

    run_available(index_stream, handle, checkpoint)
    return read_output(spark, outcomes_dir, OUTCOME_SCHEMA)


# ------------------------------------------------------------- match counts

PARTIAL_SCHEMA = "crawl_id string, url string, n bigint"


def stream_match_counts(index_stream: DataFrame, pattern: str, out_dir: str,
                        checkpoint: str) -> DataFrame:
    """Running counts of matching captures and distinct URLs per crawl.

    Each batch stores its per-(crawl, url) counts; the running result adds
    them up, counting a URL seen in several batches once.
    """
    spark = index_stream.sparkSession
    matched = match_pattern(index_stream, pattern).select("crawl_id", "url")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("crawl_id", "url").agg(F.count("*").alias("n"))
        part.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    run_available(matched, handle, checkpoint)
    partials = read_output(spark, out_dir, PARTIAL_SCHEMA)
    per_url = partials.groupBy("crawl_id", "url").agg(F.sum("n").alias("n"))
    return per_url.groupBy("crawl_id").agg(
        F.sum("n").cast("bigint").alias("n_captures"), F.count("*").alias("n_urls")
    )


# ------------------------------------------------------------- stored URLs

URL_COUNT_SCHEMA = "url string, n_lines bigint"


def stream_stored_urls(lines_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """The stored-URL set with line counts, maintained as corpus lines arrive."""
    spark = lines_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = stored_url_lines(batch).groupBy("url").agg(F.count("*").alias("n_lines"))
        part.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    run_available(lines_stream, handle, checkpoint)
    partials = read_output(spark, out_dir, URL_COUNT_SCHEMA)
    return partials.groupBy("url").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))


# ------------------------------------------------------------- merge corpus

MERGED_SCHEMA = "url string, path string, line_no bigint, line string"
QUARANTINE_SCHEMA = "path string, line_no bigint, line string, reason string"


def stream_merge_corpus(lines_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Merge arriving corpus lines: a URL's line, once written, never changes."""
    spark = lines_stream.sparkSession
    merged_dir = os.path.join(out_dir, "merged")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(merge_inputs(batch))
        usable = parsed.where(F.col("url").isNotNull() & ~F.col("blank"))
        firsts = first_line_per_url(usable).select("url", "path", "line_no", "line")
        done = _earlier_batches(spark, merged_dir, MERGED_SCHEMA, batch_id).select("url")
        firsts.join(done, "url", "left_anti").write.mode("overwrite").parquet(
            _batch_dir(merged_dir, batch_id)
        )
        parsed.where(F.col("reason").isNotNull()).select(
            "path", "line_no", "line", "reason"
        ).write.mode("overwrite").parquet(_batch_dir(quarantine_dir, batch_id))

    run_available(lines_stream, handle, checkpoint)
    return read_output(spark, merged_dir, MERGED_SCHEMA)


# ---------------------------------------------------------- incremental ingest

ADDED_SCHEMA = "url string, crawl_id string, seq bigint, content string"


def incremental_ingest(index_stream: DataFrame, catalog: DataFrame, members: DataFrame,
                       stored_lines: DataFrame, pattern: str, out_dir: str,
                       checkpoint: str) -> DataFrame:
    """Add cleaned text once per matching URL not yet stored, as the index arrives.

    The store is the existing corpus plus everything earlier batches added.
    Only URLs with an ``ok`` capture are added; a URL whose captures all fail
    stays unstored and is tried again when another capture of it arrives.
    Each batch writes its rows as a table and as ``{url, content}`` JSON lines.
    """
    spark = index_stream.sparkSession
    added_dir = os.path.join(out_dir, "added")
    jsonl_dir = os.path.join(out_dir, "corpus")
    stored = fixed_copy(stored_url_lines(stored_lines).distinct(), os.path.join(out_dir, "stored_urls"))
    extents = fixed_copy(member_extents(members), os.path.join(out_dir, "member_index"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        caps = match_pattern(with_rank(batch, catalog, "inner"), pattern)
        earlier = _earlier_batches(spark, added_dir, ADDED_SCHEMA, batch_id).select("url")
        pending = skip_stored(skip_stored(caps, stored), earlier)
        out = capture_outcomes(pending, members, ["crawl_id", "crawl_rank", "seq", "url"], extents=extents)
        ok = out.where(F.col("status") == OK)
        # One capture per URL: the earliest in catalog and listing order.
        added = ok.groupBy("url").agg(F.min(F.struct("crawl_rank", "seq", "crawl_id", "text")).alias("_w"))
        added = added.select(
            "url", F.col("_w.crawl_id").alias("crawl_id"), F.col("_w.seq").alias("seq"),
            F.col("_w.text").alias("content"),
        )
        added.write.mode("overwrite").parquet(_batch_dir(added_dir, batch_id))
        back = spark.read.parquet(_batch_dir(added_dir, batch_id))
        back.select("url", "content").write.mode("overwrite").json(_batch_dir(jsonl_dir, batch_id))

    run_available(index_stream, handle, checkpoint)
    return read_output(spark, added_dir, ADDED_SCHEMA)
