"""Streaming jobs over a folder of tables: the input table is read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pampa.jobs.tables import DEFAULT_PATTERN, catalog, corpus_lines, table
from pampa.session import is_folder, new_run_dir, table_path
from pampa.streaming import jobs as streams

# Files that one micro-batch reads, at most.
FILES_PER_BATCH = 1000


def stream_of(spark: SparkSession, base: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Table ``name``, a file or a folder of files, as a stream with its stored schema."""
    path = table_path(base, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def stream_capture_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Capture outcomes computed as the index streams in."""
    out, ckpt = _stream_dirs(spark, "stream_capture_outcomes")
    return streams.stream_capture_outcomes(
        stream_of(spark, base, "capture_index"), table(spark, base, "archive_members"), out, ckpt
    )


def stream_match_counts(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Running per-crawl counts of matching captures and URLs."""
    out, ckpt = _stream_dirs(spark, "stream_match_counts")
    return streams.stream_match_counts(stream_of(spark, base, "capture_index"), pattern, out, ckpt)


def stream_stored_urls(spark: SparkSession, base: str) -> DataFrame:
    """The stored-URL set maintained as corpus lines stream in."""
    out, ckpt = _stream_dirs(spark, "stream_stored_urls")
    return streams.stream_stored_urls(stream_of(spark, base, "stored_corpus"), out, ckpt)


def stream_merge_corpus(spark: SparkSession, base: str) -> DataFrame:
    """A merged corpus maintained as corpus lines stream in."""
    out, ckpt = _stream_dirs(spark, "stream_merge_corpus")
    return streams.stream_merge_corpus(stream_of(spark, base, "stored_corpus"), out, ckpt).select(
        "url", "line"
    )


def incremental_ingest(spark: SparkSession, base: str, pattern: str = DEFAULT_PATTERN,
                       out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Cleaned text added once per new matching URL as the index streams in.

    Started again with the same ``out_dir`` and ``checkpoint`` (its saved
    progress), it takes up the captures that have arrived since.
    """
    if (out_dir is None) != (checkpoint is None):
        raise ValueError("give both out_dir and checkpoint, or neither")
    out, ckpt = (out_dir, checkpoint) if out_dir else _stream_dirs(spark, "incremental_ingest")
    return streams.incremental_ingest(
        stream_of(spark, base, "capture_index"), catalog(spark, base),
        table(spark, base, "archive_members"), corpus_lines(spark, base), pattern, out, ckpt,
    )
