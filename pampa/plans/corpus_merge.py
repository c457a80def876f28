"""Corpus merges and appends: one line per exact URL, copied byte for byte."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.operators.dedup import first_line_per_url, merge_corpus, merge_count
from pampa.operators.ordering import consecutive_positions
from pampa.session import qualified
from pampa.sources.corpus import corpus_quarantine, parse_lines, read_corpus_files


def write_merged(merged: DataFrame, target: str, input_paths: list[str] | None = None) -> None:
    """Write the surviving lines verbatim, each ending with a newline.

    The target must be new: nothing that exists is ever deleted.  Refuses a target that is one of the input files or folders, since writing
    it would destroy the input before it is read.
    """
    norm = qualified(merged.sparkSession, target)
    for p in input_paths or []:
        q = qualified(merged.sparkSession, p)
        if norm == q or norm.startswith(q.rstrip("/") + "/") or q.startswith(norm.rstrip("/") + "/"):
            raise ValueError(f"merge target {target!r} overlaps the input {p!r}")
    merged.select("line").write.text(target)


def run_merge(lines: DataFrame, target: str, input_paths: list[str] | None = None) -> dict[str, DataFrame]:
    """Merge corpus lines into ``target``; return the merged rows, count and rejects.

    The merged rows are computed once into the shared checkpoint folder, and
    both the written file and the returned rows come from that copy.
    """
    merged = merge_corpus(lines).checkpoint(eager=True)
    write_merged(merged, target, input_paths)
    return {"merged": merged, "count": merge_count(lines), "quarantine": corpus_quarantine(lines)}


def merge_folder(spark: SparkSession, folder: str, target: str) -> dict[str, DataFrame | int]:
    """Merge the ``*.jsonl`` files directly in ``folder`` into ``target``, one line per exact URL.

    The folder may be a path or a URI and must exist; its files never change.
    Returns the ``merged`` rows, their ``count`` and the unusable lines with their
    reason (``quarantine``).
    """
    lines = read_corpus_files(spark, folder, root=folder)
    parsed = parse_lines(lines)
    merged = first_line_per_url(parsed.where(F.col("url").isNotNull())).select("url", "path", "line_no", "line")
    merged = merged.checkpoint(eager=True)
    write_merged(merged, target, [folder])
    rejects = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return {"merged": merged, "count": merged.count(), "quarantine": rejects}


def append_documents(old_lines: DataFrame, new_docs: DataFrame, target: str) -> DataFrame:
    """Append ``{url, content}`` documents after existing lines; return the file's lines.

    The existing lines are written first, unchanged, each ending with a
    newline; the new documents follow as JSON objects with exactly ``url`` and
    ``content``.  New lines are numbered after the old ones from the written
    JSON read back, so the result shows what a reader of the file sees.
    """
    spark = old_lines.sparkSession
    old_dir = os.path.join(target, "part-0-existing")
    new_dir = os.path.join(target, "part-1-appended")
    old_lines.select("line_no", "line").orderBy("line_no").select("line").write.mode(
        "overwrite"
    ).text(old_dir)
    new_docs.select("url", "content").write.mode("append").option("ignoreNullFields", "false").json(new_dir)
    back = spark.read.schema("url string, content string").json(new_dir)
    n_old = old_lines.count()
    numbered = consecutive_positions(back.withColumn("_g", F.lit(0)), ["_g"], ["url", "content"], "_pos")
    new_rows = numbered.select(
        (F.lit(n_old) + F.col("_pos")).cast("bigint").alias("line_no"), "url", "content"
    )
    old_rows = parse_lines(old_lines).select("line_no", "url", "content")
    return old_rows.unionByName(new_rows)
