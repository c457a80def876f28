"""Taking sites out of a corpus when their owners ask, and keeping them out."""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pampa.functions.urls import pattern_filter
from pampa.sources.corpus import parse_lines, write_file_lines

KEPT, WITHDRAWN, UNREADABLE = "kept", "withdrawn", "unreadable"


def selects(patterns: list[str], url: Column | str) -> Column:
    """Whether any of the patterns selects ``url``; a pattern that can't be used is an error."""
    return reduce(or_, (pattern_filter(p, url) for p in patterns), F.lit(False))


def withdraw_sites(lines: DataFrame, patterns: list[str], out_dir: str) -> DataFrame:
    """The corpus without the documents of the sites that ``patterns`` select, as ``path, line_no, line``.

    ``lines`` are the raw lines of all corpus files.  A line stays, byte for byte, if it is a
    JSON object whose url no pattern selects.  Lines without a readable url may hold
    withdrawn text, so they leave the corpus too; blank lines go.  Under ``out_dir`` there are then

    - ``corpus``: a folder per file, named ``path=<file>``, with its remaining lines in order,
    - ``lines``: a table by ``fate``: ``kept`` lines, ``unreadable`` ones to review with their
      reason, and the URLs ``withdrawn``, without their text,
    - ``patterns``: what later builds must skip (see ``allowed_captures``).

    All patterns are checked before anything is written.
    """
    fate = F.when(F.col("url").isNull(), UNREADABLE).when(selects(patterns, "url"), WITHDRAWN).otherwise(KEPT)
    judged = parse_lines(lines).where(~F.col("blank")).withColumn("fate", fate)
    spark, table = lines.sparkSession, os.path.join(out_dir, "lines")
    judged.select("path", "line_no", F.when(F.col("fate") != WITHDRAWN, F.col("line")).alias("line"), "url", "reason", "fate").write.partitionBy(
        "fate").parquet(table)
    spark.createDataFrame([(p,) for p in patterns], "pattern string").coalesce(1).write.parquet(os.path.join(out_dir, "patterns"))
    kept = spark.read.parquet(table).where(F.col("fate") == KEPT).select("path", "line_no", "line")
    write_file_lines(kept, ["line_no"], os.path.join(out_dir, "corpus"))
    return kept


def allowed_captures(index: DataFrame, out_dir: str) -> DataFrame:
    """The captures that a build may use after the withdrawal stored in ``out_dir``."""
    patterns = index.sparkSession.read.parquet(os.path.join(out_dir, "patterns")).collect()
    return index.where(~selects([r["pattern"] for r in patterns], "url"))
