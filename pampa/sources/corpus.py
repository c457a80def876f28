"""Stored corpus lines: parsing, scanning, quarantine and the stored-URL set.

A corpus is a set of JSON-lines files of ``{"url", "content"}`` objects.  It
is read here as a table of raw lines ``(path, line_no, line)`` so that file
order is data: the first line of a URL is the one with the smallest
``(path, line_no)``, paths compared by code point (UTF-8 byte order).

A line is *blank* when it is empty or only white space, *usable* when it
is one JSON object, of any length, whose ``url`` is a string.  Of a repeated key
the last value counts.  Other lines are set aside with a reason instead of
failing a merge, and never empty the stored-URL set.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from pampa.functions.text import WS_CLASS
from pampa.operators.joins import bounded_broadcast
from pampa.session import qualified

# Merge inputs: files directly under corpus/ named *.jsonl (case-sensitive).
MERGE_INPUT_RE = r"^corpus/[^/]*\.jsonl$"
# Shard files: crawl_data_{crawl}_{worker}.jsonl, split at the last "_".
SHARD_NAME_RE = r"^crawl_data_(.+)_([0-9]+)\.jsonl$"

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_URL = "no_url"


def is_blank(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.coalesce(c.rlike("^" + WS_CLASS + "*$"), F.lit(True))


# Spark's own limit on the length of a string.
_JSON_OPTIONS = {"maxStringLen": str((1 << 31) - 1), "allowNonNumericNumbers": "false"}
# Field texts up to this length have their type read from a variant, which can't hold much longer ones.
_SHORT_FIELD = 1_000_000


def _sealed(line: Column) -> tuple[Column, Column]:
    """``line`` as the first item of a JSON array whose second holds the line's hash, and that hash.

    Parsers stop after the first value of a text.  If the second item is the
    hash, the line was one JSON value with nothing after it.
    """
    seal = F.xxhash64(line).cast("string")
    return F.concat(F.lit("["), line, F.lit(',{"seal":"'), seal, F.lit('"}]')), seal


def _slow_is_json(line: Column, is_object: Column) -> Column:
    """Whether a line that no variant can hold is one JSON value; an object's fields are skipped, not copied."""
    sealed, seal = _sealed(line)
    after_object = F.get(F.from_json(sealed, "array<struct<seal:string>>", _JSON_OPTIONS), F.lit(1))["seal"]
    after_other = F.get(F.from_json(sealed, "array<string>", _JSON_OPTIONS), F.lit(1))
    return F.when(is_object, after_object == seal).otherwise(after_other.contains(seal))


def _slow_string_field(line: Column, name: str) -> Column:
    """A string field of a JSON object that no variant can hold: very long, or with a repeated key."""
    def as_type(kind: str) -> Column:
        return F.from_json(line, f"{name} {kind}", _JSON_OPTIONS)[name]

    text = as_type("string")
    short_string = F.schema_of_variant(as_type("variant")) == "STRING"
    # A text this long is no number or truth value, so it is a string unless it is an array or object.
    long_string = as_type("array<string>").isNull() & as_type("map<string,string>").isNull()
    return F.when(F.when(F.char_length(text) <= _SHORT_FIELD, short_string).otherwise(long_string), text)


def _string_field(v: Column, line: Column, name: str) -> Column:
    """The field of an object ``line`` if it is a string; ``v`` is the line's variant, if it has one."""
    field = F.variant_get(v, f"$.{name}", "variant")
    quick = F.when(F.schema_of_variant(field) == "STRING", F.variant_get(v, f"$.{name}", "string"))
    return F.when(v.isNotNull(), quick).otherwise(_slow_string_field(line, name))


def content_of(line: Column | str) -> Column:
    """The ``content`` field of a line that is a JSON object, null unless it is a string."""
    c = F.col(line) if isinstance(line, str) else line
    return _string_field(F.try_parse_json(c), c, "content")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``url``, ``content``, ``ok`` (a JSON object) and ``reason`` to raw lines.

    ``reason`` is null for usable lines and blank lines (see ``blank``).
    """
    line, v = F.col(line_col), F.col("_v")
    sealed, seal = _sealed(line)
    df = lines.select("*", F.try_parse_json(sealed).alias("_v"), is_blank(line_col).alias("blank"))
    whole = F.variant_get(v, "$[1].seal", "string") == seal
    df = df.select(*lines.columns, "blank", F.when(whole, F.variant_get(v, "$[0]", "variant")).alias("_v"))
    # Only lines that no variant holds are parsed a second time.
    is_object = line.rlike(r"^[ \t\r\n]*\{")
    slow = F.coalesce(_slow_is_json(line, is_object), F.lit(False))
    df = df.select("*", F.when(v.isNotNull(), True).when(F.col("blank"), False).otherwise(slow).alias("_valid"))
    df = df.select("*", (F.col("_valid") & is_object).alias("ok"))
    df = df.select(
        *lines.columns,
        F.when(F.col("ok"), _string_field(v, line, "url")).alias("url"),
        F.when(F.col("ok"), _string_field(v, line, "content")).alias("content"),
        F.coalesce("ok", F.lit(False)).alias("ok"),
        (~F.col("_valid")).alias("_bad_json"),
        "blank",
    )
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(F.col("_bad_json"), F.lit(NOT_JSON))
        .when(~F.col("ok"), F.lit(NOT_OBJECT))
        .when(F.col("url").isNull(), F.lit(NO_URL))
    )
    return df.withColumn("reason", reason).drop("_bad_json")


def merge_inputs(lines: DataFrame) -> DataFrame:
    """Lines of the files a merge reads: ``corpus/*.jsonl``, not recursive."""
    return lines.where(F.col("path").rlike(MERGE_INPUT_RE))


def corpus_scan(lines: DataFrame) -> DataFrame:
    """One parsed row per non-blank line of the merge input files."""
    df = parse_lines(merge_inputs(lines)).where(~F.col("blank"))
    return df.select("path", "line_no", "url", "content", "line", "ok")


def corpus_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank merge input lines that a merge cannot use, with the reason."""
    df = parse_lines(merge_inputs(lines)).where(F.col("reason").isNotNull())
    return df.select("path", "line_no", "line", "reason")


def stored_url_lines(lines: DataFrame) -> DataFrame:
    """The ``url`` of every line, in any file, that is a JSON object with a string url."""
    return parse_lines(lines).where(F.col("url").isNotNull()).select("url")


def stored_urls(lines: DataFrame) -> DataFrame:
    """Distinct stored URLs with the number of lines carrying each."""
    return stored_url_lines(lines).groupBy("url").agg(F.count("*").alias("n_lines"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per corpus file: whether a merge reads it, and its lines by kind.

    ``lines`` counts every line, ``blank`` the empty or white-space ones,
    ``usable`` JSON objects with a string url, ``set_aside`` the rest, and
    ``urls`` the distinct urls of usable lines.  Counting is a partial
    aggregate, and distinct urls are counted per (file, url) first, so a file
    holding most of a corpus is still spread over many tasks.
    """
    usable = F.col("url").isNotNull() & ~F.col("blank")
    return parse_lines(lines).groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("set_aside"),
        F.count_distinct(F.when(usable, F.col("url"))).alias("urls"),
    ).select(
        "path", F.col("path").rlike(MERGE_INPUT_RE).alias("merge_input"),
        "lines", "blank", "usable", "set_aside", "urls",
    )


def union_shards(lines: DataFrame) -> DataFrame:
    """Every non-blank line of every file, with crawl and shard from the file name."""
    df = parse_lines(lines).where(~F.col("blank"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    crawl = F.regexp_extract(name, SHARD_NAME_RE, 1)
    shard = F.regexp_extract(name, SHARD_NAME_RE, 2)
    return df.select(
        "path",
        "line_no",
        "url",
        "content",
        F.when(crawl != "", crawl).alias("crawl_id"),
        F.when(shard != "", shard.try_cast("int")).alias("shard"),
    )


# ------------------------------------------------------------ files on disk


def read_corpus_files(spark: SparkSession, paths: list[str] | str, glob: str = "*.jsonl",
                      root: str | None = None) -> DataFrame:
    """Read JSON-lines files into ``(path, line_no, line)`` rows.

    Lines are split at ``\\n`` only and kept byte for byte.  Files are read in
    ordinary splits, so large files are spread over many tasks; a line's
    position is its index within its split plus the number of lines in the
    file's earlier splits, computed from one small per-split count table.
    ``path`` is made relative to ``root`` when given.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    if root is not None:
        prefix = qualified(spark, root).rstrip("/") + "/"
        raw = raw.withColumn("path", F.regexp_replace("path", "^" + re.escape(prefix), ""))
    raw = raw.checkpoint(eager=True)
    splits = raw.groupBy("path", "_block").agg(F.count("*").alias("_n"), F.min("_row").alias("_row0"))
    w = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per file split: bounded by the number of input splits.
    df = raw.join(bounded_broadcast(splits), ["path", "_block"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_row0")).cast("bigint")
    return df.select("path", line_no.alias("line_no"), "line")


def write_file_lines(lines: DataFrame, order: list[str], folder: str) -> None:
    """Write each file's lines verbatim, in the order of the columns ``order``, into a folder ``path=<file>`` of its own.

    Ranges of lines, not whole files, go to a task; the names of a folder's parts keep their order.
    """
    ordered = lines.repartitionByRange("path", *order).sortWithinPartitions("path", *order)
    ordered.select("path", "line").write.partitionBy("path").text(folder)
