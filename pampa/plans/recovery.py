"""Winning back documents: pages that strict reading rejects, and corpus files with broken lines."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pampa.functions.slices import in_slices, total_length
from pampa.operators.outcomes import capture_outcomes, fetch_captures, with_clean_text, with_main_text
from pampa.operators.selection import match_pattern, skip_stored
from pampa.plans.corpus_build import DEFAULT_PATTERN, with_written_urls, write_outcomes
from pampa.plans.corpus_release import json_line, latest_good_captures
from pampa.session import ship_package
from pampa.sources.archive import DECODE_ERROR, MALFORMED_RECORD, OK, gunzip_members, mime_type, record_head
from pampa.sources.corpus import NOT_JSON, is_blank, merge_inputs, parse_lines, write_file_lines
from pampa.sources.index import checked_catalog, with_rank

_EMPTY_LINE = re.compile(rb"^\r?\n", re.M)
_RECORD = T.StructType([T.StructField("head", T.StringType()), T.StructField("body", T.StringType())])
_RECORD_ARROW = pa.struct([("head", pa.string()), ("body", pa.string())])


def read_tolerantly(raw: bytes) -> tuple[str, str | None]:
    """The headers of a compressed record and its body, null when the record has fewer than two empty lines.

    Header lines may end in CRLF or LF.  The body is UTF-8 if it is valid as such, else Latin-1.
    """
    record = gunzip_members(raw)
    ends = [m.end() for _, m in zip(range(2), _EMPTY_LINE.finditer(record))]
    if len(ends) < 2:
        return record_head(record), None
    body = record[ends[1]:]
    try:
        return record_head(record), body.decode("utf-8")
    except UnicodeDecodeError:
        return record_head(record), body.decode("latin-1")


@F.arrow_udf(_RECORD)
def _read_tolerantly(raw: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_slices(lambda r: (None, None) if r is None else read_tolerantly(r), raw, _RECORD_ARROW, total_length)


def recover_lost_pages(index: DataFrame, catalog: DataFrame, members: DataFrame | str, stored_lines: DataFrame,
                       run_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Pages that strict builds lose for good, such as older ones in Latin-1, read once more and added to a corpus.

    A URL is lost if the pattern selects it, it is stored neither in ``stored_lines`` nor in
    ``run_dir/corpus``, and no capture of it passes a strict build.  Its captures from catalog crawls
    that failed as ``decode_error`` or ``malformed_record`` are read by :func:`read_tolerantly`, if
    they are declared as HTML: Latin-1 would turn the bytes of any image into text.

    Per URL the first capture in catalog and listing order that now yields text is appended to
    ``run_dir/corpus`` as a JSON line.  ``run_dir/second_reading`` has every capture read again with the
    ``reason`` it was lost for and its ``status`` now.  Returns ``url, crawl_id, seq, content, reason``.
    """
    spark = index.sparkSession
    ship_package(spark)
    pending = skip_stored(match_pattern(index, pattern), with_written_urls(stored_lines, run_dir))
    strict = capture_outcomes(pending, members, ["crawl_id", "seq", "url", "filename", "offset", "length"])
    strict = write_outcomes(strict.drop("text"), run_dir)
    lost = skip_stored(strict.where(F.col("status").isin(DECODE_ERROR, MALFORMED_RECORD)), strict.where(F.col("status") == OK))
    lost = with_rank(lost.withColumnRenamed("status", "reason"), checked_catalog(catalog), "inner")

    keep = ["crawl_id", "crawl_rank", "seq", "url", "reason"]
    read = fetch_captures(lost, members, keep).withColumn("_r", _read_tolerantly("raw"))
    is_html = F.coalesce(mime_type(F.get(F.split("_r.head", "\n\n", 2), F.lit(1))) == "text/html", F.lit(False))
    status = F.when(F.col("status") != OK, F.col("status")).when(~is_html, F.col("reason")).when(
        F.col("_r.body").isNull(), MALFORMED_RECORD).otherwise(OK)
    payloads = read.select(*keep, F.col("_r.body").alias("payload"), status.alias("status"))
    again = with_clean_text(with_main_text(payloads)).select(*keep, "status", "text")
    again = write_outcomes(again, os.path.join(run_dir, "second_reading"))
    first = again.where(F.col("status") == OK).groupBy("url").agg(
        F.min(F.struct("crawl_rank", "seq", "crawl_id", "text", "reason")).alias("_w"))
    # Written before the corpus, so that the rows returned are those appended.
    pages = write_outcomes(first.select("url", "_w.crawl_id", "_w.seq", F.col("_w.text").alias("content"), "_w.reason"),
                           os.path.join(run_dir, "recovered"))
    pages.select("url", "content").write.mode("append").json(os.path.join(run_dir, "corpus"))
    return pages


# ------------------------------------------------------------ broken corpus lines

NO_URL, KNOWN, KEPT, FETCHED, LOST = "no_url", "known", "kept", "fetched", "lost"
# Every document starts like this, and no JSON string can contain it.
_START = r'\{"url":'
_CUT_URL = "(?s)^" + _START + r'[ \t\r\n]*("[^"\\]*+(?:\\.[^"\\]*+)*+")'


def line_pieces(lines: DataFrame) -> DataFrame:
    """Lines cut before every document start into pieces: ``path, line_no, part, line, url, content, ok``.

    ``part`` numbers a line's pieces that aren't blank.  ``ok`` marks whole documents; a cut one
    still has its ``url`` if that is complete.
    """
    parts = F.filter(F.split("line", f"(?={_START})"), lambda p: ~is_blank(p))
    parsed = parse_lines(lines.select("path", "line_no", F.posexplode(parts).alias("part", "line")))
    cut_url = F.variant_get(F.try_parse_json(F.regexp_extract("line", _CUT_URL, 1)), "$", "string")
    url = F.when(F.col("ok"), F.col("url")).otherwise(cut_url)
    return parsed.select("path", "line_no", "part", "line", url.alias("url"), "content", "ok")


def repair_corpus(lines: DataFrame, index: DataFrame, members: DataFrame | str, out_dir: str) -> DataFrame:
    """Mend corpus files that stopped writers left with cut-off lines and with lines glued to them.

    Each line that is no JSON is cut into pieces (:func:`line_pieces`).  The first status that fits a piece
    tells what becomes of it: ``no_url``; ``known``, if an intact line has its URL; ``kept``, if it
    is a whole document; ``fetched``, if its URL's latest good capture gives its text again; ``lost``.

    ``out_dir/corpus`` has a folder per file, named ``path=<file>``: its intact lines byte for byte, and in the place
    of broken ones the recovered documents, each URL once, kept ones before fetched ones.
    ``out_dir/set_aside`` has the lines and pieces that no corpus can use, with their ``reason``.  Only
    files that a merge reads are mended.  Returns ``path, line_no, part, url, status, content``.
    """
    spark = lines.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(out_dir, name))
        return spark.read.parquet(os.path.join(out_dir, name))

    parsed = parse_lines(merge_inputs(lines)).where(~F.col("blank"))
    judged = stored(parsed.select("path", "line_no", "line", "url", "reason"), "lines")
    intact = judged.where(F.col("url").isNotNull())
    known = intact.select("url").distinct().withColumn("known", F.lit(True))
    pieces = line_pieces(judged.where(F.col("reason") == NOT_JSON)).join(known, "url", "left")
    status = F.when(F.col("url").isNull(), NO_URL).when(F.col("known"), KNOWN).when(F.col("ok"), KEPT)
    pieces = stored(pieces.withColumn("status", status).drop("known", "ok"), "pieces")

    cut = pieces.where(F.col("status").isNull()).select("url")
    fetched = latest_good_captures(index, members, cut, out_dir).select("url", "text")
    # Only cut pieces are joined with page text.
    again = pieces.where(F.col("status").isNull()).join(fetched, "url", "left").select(
        "path", "line_no", "part", "line", "url", F.col("text").alias("content"),
        F.when(F.col("text").isNull(), LOST).otherwise(FETCHED).alias("status"))
    settled = pieces.where(F.col("status").isNotNull()).withColumn("content", F.when(F.col("status") == KEPT, F.col("content")))
    result = stored(settled.unionByName(again), "repairs")

    found = result.where(F.col("status").isin(KEPT, FETCHED))
    place = ["path", "line_no", "part"]
    best = found.groupBy("url").agg(F.min(F.struct((F.col("status") != KEPT).alias("late"), *place)).alias("b")).select("b.*")
    recovered = found.join(best, place, "left_semi").select(
        *place, F.when(F.col("status") == KEPT, F.col("line")).otherwise(json_line()).alias("line"))
    whole = intact.select("path", "line_no", F.lit(0).alias("part"), "line")
    write_file_lines(whole.unionByName(recovered), ["line_no", "part"], os.path.join(out_dir, "corpus"))

    useless = result.where(F.col("status").isin(NO_URL, LOST)).select(*place, "line", F.col("status").alias("reason"))
    other = judged.where(F.col("url").isNull() & (F.col("reason") != NOT_JSON))
    useless.unionByName(other.select("path", "line_no", F.lit(0).alias("part"), "line", "reason")).write.parquet(
        os.path.join(out_dir, "set_aside"))
    return result.select(*place, "url", "status", "content")
