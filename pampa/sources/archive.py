"""Archive byte ranges: fetch, decompress, decode and unwrap WARC records.

An archive file is a table of gzip members ``(filename, offset, member)``;
the file's bytes are its members concatenated in offset order.  Fetching a
capture means reading bytes ``first..last`` of its file.  A range usually
covers exactly one member but may start inside one or span several.

The fetch runs in two phases so that member bytes are read and moved once:

1. *Plan, without the bytes.*  A member ends where the next one of its file
   begins, so the ``filename`` and ``offset`` columns alone say where every member
   lies; only the last of a file is open-ended.  Members and the distinct requested
   ranges are cut into fixed-size byte bins and joined on ``(filename, bin)``.
   A hot file is spread over many bins, and each range meets only the few members
   of its own bins.  The plan says, per range, which members it needs and which
   slice of each.
2. *Bytes.*  Requests whose range lies inside one member (nearly all) are
   joined with the members on an exact key, ``(filename, offset)`` plus the
   row that holds the bytes, so each needed member is shuffled once - or not
   at all when the requests are few enough for Spark to broadcast them.  The
   rare ranges that span several members are assembled from their slices.  A
   range whose slices turn out too short runs past the end of its file.

A member listed twice (identical copies) is read from one row only, the first
by file and row position, so copies never duplicate a capture.

Decompression and strict UTF-8 decoding are the one Python stage (an
Arrow-batched UDF); everything after it is JVM expressions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pampa.functions.slices import in_slices, total_length
from pampa.functions.text import trim_text
from pampa.operators.joins import bounded_broadcast
from pampa.session import ship_package, work_dir

# Byte bins of the planning join.  Small bins keep the number of member and
# range pairs compared per bin low; only metadata rows are multiplied by them.
BIN_BYTES = 1 << 15
# Spark binary values hold less than 2 GiB, so no longer range can be fetched.
MAX_VALUE_BYTES = (1 << 31) - 16
# Stretch of a file whose members are put in order by one task.
STRETCH_BYTES = 1 << 28

OK = "ok"
INVALID_RANGE = "invalid_range"
FETCH_ERROR = "fetch_error"
RANGE_TOO_LONG = "range_too_long"
GZIP_ERROR = "gzip_error"
DECODE_ERROR = "decode_error"
OK_LATIN1 = "ok_latin1"
MALFORMED_RECORD = "malformed_record"
NO_TEXT = "no_text"
TOO_SHORT = "too_short"

# Stages in the order a capture passes them; the first failing one names it.
STATUSES = (
    INVALID_RANGE,
    FETCH_ERROR,
    RANGE_TOO_LONG,
    GZIP_ERROR,
    DECODE_ERROR,
    MALFORMED_RECORD,
    NO_TEXT,
    TOO_SHORT,
    OK,
)

# Columns that name one stored member row: its file and offset, and a 64-bit
# hash of the Parquet file and row that hold its bytes (``_copy``).
_MEMBER_KEY = ["filename", "m_offset", "_copy"]


def member_rows(members: DataFrame) -> DataFrame:
    """Members with ``m_offset`` and ``_copy``, the identity of the row holding the bytes.

    For a Parquet scan the identity hashes the hidden file path and row index,
    so identical copies of a member stay apart until the plan picks one, and
    picking is a plain hash aggregate over longs.  Other inputs (built in
    memory) are deduplicated on ``(filename, offset)`` first.
    """
    try:
        copy = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return members.select(
            "filename", F.col("offset").cast("bigint").alias("m_offset"), "member", copy.alias("_copy")
        )
    except AnalysisException:
        return members.dropDuplicates(["filename", "offset"]).select(
            "filename",
            F.col("offset").cast("bigint").alias("m_offset"),
            "member",
            F.lit(0).cast("bigint").alias("_copy"),
        )


def member_extents(members: DataFrame) -> DataFrame:
    """Where every member lies: ``filename, m_offset, m_end`` and the row that holds its bytes.

    ``m_end`` is null for the last member of a file.  The members' bytes are not
    read.  Jobs that fetch repeatedly from one archive can store this table.
    """
    m = member_rows(members).select("filename", "m_offset", "_copy", F.floor(F.col("m_offset") / STRETCH_BYTES).alias("_at"))
    # Copies are identical, so any one will do: the smallest identity.
    m = m.repartition("filename", "_at").groupBy("filename", "_at", "m_offset").agg(F.min("_copy").alias("_copy"))
    in_stretch = Window.partitionBy("filename", "_at").orderBy("m_offset")
    m = m.withColumn("_next", F.lead("m_offset").over(in_stretch))
    # The last member of a stretch ends where the file's next stretch begins: few rows per file.
    starts = m.groupBy("filename", "_at").agg(F.min("m_offset").alias("_start"))
    starts = starts.withColumn("_start", F.lead("_start").over(Window.partitionBy("filename").orderBy("_at")))
    return m.join(starts, ["filename", "_at"]).select(
        "filename", "m_offset", "_copy", (F.coalesce("_next", "_start") - 1).alias("m_end")
    )


# The bin of the last member of a file, whose end is not known.
_TAIL = -1


def _bins(lo: Column, hi: Column) -> Column:
    return F.sequence(F.floor(lo / BIN_BYTES).cast("bigint"), F.floor(hi / BIN_BYTES).cast("bigint"))


def range_pieces(ranges: DataFrame, extents: DataFrame) -> DataFrame:
    """Member slices of each distinct ``(filename, first, last)`` range of a known file.

    One row per overlapping member: ``_MEMBER_KEY`` plus ``p_start`` (0-based
    start inside the member) and ``p_len``.  Of a range that no value can hold, only
    its last byte is looked up, to tell whether it lies in its file.
    """
    tails = extents.where(F.col("m_end").isNull()).select("filename", F.col("m_offset").alias("tail"))
    r = ranges.select("filename", "first", "last").distinct().join(tails, "filename")
    r = r.withColumn("from", F.when(F.col("last") - F.col("first") < MAX_VALUE_BYTES, F.col("first")).otherwise(F.col("last")))
    none = F.array().cast("array<bigint>")
    before_tail = F.when(F.col("from") < F.col("tail"), _bins(F.col("from"), F.least(F.col("last"), F.col("tail") - 1)))
    in_tail = F.when(F.col("last").between(F.col("tail"), F.try_add("tail", F.lit(MAX_VALUE_BYTES))), F.array(F.lit(_TAIL).cast("bigint")))
    r = r.select("*", F.explode(F.concat(F.coalesce(before_tail, none), F.coalesce(in_tail, none))).alias("bin"))
    whole = F.coalesce(_bins(F.col("m_offset"), F.col("m_end")), F.array(F.lit(_TAIL).cast("bigint")))
    pairs = r.join(extents.select("*", F.explode(whole).alias("bin")), ["filename", "bin"])
    start, end = F.greatest("from", "m_offset"), F.least("last", "m_end")
    # A pair that shares several bins is kept in the first shared one only.
    overlap = (start <= end) & (F.col("bin") == F.floor(start / BIN_BYTES))
    return pairs.where(overlap | (F.col("bin") == _TAIL)).select(
        "filename", "first", "last", "m_offset", "_copy",
        (start - F.col("m_offset")).alias("p_start"), (end - start + 1).alias("p_len"),
    )


def _slice(member: Column, p_start: Column, p_len: Column) -> Column:
    whole = (p_start == 0) & (p_len == F.octet_length(member))
    return F.when(whole, member).otherwise(
        F.substring(member, (p_start + 1).cast("int"), p_len.cast("int"))
    )


def range_fetch(requests: DataFrame, members: DataFrame, extents: DataFrame | None = None) -> DataFrame:
    """Fetch each request's bytes as ``raw``, reporting ``status`` per row.

    ``requests`` carries ``filename``, ``first`` and ``last`` (null when the
    range is invalid) and any other columns, which are passed through.  Every
    request row is kept, repeats included.  ``raw`` is null, and ``status`` says why,
    for ``invalid_range`` rows, ``fetch_error`` rows (no such file, or the range
    runs past its end) and ``range_too_long`` rows (2 GiB or more, which no Spark
    value holds).  ``extents`` is a stored table of :func:`member_extents`.

    The scan of the members is limited to the span of file names that the
    requests need, a condition Parquet pushes into the scan, so a table clustered by
    file is read only there.
    """
    cols = requests.columns
    work_dir(requests.sparkSession)
    extents = extents if extents is not None else member_extents(members).checkpoint()
    pieces = range_pieces(requests.where(F.col("first").isNotNull()), extents)
    piece = F.struct("m_offset", "_copy", "p_start", "p_len")
    plan = pieces.groupBy("filename", "first", "last").agg(F.collect_list(piece).alias("_pieces"))
    # The plan is metadata: computed once into the shared checkpoint folder,
    # then broadcast when its row count is under the bound, so the requests
    # keep their partitioning and the byte work stays spread.
    plan = plan.checkpoint(eager=True)
    needed = plan.agg(F.min("filename").alias("low"), F.max("filename").alias("high")).head()
    req = requests.join(bounded_broadcast(plan), ["filename", "first", "last"], "left")
    several = F.coalesce(F.size("_pieces") > 1, F.lit(False))
    rows = member_rows(members).where(F.col("filename").between(F.lit(needed["low"]), F.lit(needed["high"])))

    # Nearly every range lies inside one member: a left join on that member's
    # key keeps the requests as the streamed side.  Failed rows get an
    # impossible, well-spread key (a negative offset), so they neither match
    # nor pile up in one partition.
    one = F.when(~several, F.get("_pieces", 0))
    no_key = -1 - F.pmod(F.xxhash64(*cols), F.lit(1 << 40))
    keyed = req.where(~several).select(
        *cols,
        F.coalesce(one["m_offset"], no_key).alias("m_offset"),
        F.coalesce(one["_copy"], F.lit(0).cast("bigint")).alias("_copy"),
        one["p_start"].alias("p_start"), one["p_len"].alias("p_len"),
    )
    single = keyed.join(rows, _MEMBER_KEY, "left").select(
        *cols, _slice(F.col("member"), F.col("p_start"), F.col("p_len")).alias("raw")
    )

    # Ranges over several members: slices joined per range, in offset order.
    spanning = req.where(several)
    spans = spanning.select("filename", "first", "last", "_pieces").distinct()
    spans = spans.select("filename", "first", "last", F.inline("_pieces")).join(rows, _MEMBER_KEY)
    spans = spans.groupBy("filename", "first", "last").agg(
        F.array_sort(F.collect_list(F.struct(
            "m_offset", _slice(F.col("member"), F.col("p_start"), F.col("p_len")).alias("b")
        ))).alias("_p")
    )
    joined = F.aggregate("_p", F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["b"]))
    multi = spanning.select(*cols).join(spans, ["filename", "first", "last"], "left").select(*cols, joined.alias("raw"))

    length, got = F.col("last") - F.col("first") + 1, F.octet_length("raw")
    status = (
        F.when(F.col("first").isNull(), F.lit(INVALID_RANGE))
        .when((length > MAX_VALUE_BYTES) & (got == 1), F.lit(RANGE_TOO_LONG))
        .when(got == length, F.lit(OK))
        .otherwise(F.lit(FETCH_ERROR))
    )
    found = single.unionByName(multi).withColumn("status", status)
    return found.withColumn("raw", F.when(F.col("status") == OK, F.col("raw")))


# ------------------------------------------------------------ decompression

_DECODED = T.StructType(
    [T.StructField("record", T.StringType()), T.StructField("status", T.StringType())]
)
_DECODED_ARROW = pa.struct([("record", pa.string()), ("status", pa.string())])


def gunzip_members(data: bytes) -> bytes:
    """Decompress every gzip member in ``data``; raise ``zlib.error`` on bad data."""
    out = []
    while True:
        d = zlib.decompressobj(wbits=31)
        out.append(d.decompress(data))
        if not d.eof:
            raise zlib.error("truncated gzip stream")
        data = d.unused_data
        if not data:
            return b"".join(out)


def _decode_one(raw, latin1: bool):
    if raw is None:
        return None, None
    try:
        data = gunzip_members(bytes(raw))
    except (zlib.error, EOFError, ValueError):
        return None, GZIP_ERROR
    try:
        return data.decode("utf-8"), OK
    except UnicodeDecodeError:
        if latin1:
            return data.decode("latin-1"), OK_LATIN1
        return None, DECODE_ERROR


def _decoder(latin1: bool):
    @F.arrow_udf(_DECODED)
    def decode(raw: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(lambda r: _decode_one(r, latin1), raw, _DECODED_ARROW, total_length)

    return decode


_decode_strict = _decoder(False)
_decode_latin1 = _decoder(True)


def decode_records(fetched: DataFrame, latin1: bool = False) -> DataFrame:
    """Gunzip ``raw`` and decode it as strict UTF-8 into ``record``.

    Earlier failures keep their ``status``.  With ``latin1``, bytes that are
    not UTF-8 are read as ISO-8859-1 and get status ``ok_latin1``.
    """
    ship_package(fetched.sparkSession)
    udf = _decode_latin1 if latin1 else _decode_strict
    df = fetched.withColumn("_dec", F.when(F.col("status") == OK, udf(F.col("raw"))))
    return df.select(
        *[c for c in fetched.columns if c not in ("status", "raw")],
        F.col("_dec.record").alias("record"),
        F.coalesce(F.col("_dec.status"), F.col("status")).alias("status"),
    )


def warc_payload(record: Column | str) -> Column:
    """Everything after the second CRLF CRLF of a record, or null with fewer."""
    r = F.col(record) if isinstance(record, str) else record
    parts = F.split(r, "\r\n\r\n", 3)
    return F.when(F.size(parts) == 3, F.get(parts, 2))


def record_payload(decoded: DataFrame) -> DataFrame:
    """Replace ``record`` with its ``payload``; too few header breaks is ``malformed_record``."""
    ok = F.col("status").isin(OK, OK_LATIN1)
    payload = F.when(ok, warc_payload("record"))
    df = decoded.withColumn("payload", payload)
    status = F.when(ok & F.col("payload").isNull(), F.lit(MALFORMED_RECORD)).otherwise(F.col("status"))
    return df.withColumn("status", status).drop("record")


# ------------------------------------------------------- lost capture indexes

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEAD = T.StructType([T.StructField("head", T.StringType()), T.StructField("problem", T.StringType())])
_HEAD_ARROW = pa.struct([("head", pa.string()), ("problem", pa.string())])


def record_head(record: bytes) -> str:
    """The WARC and HTTP headers of a decompressed record, with LF line ends."""
    breaks = [m for _, m in zip(range(2), _BLANK_LINE.finditer(record))]
    head = record[: breaks[1].start()] if len(breaks) == 2 else record[: breaks[0].end()] if breaks else record
    return head.decode("utf-8", "replace").replace("\r\n", "\n")


def _record_head(member: bytes | None) -> tuple[str | None, str | None]:
    """The headers of a compressed record, or the reason there are none."""
    try:
        return record_head(gunzip_members(bytes(member or b""))), None
    except zlib.error:
        return None, GZIP_ERROR


@F.arrow_udf(_HEAD)
def _record_heads(members: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_slices(_record_head, members, _HEAD_ARROW, total_length)


def _header(block: Column, name: str) -> Column:
    """The first value of a header in a block of header lines, null when it is missing."""
    pattern = rf"(?imd)^{name}[ \t]*:(.*)$"
    return F.when(block.rlike(pattern), trim_text(F.regexp_extract(block, pattern, 1)))


def mime_type(http: Column) -> Column:
    """The media type that a block of HTTP headers declares, in lower case and without parameters."""
    return F.lower(trim_text(F.substring_index(_header(http, "Content-Type"), ";", 1)))


def index_members(members: DataFrame) -> DataFrame:
    """A capture index made from archive members alone: one row per member.

    ``offset`` and ``length`` fetch exactly that member.  ``url``, ``date``,
    ``http_status`` and ``mime`` come from the record's headers; the body is
    never interpreted.  A member that is not complete gzip data has the
    ``problem`` ``gzip_error`` and no header values.
    """
    ship_package(members.sparkSession)
    df = members.select(
        "filename", F.col("offset").cast("bigint"), F.octet_length("member").cast("bigint").alias("length"),
        _record_heads("member").alias("_r"),
    )
    blocks = F.split("_r.head", "\n\n", 2)
    df = df.select("*", F.get(blocks, F.lit(0)).alias("_warc"), F.get(blocks, F.lit(1)).alias("_http"))
    status = F.regexp_extract("_http", r"^[^ \t\n]+[ \t]+([^ \t\n]+)", 1)
    return df.select(
        "filename", "offset", "length",
        _header(F.col("_warc"), "WARC-Target-URI").alias("url"),
        _header(F.col("_warc"), "WARC-Date").alias("date"),
        F.nullif(status, F.lit("")).alias("http_status"),
        mime_type(F.col("_http")).alias("mime"),
        F.col("_r.problem").alias("problem"),
    )
