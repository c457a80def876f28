"""Formatting conversations with typed content parts for chat training.

Each message holds an ordered list of parts: text, or an image, audio clip or
document.  Every part is visited once, by its kind: text is escaped and kept,
and an attachment leaves a placeholder while its reference and the number of
tokens it expands to go to the conversation's attachment list.  The messages of
a conversation become one string in the template

    <|im_start|>{role}
    {content}<|im_end|>

The template's own control strings can't be forged by a message: between ``<``
and ``|`` of any text one backslash is added, which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; reversed by ``unescape``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """The content of a plain text message: a single text part (null counts as empty)."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("units"),
    ))


def _content(parts: Column) -> Column:
    """What the parts leave in the message: placeholders, and between them the text, escaped.

    Neighbouring text parts are escaped as one text, so that they can't make up a control string together.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        attached = F.struct(placeholder.alias("done"), F.lit("").alias("text"))
        more = F.struct(so_far["done"].alias("done"), F.concat(so_far["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))
        return F.when(part["kind"].isin(*TOKENS_PER_UNIT), attached).otherwise(more)

    return F.aggregate(parts, start, visit, lambda end: F.concat(end["done"], escape(end["text"])))


def _attachment(part: Column, tokens_per_unit: dict[str, int]) -> Column:
    rate = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in tokens_per_unit.items()])
    tokens = (F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * rate).cast("bigint")
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.alias("tokens"))


def format_conversations(messages: DataFrame, tokens_per_unit: dict[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation: the formatted text, its loss mask and its attachments.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    ``struct<kind, text, uri, units>``; other columns are ignored.  Returns

    - ``conv_id``; messages without one form a conversation of their own,
    - ``formatted``, the messages ordered by turn (null first; ties by role, then content),
    - ``loss_spans``, ``struct<start, length>`` in characters from 1: the assistant's contents,
    - ``attachments``, ``struct<kind, uri, tokens>`` in the order of their placeholders,
    - ``attachment_tokens``, the sum of their expanded tokens.

    A null role, list of parts or text counts as empty.  A part of an unknown kind
    is treated as text, an attachment without units as one unit.  Repeated
    messages are all kept.  An empty table gives no rows.
    """
    parts = F.filter(F.col("parts"), lambda p: p.isNotNull())
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEWLINE)
    rows = messages.select(
        "conv_id", "turn", F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("trained"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        F.coalesce(_content(parts), F.lit("")).alias("content"),
        F.coalesce(
            F.transform(F.filter(parts, lambda p: p["kind"].isin(*tokens_per_unit)),
                        lambda p: _attachment(p, tokens_per_unit)),
            F.array().cast("array<struct<kind:string,uri:string,tokens:bigint>>"),
        ).alias("attached"),
    )
    piece = F.concat("head", "content", F.lit(END + "\n"))
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length(piece)).over(before), F.lit(0)))
    span = F.struct((F.col("at") + F.length("head") + 1).cast("int").alias("start"),
                    F.length("content").alias("length"))
    turn = F.struct("at", piece.alias("piece"), F.when(F.col("trained"), span).alias("span"), "attached")
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, x: a + x))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation: an array of ``struct<role, text>``, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        size = F.length(piece) - F.length(role) - 1 - len(END + "\n")
        return F.struct(
            unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
            unescape(F.substring(piece, F.length(role) + 2, size)).alias("text"),
        )

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, read back from the formatted text."""
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
