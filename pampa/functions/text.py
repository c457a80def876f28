"""Corpus text cleaning as Spark Column expressions.

The cleaning chain has seven steps applied in a fixed order, followed by a
length gate.  The order has visible effects (white space collapses before
entities are blanked, so ``a &amp; b`` keeps three spaces) and is part of the
corpus format, so it must not be reordered.

All steps are JVM regular expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: the 29 code points that
# collapse_whitespace and trim_text treat as blank.  Never use \s, whose
# meaning differs between engines.
WS_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters one by one.
WS_CHARS = "".join(
    chr(c) for c in (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

# Zero-width space, non-joiner, joiner and the byte-order mark.
ZERO_WIDTH_CLASS = r"[\x{200B}-\x{200D}\x{FEFF}]"

# Cleaned text must be longer than this many code points to enter the corpus.
MIN_CHARS = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once, bound as a lambda variable.

    A column expression used several times is otherwise inlined and evaluated
    at each use; for a page-wide regular expression that repeats the work.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def replace_before_last(c: Column | str, end: str, pattern: str, replacement: str) -> Column:
    """``regexp_replace`` for a pattern whose every match ends with ``end``.

    No match can lie after the last ``end``, so only the text up to it is
    searched and the rest is appended unchanged; text without ``end`` is
    returned as it is.  The result equals a plain ``regexp_replace``, but a
    long tail full of ``<`` with no closing marker is no longer rescanned
    from every ``<``, which made the plain form quadratic in the text length.
    """
    def cut(x: Column) -> Column:
        tail = F.substring_index(x, end, -1)
        head = F.substring(x, F.lit(1), F.char_length(x) - F.char_length(tail))
        return F.when(F.instr(x, end) == 0, x).otherwise(
            F.concat(F.regexp_replace(head, pattern, replacement), tail)
        )

    return let(_col(c), cut)


def strip_scripts(c: Column | str) -> Column:
    """Delete ``<script...>...</script>`` spans (lower case only, shortest match)."""
    return replace_before_last(c, "</script>", r"(?s)<script[^>]*>.*?</script>", "")


def strip_styles(c: Column | str) -> Column:
    """Delete ``<style...>...</style>`` spans (lower case only, shortest match)."""
    return replace_before_last(c, "</style>", r"(?s)<style[^>]*>.*?</style>", "")


def strip_tags(c: Column | str) -> Column:
    """Replace each ``<`` + one or more non-``>`` characters + ``>`` with one space."""
    return replace_before_last(c, ">", r"<[^>]+>", " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each maximal run of white space with a single U+0020."""
    return F.regexp_replace(_col(c), WS_CLASS + "+", " ")


def blank_entities(c: Column | str) -> Column:
    """Replace each ``&name;`` / ``&#123;`` entity with one space, undecoded."""
    return F.regexp_replace(_col(c), r"&[#0-9A-Za-z]+;", " ")


def strip_zero_width(c: Column | str) -> Column:
    """Delete zero-width characters and byte-order marks."""
    return F.regexp_replace(_col(c), ZERO_WIDTH_CLASS, "")


def trim_text(c: Column | str) -> Column:
    """Trim white space (the WS_CLASS set) from both ends."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_steps(c: Column | str) -> Column:
    """The seven cleaning steps, in corpus order, without the length gate."""
    x = _col(c)
    for step in (
        strip_scripts,
        strip_styles,
        strip_tags,
        collapse_whitespace,
        blank_entities,
        strip_zero_width,
        trim_text,
    ):
        x = step(x)
    return x


def long_enough(c: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """True when the text has more than ``min_chars`` Unicode code points.

    Spark's ``char_length`` counts code points, not bytes or UTF-16 units.
    """
    return F.coalesce(F.char_length(_col(c)) > min_chars, F.lit(False))


def not_empty(c: Column | str) -> Column:
    """True when text is neither null nor the empty string."""
    return F.coalesce(F.char_length(_col(c)) > 0, F.lit(False))


def clean_text(c: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """Cleaned text, or null when it does not pass the length gate."""
    cleaned = clean_steps(c)
    return F.when(long_enough(cleaned, min_chars), cleaned)


def materialize(df, name: str, expr: Column):
    """Add ``expr`` as column ``name`` behind an optimizer barrier.

    Catalyst inlines a projected expression into every later reference, so a
    filter on the cleaned text would repeat the whole regular expression
    chain.  Wrapping the value in ``explode(array(...))`` makes it a generator
    output that later expressions reference instead of recompute.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
