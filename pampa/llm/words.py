"""Word splitting shared by the text operators, as built-in column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII letters, digits and any character beyond ASCII are words.
ALNUM_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Anything but ASCII white space belongs to a word.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    # lower() is much faster than translate() and agrees with it on plain ASCII text.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def alnum_words(text: Column) -> Column:
    """The lower-cased alphanumeric words of ``text``; null has none."""
    words = F.array_remove(F.split(ascii_lower(text), ALNUM_SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def count_spaced_words(text: Column) -> Column:
    """How many white-space separated words ``text`` has; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")


def text_key(text: Column) -> Column:
    """A 64-bit key that equal texts share; null and empty text have the same."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
