"""Spelling variants: each word with the frequent word that it is probably a misspelling of.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Instead of comparing words, every word's one-letter edits are looked up in Bloom filters
of the vocabulary, one for each word length.  The filters are broadcast; their size has a fixed
bound, beyond which only more false positives pass.  What passes is joined with the vocabulary, as pairs
of word hashes, and compared letter by letter.

Of each near pair only one word makes the edit: the longer one deletes a letter, and in
words of equal length the greater letter is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampa.llm.hashing import BASE, BASE_INVERSE, mix, power
from pampa.session import ship_package, work_dir

LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
# How much more often than a word the form that stands for it must occur.
RATIO = 10
# Words per 64-bit block of a filter; blocks of all filters together (32 MB); longest word with a filter of its own length.
PER_BLOCK, MOST_BLOCKS, LONGEST = 4, 1 << 22, 63
# Edits that are looked up at once.
EDITS = 1 << 21

_ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
_RUN = re.compile(f"[{LETTERS}]{{{LEAST_LENGTH},}}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"]:
            counts.update(_RUN.findall((text.as_py() or b"").lower().decode()))  # bytes.lower() changes A-Z only
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The letters of the words of each length, a word in a row, in parts that hold about ``EDITS`` edits."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        same = [words[i] for i in np.flatnonzero(lengths == length)]
        step = max(1, EDITS // (int(length) * len(_ALPHABET)))
        for i in range(0, len(same), step):
            letters = np.frombuffer("".join(same[i:i + step]).encode("utf-32-le"), np.uint32)
            yield int(length), letters.reshape(-1, length).astype(np.uint64)


def _ids(sums: np.ndarray, length: int) -> np.ndarray:
    return mix(sums + np.uint64(length))


def _bits(ids: np.ndarray) -> np.ndarray:
    """The four bits of a word in its block."""
    one, six = np.uint64(1), np.uint64(63)
    return one << (ids & six) | one << (ids >> np.uint64(6) & six) | one << (ids >> np.uint64(12) & six) | one << (ids >> np.uint64(18) & six)


class Filters:
    """Where the blocks of each word length lie, and the blocks once they are filled."""

    def __init__(self, words_by_length: dict[int, int]):
        total = sum(words_by_length.values())
        scale = max(PER_BLOCK, total / MOST_BLOCKS)
        self.size = {length: int(n / scale) + 1 for length, n in words_by_length.items()}
        self.first = {length: sum(s for other, s in self.size.items() if other < length) for length in self.size}
        self.blocks: np.ndarray | None = None

    def place(self, ids: np.ndarray, length: int) -> np.ndarray:
        length = min(length, LONGEST)
        return np.uint64(self.first[length]) + ((ids >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32))

    def may_hold(self, ids: np.ndarray, length: int) -> np.ndarray:
        if min(length, LONGEST) not in self.size:
            return np.zeros(ids.shape, bool)
        bits = _bits(ids)
        return self.blocks[self.place(ids, length)] & bits == bits


def _fill(filters: Filters):
    """Word ids with the block and bits that each sets."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, letters in _by_length(batch["word"].to_pylist()):
                ids = _ids((letters * power(BASE, length)).sum(axis=1), length)
                yield pa.RecordBatch.from_arrays([pa.array(filters.place(ids, length).view(np.int64)), pa.array(_bits(ids).view(np.int64))], names=["place", "bits"])

    return fill


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, word, n``."""
    for batch in batches:
        words, ids = batch["word"].to_pylist(), np.zeros(len(batch), np.uint64)
        order = np.argsort([len(w) for w in words], kind="stable")
        at = 0
        for length, letters in _by_length(words):
            ids[order[at:at + len(letters)]] = _ids((letters * power(BASE, length)).sum(axis=1), length)
            at += len(letters)
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), batch["word"], batch["n"]], names=["id", "word", "n"])


def _probe(shared):
    """Pairs ``a, b`` of a word's id and that of an edit which the filters may hold."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            for length, letters in _by_length(batch["word"].to_pylist()):
                powers, inverse = power(BASE, length), np.uint64(BASE_INVERSE)
                sums = np.zeros((len(letters), length + 1), np.uint64)
                np.cumsum(letters * powers, axis=1, out=sums[:, 1:])
                whole = sums[:, -1:]
                own, found = _ids(whole, length), []
                deleted = _ids(sums[:, :-1] + (whole - sums[:, 1:]) * inverse, length - 1)
                row, place = np.nonzero(filters.may_hold(deleted, length - 1))
                found.append((own[row, 0], deleted[row, place]))
                step = max(1, EDITS // (len(letters) * len(_ALPHABET)))
                for i in range(0, length, step):  # only very long words take more than one
                    old = letters[:, i:i + step, None]
                    replaced = _ids(whole[:, :, None] + (_ALPHABET - old) * powers[i:i + step, None], length)
                    row, place, letter = np.nonzero(filters.may_hold(replaced, length) & (_ALPHABET < old))
                    found.append((own[row, 0], replaced[row, place, letter]))
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return probe


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: runs of letters of whole texts, A-Z in lower case, that are long and frequent enough."""
    rows = documents.select(F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two near words of ``words`` (``word, n``), in both directions."""
    spark = words.sparkSession
    words = words.mapInArrow(_identify, "id long, word string, n long").checkpoint()
    lengths = words.groupBy(F.least(F.char_length("word"), F.lit(LONGEST)).alias("length")).count().collect()  # at most LONGEST rows
    filters = Filters({r["length"]: r["count"] for r in lengths})
    filled = words.mapInArrow(_fill(filters), "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks = np.zeros(sum(filters.size.values()) + 1, np.uint64)
    filters.blocks[np.asarray(filled["place"])] = np.asarray(filled["bits"]).view(np.uint64)

    likely = words.mapInArrow(_probe(spark.sparkContext.broadcast(filters)), "a long, b long")
    one = words.select(F.col("id").alias("b"), F.col("word").alias("word2"), F.col("n").alias("n2"))
    other = words.select(F.col("id").alias("a"), F.col("word").alias("word1"), F.col("n").alias("n1"))
    pairs = likely.join(one, "b").join(other, "a").where(F.levenshtein("word1", "word2", 1) == 1)
    pairs = pairs.select("word1", "n1", "word2", "n2").distinct()
    both = F.array(F.struct(F.col("word1").alias("word"), F.col("word2").alias("near"), F.col("n2").alias("near_n")),
                   F.struct(F.col("word2").alias("word"), F.col("word1").alias("near"), F.col("n1").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``forms`` (``word, form``) leads when forms are followed to the last.

    Every form is ``RATIO`` times more frequent than its word, so the ways are short; each round halves them.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of ``count_words``.

    ``n`` counts the word and ``n_near`` its near words.  ``form`` is the most frequent of
    these (ties: the first in code-point order) if it occurs at least ``RATIO`` times as often,
    else null; ``form_n`` is its count.  ``root`` is the last of the forms that follow, or the word
    itself.  Null and empty texts have no words; rows count whatever their ``doc_id``, repeated
    rows too.  Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    work_dir(documents.sparkSession)
    words = count_words(documents).checkpoint()
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_best"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("_best.col1") >= RATIO * F.col("n"), F.struct(F.col("_best.near").alias("form"), (-F.col("_best.col1")).alias("form_n"))).alias("_form"))
    found = found.select("word", "_form.form", "n", "n_near", "_form.form_n").checkpoint()
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
