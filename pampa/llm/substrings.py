"""Removing passages that repeat across documents, by words or by bytes."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.llm.hashing import mix
from pampa.llm.repeats import Symbols, remove_repeats
from pampa.llm.textarrays import SPACED, text_bytes, word_hashes
from pampa.session import read_table

WORDS, BYTES = 20, 50
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def _spaced_words(table: pa.Table) -> Symbols:
    hashes, ends, _, _ = word_hashes(*text_bytes(table["text"]), SPACED)
    return Symbols(hashes, ends, np.arange(len(hashes)))


def _bytes(table: pa.Table) -> Symbols:
    values, ends = text_bytes(table["text"])
    ids = table["doc_id"].to_pylist()
    number = np.cumsum([i > 0 and ids[i] != ids[i - 1] for i in range(len(ids))])
    return Symbols(_BYTE_HASHES[values], ends, np.repeat(number, np.diff(ends, prepend=0)))


def _kept_words(table: pa.Table, removed: np.ndarray) -> pa.Table:
    texts, sizes, gone, at = [], [], [], 0
    for text in table["text"].to_pylist():
        words = text.encode().split()
        out = removed[at:at + len(words)]
        at += len(words)
        sizes.append(len(words))
        gone.append(int(out.sum()))
        texts.append(b" ".join(compress(words, ~out) if gone[-1] else words).decode())
    return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                     "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(texts, pa.string())})


def _kept_bytes(table: pa.Table, removed: np.ndarray) -> pa.Table:
    values, ends = text_bytes(table["text"])
    kept, sizes, gone, spans, at = [], [], [], [], 0
    for end in ends:
        out = removed[at:end]
        sizes.append(len(out))
        gone.append(int(out.sum()))
        spans.append(int(np.count_nonzero(out[1:] & ~out[:-1]) + out[0]) if gone[-1] else 0)
        kept.append(values[at:end][~out].tobytes() if gone[-1] else values[at:end].tobytes())
        at = end
    return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeated_words(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: texts without word runs that stand earlier too.

    A word goes if it lies in a run of ``words`` white-space separated words that
    also starts earlier: in a document with a smaller ``doc_id``, or before in the
    same one.  ``kept`` has the other words, joined by single spaces.

    All runs are judged on the input.  Null texts count as empty.  A missing
    ``doc_id`` is smaller than all others; rows that share one count as one
    document, in the order of their texts.  Other columns are ignored.
    """
    return remove_repeats(documents, words, words // 2, _spaced_words, _kept_words,
                          "doc_id long, n_words long, n_removed long, kept string")


def remove_repeated_bytes(documents: DataFrame, length: int = BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without byte strings of earlier documents.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that
    also stands in a document with a smaller ``doc_id``.  ``n_spans`` counts the
    maximal runs removed.  ``kept`` is binary, as a cut can split a character.

    All strings are judged on the input.  Null texts count as empty.  A missing
    ``doc_id`` is smaller than all others; rows that share one don't affect each
    other.  Other columns are ignored.
    """
    return remove_repeats(documents, length, length // 2, _bytes, _kept_bytes,
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: words removed as repeated passages, and a digest of the rest."""
    kept = remove_repeated_words(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: bytes removed as repeated strings, and a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
