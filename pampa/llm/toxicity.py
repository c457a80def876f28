"""Scoring documents for toxicity with a recurrent network over words and characters.

Each word enters the network as three numbers: how much more often the word, and
on average and at most its three-letter groups, occur in toxic than in other
labelled documents.  The
network reads every window of ``WINDOW`` words, half a window apart, over the
whole text; the document's score is that of its worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.llm.recurrent import Weights, score_windows, train
from pampa.llm.textarrays import text_bytes, word_hashes
from pampa.session import read_table, ship_package

WINDOW = 32
# Labelled documents to learn from, at most, of each label.
MAX_LABELLED = 2500
# Labelled documents that a word must occur in to be known.
MIN_TEXTS = 3
ROUNDS = 2
GROUPS, INPUTS = 1 << 18, 3
# Text that is scored at once, about.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Model:
    """Word and letter-group odds, and the network's weights."""

    words: np.ndarray  # sorted hashes
    word_odds: np.ndarray
    group_odds: np.ndarray
    weights: Weights


def _cuts(texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Where to cut texts, so that about ``SLICE_BYTES`` of them lie between two cuts."""
    filled = np.cumsum([len(t) for t in texts.to_pylist()]) // SLICE_BYTES
    return np.append(np.flatnonzero(np.diff(filled, prepend=-1)), len(texts))


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, each word's index in them, word counts by text end, and letter groups of distinct words.

    Groups are pairs of (word index, group) rows.
    """
    values, ends = text_bytes(texts)
    values = _LOWER[values]
    hashes, word_ends, first, size = word_hashes(values, ends, _ALNUM)
    distinct, at, index = np.unique(hashes, return_index=True, return_inverse=True)
    count = np.maximum(size[at] - 2, 1)
    word = np.repeat(np.arange(len(distinct)), count)
    place = np.repeat(first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
    padded = np.concatenate([values, np.zeros(2, np.uint8)]).astype(np.uint32)
    short = size[at][word]  # words of one or two bytes are a group by themselves
    group = (padded[place] * 65599 + padded[place + 1] * (short > 1) * 8191 + padded[place + 2] * (short > 2) * 127) % GROUPS
    return distinct, index, word_ends, np.stack([word, group.astype(np.int64)])


def _all_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``_words`` returns, read in slices, since the letters of many texts take far more memory than their words."""
    cuts = _cuts(texts)
    parts = [_words(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    distinct, first, place = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
    new = np.zeros(len(place), bool)
    new[first] = True
    indexes, ends, groups, at, before = [], [], [], 0, 0
    for words, index, word_ends, (word, group) in parts:
        indexes.append(place[at + index])
        ends.append(before + word_ends)
        groups.append(np.stack([place[at + word], group])[:, new[at + word]])
        at, before = at + len(words), before + len(index)
    groups = np.concatenate(groups, axis=1)
    return distinct, np.concatenate(indexes), np.concatenate(ends), groups[:, np.argsort(groups[0], kind="stable")]


def _vectors(model: Model, distinct: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The network's input for each distinct word."""
    out = np.zeros((len(distinct), INPUTS), np.float32)
    if len(distinct) and len(model.words):
        at = np.minimum(np.searchsorted(model.words, distinct), len(model.words) - 1)
        known = model.words[at] == distinct
        out[known, 0] = model.word_odds[at[known]]
    if len(distinct):
        odds = model.group_odds[groups[1]]
        starts = np.flatnonzero(np.diff(groups[0], prepend=-1))
        out[:, 1] = np.add.reduceat(odds, starts) / np.diff(starts, append=len(odds))
        out[:, 2] = np.maximum.reduceat(odds, starts)
    return out


def _windows(word_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places (time, window), which of them are real, and each window's text.  Every text has a window."""
    sizes = np.diff(word_ends, prepend=0)
    count = np.maximum(np.ceil((sizes - WINDOW) / (WINDOW // 2)).astype(np.int64), 0) + 1
    text = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    places = (word_ends - sizes)[text] + step * (WINDOW // 2) + np.arange(WINDOW)[:, None]
    real = places < word_ends[text]
    return np.where(real, places, word_ends[-1] if len(word_ends) else 0), real, text


def _odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds of occurring in toxic rather than clean text: 0 for what is unseen, near it for what is rare."""
    share = n_toxic / (n_toxic + n_clean)
    return (np.log((toxic + 4 * share) / n_toxic) - np.log((clean + 4 * (1 - share)) / n_clean)).astype(np.float32)


def _highest(value: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The window of the highest value in each text."""
    order = np.lexsort([-value, text])
    return order[np.flatnonzero(np.diff(text[order], prepend=-1))]


def fit(texts: pa.ChunkedArray, label: np.ndarray) -> Model:
    """A model learned from labelled texts, which hold both labels."""
    distinct, index, ends, groups = _all_words(texts)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    n_toxic, n_clean = int(label.sum()), int((1 - label).sum())

    # In how many toxic and clean texts each word occurs.
    pairs = np.unique(index.astype(np.int64) * len(ends) + text)
    by_word = np.stack([np.bincount(pairs[label[pairs % len(ends)] == v] // len(ends), minlength=len(distinct)) for v in (1, 0)])
    often = by_word.sum(axis=0) >= MIN_TEXTS
    word_odds = _odds(*by_word, n_toxic, n_clean)
    totals = np.zeros((2, GROUPS))
    for row, total in zip(by_word, totals, strict=True):
        np.add.at(total, groups[1], row[groups[0]])
    model = Model(distinct[often], word_odds[often], _odds(*totals, totals[0].sum(), totals[1].sum()), {})
    vectors = np.concatenate([_vectors(model, distinct, groups)[index], np.zeros((1, INPUTS), np.float32)])
    # A text to learn from must look like a new one, so its words are judged by the other texts alone.
    others = by_word[:, index] - np.stack([label[text], 1 - label[text]])
    known = others.sum(axis=0) >= MIN_TEXTS
    vectors[:-1, 0] = np.where(known, _odds(*others, n_toxic, n_clean), 0)
    places, real, window_text = _windows(ends)
    # A toxic text is toxic somewhere: its most suspicious window stands for it.  A clean text is clean
    # everywhere: it gives that window, and those which the network still gets most wrong.
    worst = np.where(real, vectors[places, 0], -9).max(axis=0)
    chosen = _highest(worst, window_text)
    for _ in range(ROUNDS):
        x = np.where(real[:, chosen, None], vectors[places[:, chosen]], 0).astype(np.float32)
        model.weights = train(x, real[:, chosen], label[window_text[chosen]].astype(np.float32), model.weights)
        wrong = _highest(score_windows(vectors, places, real, model.weights), window_text)
        chosen = np.concatenate([chosen, wrong[label[window_text[wrong]] == 0]])
    return model


def score(model: Model, texts: pa.ChunkedArray) -> np.ndarray:
    """The highest window probability of each text."""
    distinct, index, ends, groups = _words(texts)
    vectors = np.concatenate([_vectors(model, distinct, groups)[index], np.zeros((1, INPUTS), np.float32)])
    places, real, text = _windows(ends)
    by_window = score_windows(vectors, places, real, model.weights)
    return np.maximum.reduceat(by_window, np.flatnonzero(np.diff(text, prepend=-1)))


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Texts and labels of at most ``most`` documents of each label, first in a hash order."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for v in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * most rows
    return documents.select("doc_id", "text").join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled model in parts; nothing unless the texts hold both labels."""
    batches = list(batches)
    known = pa.Table.from_batches(batches) if batches else pa.table({"text": [], "label": []})
    label = np.asarray(known["label"])
    if len(set(label)) == 2:
        order = np.lexsort([np.asarray(known["text"].to_pylist(), object), label])  # the same model whatever order the rows come in
        model = pickle.dumps(fit(known["text"].take(pa.array(order)), label[order]))
        parts = range(0, len(model), SLICE_BYTES)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([model[i:i + SLICE_BYTES] for i in parts])], names=["at", "part"])


def learned(labelled: DataFrame) -> Model | None:
    """A model of ``text, label`` rows, fitted by one task; their number is bounded by ``labelled_texts``."""
    rows = labelled.select("text", F.col("label").cast("bigint")).repartition(1).mapInArrow(_learn, "at long, part binary")
    parts = sorted(rows.collect())
    return pickle.loads(b"".join(bytes(r["part"]) for r in parts)) if parts else None


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None, most: int = MAX_LABELLED) -> DataFrame:
    """``documents``, or its columns ``keep``, with ``toxicity`` from 0 to 1, learned from ``labels`` (``doc_id, toxic``).

    Null and empty texts are scored as a window without words.  If the labelled
    documents don't hold both labels, there is nothing to learn and all score 0.
    An existing column ``toxicity`` is replaced.
    """
    ship_package(documents.sparkSession)
    model = learned(labelled_texts(documents, labels, most))
    keep = [c for c in keep or documents.columns if c != "toxicity"]
    rows = documents.select(*keep) if "text" in keep else documents.select(*keep, "text")
    if model is None:
        return rows.select(*keep, F.lit(0.0).alias("toxicity"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            cuts = _cuts(texts)
            for a, b in zip(cuts, cuts[1:], strict=False):
                found = score(model, pa.chunked_array([texts[a:b]])).astype(np.float64)
                part = batch.slice(a, b - a).select(keep)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], names=[*keep, "toxicity"])

    schema = rows.select(*keep, F.lit(0.0).cast("double").alias("toxicity")).schema
    return rows.mapInArrow(scored, schema)


def held_out(doc_id: Column) -> Column:
    """Marks a fifth of the documents, from which no labels are learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: its toxicity, learned from the labels of four fifths of them."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    found = score_toxicity(read_table(spark, sf_dir, "documents"), labels, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
