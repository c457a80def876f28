import re

import pytest

from pampa.llm import repeats
from pampa.llm.substrings import remove_repeated_bytes, remove_repeated_words
from tests.llm.odd_documents import frame, generated


def brute(texts, length, same_document):
    """Removal masks by a plain search; ``texts`` are sequences in document order."""
    seen, masks = {}, []
    for doc, text in enumerate(texts):
        mask = [False] * len(text)
        for i in range(len(text) - length + 1):
            first = seen.setdefault(tuple(text[i:i + length]), (doc, i))
            if first[0] < doc or same_document and first < (doc, i):
                mask[i:i + length] = [True] * length
        masks.append(mask)
    return masks


@pytest.fixture(params=[2 << 20, 3000])
def bucket_bytes(request, monkeypatch):
    """One bucket for all documents, and many small ones."""
    monkeypatch.setattr(repeats, "BUCKET_BYTES", request.param)


TEXTS = [*generated(vocabulary=12), "a " * 100, "a " * 90, "a b " * 40, "a b " * 35, "b a " * 35]


def test_words_equal_a_plain_search(spark, bucket_bytes):
    docs, rows = frame(spark, TEXTS)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    masks = brute(words, 20, True)
    got = {r["doc_id"]: r for r in remove_repeated_words(docs).collect()}
    assert len(got) == len(rows)
    for i, (w, m) in enumerate(zip(words, masks, strict=True)):
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(m)), i
        assert got[i]["kept"] == " ".join(x for x, out in zip(w, m, strict=True) if not out)


def test_bytes_equal_a_plain_search(spark, bucket_bytes):
    docs, rows = frame(spark, TEXTS)
    texts = [(t or "").encode() for _, t in rows]
    masks = brute(texts, 50, False)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs).collect()}
    assert len(got) == len(rows)
    for i, (t, m) in enumerate(zip(texts, masks, strict=True)):
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(t), sum(m)), i
        assert got[i]["n_spans"] == sum(b and not a for a, b in zip([False, *m], m, strict=False))
        assert bytes(got[i]["kept"]) == bytes(x for x, out in zip(t, m, strict=True) if not out)


def test_missing_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(5, passage), (None, passage), (5, passage + " end"), (2, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or -1, r["n_removed"]) for r in remove_repeated_bytes(docs).collect())
    assert got == [(-1, 0), (2, 0), (5, len(passage)), (5, len(passage))]
    assert remove_repeated_words(docs.limit(0)).count() == 0
