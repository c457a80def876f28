import random
import re

from pyspark.sql import functions as F

from pampa.llm import decontamination as dc
from tests.llm.odd_documents import frame, generated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item, said in items:
        w = words(said)
        n = min(13, len(w))
        grams = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), hit, sorted(found)


def test_hits_equal_a_plain_search(spark):
    texts = generated(vocabulary=200)
    rng = random.Random(1)
    source = [t.split() for t in texts if len(t.split()) > 25]
    items = [(i, " ".join(rng.choice(source)[3:3 + n])) for i, n in enumerate([13, 14, 20, 22, 5, 12, 1, 2])]
    items += [(100, None), (101, "!!"), (10, items[2][1]), (None, items[0][1].upper())]
    docs, rows = frame(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in dc.scan_documents(docs, benchmark, ["doc_id"]).withColumn("n_hit", dc.n_hit()).collect()}
    assert len(got) == len(rows)
    named = [(i, t) for i, t in items if i is not None]
    for doc_id, text in rows:
        n, hit, found = brute(text, named)
        all_hit = brute(text, items)[1]
        assert (got[doc_id]["n_words"], got[doc_id]["n_hit"], got[doc_id]["items"]) == (n, len(all_hit), found), doc_id

    kept = {r["doc_id"] for r in dc.remove_documents(docs, benchmark).collect()}
    assert kept == {i for i, t in rows if not (h := len(brute(t, items)[1])) or 20 * h < len(words(t))}
    cut = dc.remove_spans(docs, benchmark)
    assert cut.columns == docs.columns
    for r in cut.collect():
        _, hit, _ = brute(rows[r["doc_id"]][1], items)
        assert words(r["text"]) == [w for i, w in enumerate(words(rows[r["doc_id"]][1])) if i not in hit]


def test_empty_tables(spark):
    docs, rows = frame(spark, ["a b c"])
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert dc.scan_documents(docs.limit(0), benchmark, ["doc_id"]).count() == 0
    assert dc.scan_documents(docs, benchmark.limit(0), ["doc_id"]).where(F.size("spans") > 0).count() == 0
    assert dc.remove_documents(docs, benchmark).count() == len(rows) - 1
