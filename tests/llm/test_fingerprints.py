import random
import re

import numpy as np
import xxhash

from pampa.llm import fingerprints as fp
from pampa.llm.golay import BITS, close_keys, codewords
from tests.llm.odd_documents import frame, generated


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most=fp.MOST_BITS):
    """The smallest index that each value reaches, by comparing all pairs."""
    found = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= most and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if c == high else c for c in found]
    return found


def test_words_two_bits_apart_share_a_key():
    assert min(int(w).bit_count() for w in codewords()[1:]) == 7
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << BITS, 5000)
    other = words ^ 1 << rng.integers(0, BITS, 5000) ^ 1 << rng.integers(0, BITS, 5000)
    a, b = close_keys(words)[:, :, None], close_keys(other)[:, None]
    assert ((a == b) & (a >= 0)).any(axis=(1, 2)).all()


def test_documents_equal_a_plain_comparison(spark):
    docs, rows = frame(spark, [*generated(n=60), *generated(seed=9, n=20, longest=300)])
    prints = [plain_fingerprint(t) for _, t in rows]
    wanted = {i: (f"{prints[i]:016x}", c) for i, c in enumerate(components(prints))}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fp.close_fingerprints(docs).collect()}
    assert got == wanted


def test_clusters_equal_a_plain_comparison_however_crowded(spark, monkeypatch):
    rng = random.Random(3)
    values = []
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):  # a chain of values up to 6 bits apart
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
            values.append(value)
    wanted = components(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "print long")
    for crowd in (fp.CROWD, 2):
        links = fp._link

        def link(batches, crowd=crowd, links=links):
            fp.CROWD = crowd
            return links(batches)

        monkeypatch.setattr(fp, "_link", link)
        found = {r["print"]: r["component"] for r in fp.close_components(rows).collect()}
        groups = [found.get(v, v) for v in signed]
        assert [groups.index(g) for g in groups] == wanted
        monkeypatch.undo()


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, None), (4, " "), (None, "z")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in fp.close_fingerprints(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (4, 3)]
    assert fp.close_fingerprints(docs.limit(0)).count() == 0
