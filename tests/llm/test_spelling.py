import random
import re
from collections import Counter

import pytest

from pampa.llm import spelling
from tests.llm.odd_documents import frame


def plain_variants(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    others = {w: [v for v in words if near(w, v)] for w in words}
    forms = {}
    for w, close in others.items():
        best = min(close, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(others[w]), words.get(forms.get(w))) for w, n in words.items()}


def misspelled(seed=4):
    """Made-up texts in which frequent words have rare variants, and these have rarer ones."""
    rng = random.Random(seed)
    out = []
    for word in ("Ejemplares", "ejemplaros", "straßenbahn", "aaaaaaaaab", "ññññññññ", "corazón÷es", "b" * 70):
        out += [word] * 300
        for _ in range(6):
            variant = word
            for n in (20, 2):
                at = rng.randrange(len(variant))
                variant = variant[:at] + rng.choice(["", "é", "a", "xz"]) + variant[at + rng.randint(0, 1):]
                out += [variant] * n
    rng.shuffle(out)
    return [" ".join(out[i:i + 40]) for i in range(0, len(out), 40)]


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 1])  # one block lets nearly every edit pass
def test_variants_equal_a_plain_comparison(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    docs, rows = frame(spark, misspelled())
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    wanted = plain_variants([t for _, t in rows])
    assert got == wanted
    assert any(form and root != form for form, root, *_ in wanted.values())


def test_very_long_words_and_empty_tables(spark):
    word = "abcdefghij" * 3000
    docs = spark.createDataFrame([(1, f"{word} {word}"), (None, f"{word[1:]} {word[1:]}"), (1, f"{word}é {word}é"), (2, None)], "doc_id long, text string")
    got = {len(r["word"]): (r["n"], r["n_near"]) for r in spelling.spelling_variants(docs).collect()}
    assert got == {len(word): (2, 2), len(word) - 1: (2, 1), len(word) + 1: (2, 1)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
