import random
import re

from pampa.llm import similar_documents as sd
from tests.llm.odd_documents import frame, generated


def brute(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(s), component[i]) for i, s in sets.items()}


def edited(seed):
    """Chains of ever further edited copies, near the threshold."""
    rng = random.Random(seed)
    out = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(20, 120))]
        for _ in range(8):
            words[rng.randrange(len(words))] = f"e{rng.randrange(500)}"
            out.append(" ".join(words))
    rng.shuffle(out)
    return out


def test_components_equal_a_plain_comparison(spark, monkeypatch):
    texts = [*generated(n=40), *edited(3)]
    docs, rows = frame(spark, [*texts, texts[3].upper(), "a b c", "A  b\nc", "a b"])
    wanted = brute(rows)
    for block in (1000, 4):
        monkeypatch.setattr(sd, "BLOCK", block)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in sd.similar_documents(docs).collect()}
        assert got == wanted
    kept = sd.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, c) in wanted.items() if i == c)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, None), (4, "x")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in sd.similar_documents(docs).collect())
    assert got == [(0, 0), (3, 0), (3, 3), (4, 4)]
    assert sd.similar_documents(docs.limit(0)).count() == 0


def test_many_rows_without_or_with_shared_ids(spark):
    near = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    docs = spark.createDataFrame([(1, near), (2, near + " 1"), (2, None), (None, near + " 2"), (None, "other words here"), (None, None)],
                                 "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in sd.similar_documents(docs).collect())
    assert got == [(0, 0, 0), (0, 1, 0), (0, 23, 0), (1, 22, 0), (2, 0, 2), (2, 23, 0)]


def test_texts_and_ids_at_the_limits(spark):
    # Made up: two words of the same letters in another order, which powers of one factor can't tell apart.
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    rows = [(-(1 << 63), word), ((1 << 63) - 1, other), (-(1 << 62), "one two"), (5, "ONE two"), (-(1 << 62) - 5, None)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in sd.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)
