from collections import defaultdict

from pampa.llm.mixing import SHARDS, draw_mix, measured, mix_sources, source_targets
from tests.llm.odd_documents import frame


def plain_targets(sizes):
    """Targets by repeated resharing; ``sizes`` in source order."""
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sizes)}
    target, fixed, left = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        for s, w in free.items():
            target[s] = left * w / sum(free.values())
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        fixed |= over


def test_targets_are_met(spark):
    rows = []
    for source, n in (("a", 3), ("b", 2000), ("ä", 40), ("z", 400), ("B", 900), (None, 300), ("empty", 2)):
        rows += [(len(rows) + i, " ".join(["w"] * (0 if source == "empty" else 1 + (i * 7919) % 50)), source) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(measured(docs)).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
    sizes = {s: sizes[s] for s in sorted((s for s in sizes if s is not None)) + [None]}
    wanted = plain_targets(sizes)
    taken, by_shard = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - wanted[r["source"]]) < 1e-6 * (1 + wanted[r["source"]])
        assert len(r["shards"]) <= 3
        taken[r["source"]] += r["size"] * len(r["shards"])
        for s in r["shards"]:
            by_shard[s] += 1
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 50, s
    assert set(by_shard) <= set(range(SHARDS)) and len(by_shard) > SHARDS // 2
    assert sorted((r["doc_id"], r["shards"]) for r in got) == sorted((r["doc_id"], r["shards"]) for r in mix_sources(measured(docs)).collect())


def test_odd_rows(spark):
    docs, rows = frame(spark, ["a b c"] * 5)
    mixed = draw_mix(docs)
    assert set(docs.columns) - {"size"} <= set(mixed.columns)
    assert mixed.count() > 0
    assert draw_mix(docs.limit(0)).count() == 0
    assert source_targets(measured(docs.limit(0))).count() == 0
