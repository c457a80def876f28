import random

import numpy as np
import pytest

from pampa.llm import nearest


@pytest.mark.parametrize("shard,block", [(4096, 4096), (100, 7)])
def test_equals_a_plain_search(spark, monkeypatch, shard, block):
    monkeypatch.setattr(nearest, "SHARD", shard)
    monkeypatch.setattr(nearest, "BLOCK", block)
    monkeypatch.setattr(nearest, "LEAF", 8)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(400)]
    rows += [(400 + i, [1, 1, 1, 1]) for i in range(300)] + [(701, [2, 2]), (702, []), (703, None), (None, [1, 1, 1, 1]), (704, [None, 1, 1, 1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, components array<long>, floor string")
    got = {}
    for r in nearest.top_products(table, table.where("vec_id % 20 = 0 OR vec_id > 700"), 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    sound = {i: v for i, v in rows if i is not None and v is not None and None not in v}
    for q in (i for i in sound if i % 20 == 0 or i > 700):
        scores = sorted((-sum(a * b for a, b in zip(v, sound[q], strict=False)), i) for i, v in sound.items() if i != q)[:5]
        assert got.pop(q) == {n: (i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert not got


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, components array<long>")
    assert [tuple(r) for r in nearest.top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert nearest.top_products(table.limit(0), table).count() == 0
    assert nearest.top_products(table, table.limit(0)).count() == 0


def test_many_empty_vectors(spark):
    rows = [(i, []) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, components array<long>")
    got = nearest.top_products(table, table.where("vec_id = 1"), 3).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


def test_queries_in_one_leaf_share_a_product():
    products = 0

    class Counted(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *args, **options):
            nonlocal products
            products += ufunc is np.matmul
            return getattr(ufunc, method)(*(np.asarray(a) for a in args), **options)

    rng = np.random.default_rng(3)
    vectors, ids = rng.integers(-9, 9, (1000, 6)).astype(float), np.arange(1000)[::-1].copy()
    tree = nearest.build_tree(vectors)
    found = nearest.search(tree, vectors.view(Counted), ids, vectors, ids, np.full(1000, -1e9), 5)
    scores = vectors @ vectors.T
    for q in range(1000):
        best = sorted((-s, i) for s, i in zip(scores[q], ids, strict=True) if i != ids[q])[:5]
        assert [(-s, i) for i, s in zip(found[1][found[0] == q], found[2][found[0] == q], strict=True)] == best
    assert 0 < products < 1000
