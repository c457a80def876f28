import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pampa.llm import recurrent
from pampa.llm.toxicity import fit, score_toxicity
from tests.llm.odd_documents import frame

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "sh")]
BAD = ["gratch", "vlormb", "skreeg"]  # invented insults


def texts(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(1, 150))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(BAD).upper() + "!"
        out.append(" ".join(words))
    return out


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in recurrent.initial_weights(3, rng, 4).items()}
    x, real = rng.standard_normal((6, 5, 3)), rng.random((6, 5)) < 0.8
    label = np.array([0, 1, 1, 0, 1])

    def loss(weights):
        at = np.arange(30).reshape(6, 5)
        p = recurrent.score_windows(x.reshape(30, 3), at, real, weights).astype(np.float64)
        return -np.mean(np.log(np.where(label == 1, p, 1 - p)))

    grads = recurrent.gradients(x, real, label, w)
    for k, g in grads.items():
        at = tuple(0 for _ in g.shape)
        up, down = ({**w, k: w[k].copy()} for _ in range(2))
        up[k][at] += 1e-2
        down[k][at] -= 1e-2
        assert abs((loss(up) - loss(down)) / 2e-2 - g[at]) < 2e-3, k


def test_held_out_documents_are_told_apart(spark):
    docs, rows = frame(spark, texts(600, 1))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (401, None)], "doc_id long, toxic int")
    docs = docs.withColumn("toxicity", F.lit("clash")).repartition(5)
    got = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)) >= 196
    assert all(got[i] < 0.5 for i in range(600, len(rows)))


def test_nothing_to_learn(spark):
    docs, rows = frame(spark, texts(10, 2))
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r["toxicity"] for r in score_toxicity(docs, labels).collect()] == [0.0] * len(rows)
    assert score_toxicity(docs.limit(0), labels, ["doc_id"]).count() == 0


def test_learning_takes_little_memory_for_its_texts():
    rng = random.Random(3)
    docs = pa.chunked_array([[" ".join(rng.choices(WORDS, k=600)) for _ in range(2000)]])
    tracemalloc.start()
    try:
        fit(docs, np.arange(2000) % 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * docs.nbytes
