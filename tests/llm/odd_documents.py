"""Small made-up documents with odd rows, shared by the tests of the text operators."""

import random

from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, size string, text_key string"


def generated(seed: int = 7, n: int = 60, vocabulary: int = 60, longest: int = 90) -> list[str]:
    """Random prose over few words, with copies, near copies and shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["École", "ÉCOLE", "straße", "Über", "x-y", "é"]
    passage = [rng.choice(words) for _ in range(30)]
    texts: list[str] = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(1, longest))]
        if i % 5 == 1:
            text[len(text) // 2:len(text) // 2] = passage
        if i % 7 == 3 and texts:
            text = rng.choice(texts).split()
            text[rng.randrange(len(text))] = "changed"
        if i % 11 == 4 and texts:
            text = rng.choice(texts).split()
        texts.append(rng.choice([" ", "  ", "\n", " \t"]).join(text))
    return texts


def frame(spark: SparkSession, texts: list[str | None]):
    """A documents table of ``texts`` with null, empty, blank, repeated and very long ones, and clashing columns."""
    long_text = " ".join(f"long{i % 977}" for i in range(20_000))
    every = [*texts, None, None, "", " \n ", "!!", "one", "one", long_text]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "r", "s", "k") for i, t in enumerate(every)]
    return spark.createDataFrame(rows, SCHEMA), [(i, t) for i, t in enumerate(every)]
