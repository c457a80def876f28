from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pampa.llm import manifest
from tests.llm.odd_documents import frame


def plain_hash(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def plain_leaf(row):
    values = [row[name] for name in manifest.FIELDS]
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(digests):
    """The root, and each digest's siblings on the way to it: (those before, those after) per level."""
    ways = [[] for _ in digests]
    nodes = [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
        nodes = [(plain_hash(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], ways


def plain_manifest(rows):
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], plain_leaf(r))):
        by_source[row["source"]].append(plain_leaf(row))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree(by_source[s]) for s in sources]
    root, above = plain_tree([top for top, _ in trees])
    return sorted((leaf, top, root, tuple(way + above[i])) for i, (top, ways) in enumerate(trees)
                  for leaf, way in zip(by_source[sources[i]], ways))


@pytest.mark.parametrize("levels", [manifest.LEVELS, 1])  # with one level, blocks of three take several tiers
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FAN**levels)
    monkeypatch.setattr(manifest._leaves, "__defaults__", (levels,))
    docs, _ = frame(spark, [f"text {i}\n" for i in range(25)])
    docs = docs.unionByName(docs.where("doc_id < 3"))  # repeated rows
    found = manifest.dataset_manifest(docs).collect()
    got = sorted((r["leaf"], r["subroot"], r["root"], tuple((s["before"], s["after"]) for s in r["steps"])) for r in found)
    assert got == plain_manifest([r.asDict() for r in docs.collect()])


def test_only_altered_rows_fail_the_check(spark):
    docs, rows = frame(spark, ["a\nb", "ab", "c\n"])
    received = manifest.row_digest(text=F.replace("text", F.lit("\n"), F.lit("")))
    got = {r["doc_id"]: r["verified"] for r in manifest.check_rows(manifest.dataset_manifest(docs, received)).collect()}
    assert got == {i: "\n" not in (t or "") for i, t in rows}


def test_single_rows_and_empty_tables(spark):
    docs, _ = frame(spark, [])
    (row,) = manifest.check_rows(manifest.dataset_manifest(docs.limit(1))).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["verified"]
    assert row["proof_sha256"] == sha256(b"").hexdigest()
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0
