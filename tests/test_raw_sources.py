"""Reading a crawl catalog from a JSON array and a capture index from JSON lines.

The catalog and index files here are made up for the test: a few invented
crawl IDs and captures, with a blank line, a truncated line and a JSON array
among the index lines.
"""

import gzip
import json
import os

import pytest

from pampa.sources.corpus import read_corpus_files
from pampa.sources.index import index_quarantine, read_catalog_json, read_index_jsonl, with_range


def test_catalog_keeps_array_order(spark, tmp_path):
    path = str(tmp_path / "catalog.json")
    with open(path, "w") as f:
        json.dump([{"id": "ARCH-2025-10", "name": "n"}, {"id": "ARCH-2024-03"}, {"id": "ARCH-2023-01"}], f)
    rows = [tuple(r) for r in read_catalog_json(spark, path).orderBy("crawl_rank").collect()]
    assert rows == [("ARCH-2025-10", 0), ("ARCH-2024-03", 1), ("ARCH-2023-01", 2)]


@pytest.mark.parametrize("content", ["[]", "{not json", ""])
def test_empty_or_broken_catalog_is_an_error(spark, tmp_path, content):
    path = str(tmp_path / "catalog.json")
    with open(path, "w") as f:
        f.write(content)
    with pytest.raises(ValueError):
        read_catalog_json(spark, path)


def _write_index(folder):
    crawl = os.path.join(folder, "ARCH-2024-03")
    os.makedirs(crawl)
    a = [
        {"urlkey": "ar,ejemplo)/", "url": "http://ejemplo.ar/", "offset": "0", "length": "10", "filename": "f1"},
        {"urlkey": "ar,ejemplo)/b", "url": "http://ejemplo.ar/b", "offset": 10, "length": 5, "filename": "f1"},
    ]
    with open(os.path.join(crawl, "cdx-00000.jsonl"), "w") as f:
        f.write(json.dumps(a[0]) + "\n\n")
        f.write('{"url": "http://trunc\n')
        f.write(json.dumps(a[1]) + "\n")
    with gzip.open(os.path.join(crawl, "cdx-00001.jsonl.gz"), "wt") as f:
        f.write("[1, 2]\n")
        f.write(json.dumps({"url": "http://x.ar/", "offset": " 7", "length": "x", "filename": "f2"}) + "\n")


def test_index_lines_in_listing_order(spark, tmp_path):
    folder = str(tmp_path)
    _write_index(folder)
    df = read_index_jsonl(spark, os.path.join(folder, "ARCH-2024-03"), crawl_from_path=r"/(ARCH-[0-9-]+)/")
    rows = df.orderBy("seq").collect()
    assert [r.seq for r in rows] == [0, 1, 2, 3, 4]
    assert {r.crawl_id for r in rows} == {"ARCH-2024-03"}
    assert [r.url for r in rows] == ["http://ejemplo.ar/", None, "http://ejemplo.ar/b", None, "http://x.ar/"]
    assert [r.bad_line for r in rows][1] == '{"url": "http://trunc'
    assert rows[3].bad_line == "[1, 2]"
    assert (rows[2].offset, rows[2].length) == ("10", "5")

    ranged = {r.seq: (r.first, r.last) for r in with_range(df).collect()}
    assert ranged[0] == (0, 9) and ranged[2] == (10, 14) and ranged[4] == (None, None)


def test_index_lines_hold_one_object_each(spark, tmp_path):
    (tmp_path / "i.jsonl").write_text('{"url": "a"}{"url": "b"}\n \n{"url": "c", "url": "d"}\n', encoding="utf-8")
    rows = read_index_jsonl(spark, str(tmp_path), crawl_id="x").orderBy("seq").collect()
    assert [(r.url, r.bad_line) for r in rows] == [(None, '{"url": "a"}{"url": "b"}'), ("d", None)]


def test_index_crawl_argument_is_upper_cased(spark, tmp_path):
    folder = str(tmp_path)
    _write_index(folder)
    df = read_index_jsonl(spark, os.path.join(folder, "ARCH-2024-03"), crawl_id="arch-2024-03")
    assert {r.crawl_id for r in df.collect()} == {"ARCH-2024-03"}
    with pytest.raises(ValueError):
        read_index_jsonl(spark, folder)
    with pytest.raises(ValueError):
        read_index_jsonl(spark, folder, crawl_id="")


def test_bad_lines_are_set_aside_not_fatal(spark, tmp_path):
    folder = str(tmp_path)
    _write_index(folder)
    df = read_index_jsonl(spark, os.path.join(folder, "ARCH-2024-03"), crawl_id="ARCH-2024-03")
    catalog = spark.createDataFrame([("ARCH-2024-03", 0)], "crawl_id string, crawl_rank int")
    reasons = {r.seq: r.reason for r in index_quarantine(df, catalog).collect()}
    assert reasons == {1: "bad_url", 3: "bad_url", 4: "invalid_range"}


def test_line_numbers_span_file_splits(spark, tmp_path):
    folder = str(tmp_path / "corpus")
    os.makedirs(folder)
    lines = [json.dumps({"url": f"http://x.ar/{i}", "content": "texto " * (i % 7)}) for i in range(3000)]
    lines[5] = ""
    with open(os.path.join(folder, "a.jsonl"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "b.jsonl"), "w") as f:
        f.write("\n".join(lines[:10]))
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_corpus_files(spark, folder, root=folder)
        assert df.rdd.getNumPartitions() > 4
        got = sorted((r.path, r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    exp = sorted([("a.jsonl", i, v) for i, v in enumerate(lines)] + [("b.jsonl", i, v) for i, v in enumerate(lines[:10])])
    assert got == exp
