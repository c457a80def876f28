"""Streaming jobs: final results equal the batch jobs; restarts and replays add nothing.

The index and the corpus lines are split into two files so each stream runs
at least two micro-batches.  A replay is forced by deleting the last commit
marker of the checkpoint, which makes Spark run that batch again.
"""

import os

import pytest
from pyspark.sql import functions as F

from pampa import jobs
from pampa.streaming import jobs as streams
from tests import brute
from tests.conftest import data_dir

BASE = "odd"


def _split_table(spark, base, name, key, folder):
    """Write table ``name`` as two Parquet files (even and odd ``key``) into ``folder``."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    schema = df.schema
    for part, cond in (("a", F.pmod(F.col(key), F.lit(2)) == 0), ("b", F.pmod(F.col(key), F.lit(2)) == 1)):
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, part))
    return schema


def _stream(spark, schema, folder):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _replay_last_batch(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def split_index(spark, tmp_path):
    folder = str(tmp_path / "index")
    schema = _split_table(spark, data_dir(BASE), "capture_index", "seq", folder)
    return schema, folder


@pytest.fixture()
def split_lines(spark, tmp_path):
    folder = str(tmp_path / "lines")
    schema = _split_table(spark, data_dir(BASE), "stored_corpus", "line_no", folder)
    return schema, folder


def test_stream_capture_outcomes_equals_batch_and_survives_replay(spark, tmp_path, split_index):
    schema, folder = split_index
    base = data_dir(BASE)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    members = spark.read.parquet(os.path.join(base, "archive_members.parquet"))
    cols = ["crawl_id", "seq", "url", "status", "text"]
    expected = _rows(jobs.capture_outcomes(spark, base), cols)
    first = _rows(streams.stream_capture_outcomes(_stream(spark, schema, folder), members, out, ckpt), cols)
    assert first == expected
    assert len(os.listdir(os.path.join(ckpt, "commits"))) >= 2
    _replay_last_batch(ckpt)
    again = _rows(streams.stream_capture_outcomes(_stream(spark, schema, folder), members, out, ckpt), cols)
    assert again == expected


def test_stream_match_counts_equals_batch_after_restart(spark, tmp_path, split_index):
    schema, folder = split_index
    base = data_dir(BASE)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    matched = [r for r in brute.table(base, "capture_index").to_dict("records")
               if brute.matches("*.ar", "domain", r["url"])]
    exp = {}
    for r in matched:
        exp.setdefault(r["crawl_id"], []).append(r["url"])
    expected = sorted((k, len(v), len(set(v))) for k, v in exp.items())
    for _ in range(2):
        got = streams.stream_match_counts(_stream(spark, schema, folder), "*.ar", out, ckpt)
        assert sorted(tuple(r) for r in got.select("crawl_id", "n_captures", "n_urls").collect()) == expected
        _replay_last_batch(ckpt)


def test_stream_merge_corpus_writes_each_url_once(spark, tmp_path, split_lines):
    schema, folder = split_lines
    base = data_dir(BASE)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    merged = brute.merge(base)
    usable = {}
    for r in brute.table(base, "stored_corpus").to_dict("records"):
        if brute.is_merge_input(r["path"]):
            _ok, url, _c, _reason = brute.parse_line(r["line"])
            if url is not None:
                usable.setdefault(url, set()).add(r["line"])
    for _ in range(2):
        got = streams.stream_merge_corpus(_stream(spark, schema, folder), out, ckpt).select("url", "line").collect()
        urls = [r.url for r in got]
        assert len(urls) == len(set(urls))
        assert set(urls) == set(merged)
        assert all(r.line in usable[r.url] for r in got)
        _replay_last_batch(ckpt)


def test_incremental_ingest_adds_each_unstored_url_once(spark, tmp_path, split_index):
    schema, folder = split_index
    base = data_dir(BASE)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stored = brute.stored_url_set(base)
    catalog = set(brute.table(base, "crawl_catalog")["crawl_id"])
    outcomes = brute.capture_outcomes(base).to_dict("records")
    ok_text = {}
    for r in outcomes:
        if (r["status"] == "ok" and r["crawl_id"] in catalog and r["url"] not in stored
                and brute.matches("*.ar", "domain", r["url"])):
            ok_text.setdefault(r["url"], set()).add((r["crawl_id"], r["seq"], r["text"]))
    cat = spark.read.parquet(os.path.join(base, "crawl_catalog.parquet"))
    members = spark.read.parquet(os.path.join(base, "archive_members.parquet"))
    lines = spark.read.parquet(os.path.join(base, "stored_corpus.parquet"))
    for _ in range(2):
        got = streams.incremental_ingest(
            _stream(spark, schema, folder), cat, members, lines, "*.ar", out, ckpt
        ).collect()
        urls = [r.url for r in got]
        assert len(urls) == len(set(urls))
        assert set(urls) == set(ok_text)
        assert all((r.crawl_id, r.seq, r.content) in ok_text[r.url] for r in got)
        _replay_last_batch(ckpt)


def test_each_start_copies_its_fixed_inputs_anew(spark, tmp_path):
    path = str(tmp_path / "kept")
    first = streams.fixed_copy(spark.createDataFrame([(1,), (2,)], "x int"), path)
    second = streams.fixed_copy(spark.createDataFrame([(3,)], "x int"), path)
    assert sorted(r.x for r in first.collect()) == [1, 2]
    assert [r.x for r in second.collect()] == [3]
