"""Sites taken out of a corpus; the lines are made up for the test."""

import json

import pytest

from pampa import jobs
from pampa.plans.withdrawal import allowed_captures, withdraw_sites
from tests import brute
from tests.conftest import data_dir

PATTERNS = ["*.gob.ar", "portal-ejemplo.com.ar/*"]


def line(url):
    return json.dumps({"url": url, "content": "texto", "extra": 1})


KEPT = [line("https://portal-ejemplo.com.ar.example.org/"), line("sin host"), line("http://gobar.ar/")]
GONE = ["HTTP://WWW.PORTAL-EJEMPLO.COM.AR/", "http://portal-ejemplo.com.ar:8080/x#top", "http://u:p@salud.gob.ar", "https://gob.ar/?a"]


def test_sites_leave_every_file_and_stay_out(spark, tmp_path):
    files = {"corpus/a.jsonl": [KEPT[0], line(GONE[0]), KEPT[0], '{"url":"http://x.gob.ar', ""],
             "other/b.JSON": [line(GONE[1]), KEPT[1], line(GONE[2]), KEPT[2], '{"content": "x"}', line(GONE[3]), line(GONE[3])]}
    rows = [(path, i, text) for path, lines in files.items() for i, text in enumerate(lines)]
    out = str(tmp_path / "out")
    kept = withdraw_sites(spark.createDataFrame(rows, "path string, line_no long, line string"), PATTERNS, out)
    wanted = [r for r in rows if r[2] in KEPT]
    assert sorted(tuple(r) for r in kept.collect()) == sorted(wanted)
    written = spark.read.text(out + "/corpus")
    assert sorted((r["path"], r["value"]) for r in written.collect()) == sorted((p, text) for p, _, text in wanted)
    table = spark.read.parquet(out + "/lines")
    assert {r["url"] for r in table.where("fate = 'withdrawn' AND line IS NULL").collect()} == set(GONE)
    assert {r["reason"] for r in table.where("fate = 'unreadable'").collect()} == {"not_json", "no_url"}
    again = withdraw_sites(kept, PATTERNS, out + "-again")
    assert sorted(tuple(r) for r in again.collect()) == sorted(wanted)
    index = spark.createDataFrame([(u,) for u in [*GONE, "http://otro.ar/"]], "url string")
    assert [r["url"] for r in allowed_captures(index, out).collect()] == ["http://otro.ar/"]


def test_a_rejected_pattern_stops_the_job_first(spark, tmp_path):
    rows = spark.createDataFrame([("corpus/a.jsonl", 0, KEPT[0])], "path string, line_no long, line string")
    with pytest.raises(ValueError):
        withdraw_sites(rows, ["*.ar", "a*b.com"], str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_crawls_are_planned_by_new_urls(spark):
    base = data_dir("sf0.001")
    norm, kind = brute.norm_pattern("*.ar")
    stored, open_urls = brute.stored_url_set(base), {}
    crawls = {r["crawl_id"]: r["crawl_rank"] for r in brute.table(base, "crawl_catalog").to_dict("records")}
    for r in brute.table(base, "capture_index").to_dict("records"):
        if r["url"] not in stored and brute.matches(norm, kind, r["url"]) and brute.byte_range(r["offset"], r["length"]):
            open_urls.setdefault(r["crawl_id"], set()).add(r["url"])
    wanted, covered = [], set()
    while crawls:
        best = min(crawls, key=lambda c: (-len(open_urls.get(c, set()) - covered), crawls[c], c))
        new = open_urls.get(best, set()) - covered
        covered |= new
        del crawls[best]
        wanted.append((len(wanted) + 1, best, len(open_urls.get(best, ())), len(new), len(covered)))
    assert [tuple(r) for r in jobs.crawl_plan(spark, base).orderBy("place").collect()] == wanted
