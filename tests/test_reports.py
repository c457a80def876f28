"""Raw builds, trial runs, exports, failure reports and estimates against plain Python."""

import math
import os
import zlib

import pandas as pd
import pytest

from pampa import jobs
from tests import brute
from tests.conftest import data_dir

SFS = ["sf0.01", "odd"]


def _raw_text(files, row):
    raw, st = brute.fetch(files, row["filename"], brute.byte_range(row["offset"], row["length"]))
    if st != "ok":
        return st, None
    try:
        rec = brute.gunzip(raw).decode("utf-8")
    except (zlib.error, EOFError, UnicodeDecodeError):
        return "bad", None
    parts = rec.split("\r\n\r\n", 2)
    if len(parts) < 3:
        return "bad", None
    m = brute.main_text(parts[2])
    return ("ok", m) if m else ("no_text", None)


@pytest.mark.parametrize("sf", SFS)
def test_build_raw_corpus(spark, sf):
    base = data_dir(sf)
    files = brute.archive_files(brute.table(base, "archive_members"))
    stored = brute.stored_url_set(base)
    crawls = set(brute.table(base, "crawl_catalog")["crawl_id"])
    exp = []
    for r in brute.table(base, "capture_index").to_dict("records"):
        if r["crawl_id"] in crawls and brute.matches("*.ar", "domain", r["url"]) and r["url"] not in stored:
            st, text = _raw_text(files, r)
            if st == "ok":
                exp.append((r["crawl_id"], r["seq"], r["url"], text))
    got = [tuple(r) for r in jobs.build_raw_corpus(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


@pytest.mark.parametrize("sf", SFS)
def test_run_stats_and_failures_by_file(spark, sf):
    base = data_dir(sf)
    outcomes = brute.capture_outcomes(base)
    idx = brute.table(base, "capture_index")
    joined = idx[["crawl_id", "seq", "url", "filename"]].assign(status=outcomes["status"].values)
    per = joined.groupby(["filename", "status"]).size()
    tot = joined.groupby("filename").size()
    exp = sorted((f, s, int(n), n / tot[f]) for (f, s), n in per.items())
    got = sorted(tuple(r) for r in jobs.failures_by_file(spark, base).collect())
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    assert all(math.isclose(g[3], e[3]) for g, e in zip(got, exp))

    stored = brute.stored_url_set(base)
    crawls = set(brute.table(base, "crawl_catalog")["crawl_id"])
    sel = joined[joined["crawl_id"].isin(crawls) & ~joined["url"].isin(stored)
                 & joined["url"].map(lambda u: brute.matches("*.ar", "domain", u))]
    exp_stats = {(c, s): int(n) for (c, s), n in sel.groupby(["crawl_id", "status"]).size().items()}
    got_stats = {(r.crawl_id, r.status): r.n for r in jobs.run_stats(spark, base).collect()}
    assert got_stats == exp_stats


def test_trial_run_is_first_crawl_shard_zero(spark):
    base = data_dir("sf0.01")
    first = jobs.first_crawl(spark, base).head().crawl_id
    full = jobs.build_clean_corpus(spark, base, n=2)
    exp = sorted(tuple(r) for r in full.where((full.crawl_id == first) & (full.shard == 0)).collect())
    got = sorted(tuple(r) for r in jobs.trial_run(spark, base, n=2).collect())
    assert got == exp and got


def test_export_raw_ranges_is_range_fetch_of_matches(spark):
    base = data_dir("odd")
    fetched = {(r.crawl_id, r.seq): (r.status, r.raw) for r in jobs.range_fetch(spark, base).collect()}
    got = jobs.export_raw_ranges(spark, base).collect()
    matched = [r for r in brute.table(base, "capture_index").to_dict("records")
               if brute.matches("*.ar", "domain", r["url"])]
    assert len(got) == len(matched)
    for r in got:
        assert (r.status, r.raw) == fetched[(r.crawl_id, r.seq)]


@pytest.mark.parametrize("sf", SFS)
def test_approx_distinct_urls_within_five_percent(spark, sf):
    base = data_dir(sf)
    rows = [r for r in brute.table(base, "capture_index").to_dict("records")
            if brute.matches("*.ar", "domain", r["url"])]
    exact = {}
    for r in rows:
        e = exact.setdefault(r["crawl_id"], [0, set(), set()])
        e[0] += 1
        e[1].add(r["url"])
        e[2].add(brute.host_and_key(r["url"])[0])
    got = {r.crawl_id: r for r in jobs.approx_distinct_urls(spark, base).collect()}
    assert set(got) == set(exact)
    for c, (n, urls, hosts) in exact.items():
        assert got[c].captures == n
        assert abs(got[c].urls - len(urls)) <= 0.05 * len(urls)
        assert abs(got[c].hosts - len(hosts)) <= 0.05 * len(hosts)


@pytest.mark.parametrize("sf", SFS)
def test_approx_top_hosts(spark, sf):
    base = data_dir(sf)
    counts = {}
    for r in brute.table(base, "capture_index").to_dict("records"):
        if brute.matches("*.ar", "domain", r["url"]):
            h = brute.host_and_key(r["url"])[0]
            counts[h] = counts.get(h, 0) + 1
    k = 3
    kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
    got = {r.host: r.captures for r in jobs.approx_top_hosts(spark, base, k=k).collect()}
    assert len(got) <= k
    for h, c in got.items():
        assert abs(c - counts[h]) <= 0.01 * counts[h]
    for h, c in counts.items():
        if c > 1.02 * kth:
            assert h in got


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_text_length_quantiles(spark, sf):
    base = data_dir(sf)
    out = brute.capture_outcomes(base)
    ok = out[out["status"] == "ok"]
    got = {r.crawl_id: r for r in jobs.text_length_quantiles(spark, base).collect()}
    assert set(got) == set(ok["crawl_id"])
    for crawl, grp in ok.groupby("crawl_id"):
        lengths = pd.Series(sorted(len(t) for t in grp["text"]))
        assert got[crawl].n == len(lengths)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = lengths.quantile(max(q - 0.01, 0), interpolation="lower")
            hi = lengths.quantile(min(q + 0.01, 1), interpolation="higher")
            assert lo <= getattr(got[crawl], name) <= hi, (crawl, name)


def test_empty_catalog_is_an_error(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = str(tmp_path)
    cat = spark.read.parquet(os.path.join(base, "crawl_catalog.parquet"))
    cat.limit(0).write.parquet(os.path.join(folder, "crawl_catalog.parquet"))
    with pytest.raises(ValueError):
        jobs.catalog_order(spark, folder)
    with pytest.raises(ValueError):
        jobs.catalog_order(spark, os.path.join(folder, "missing"))
