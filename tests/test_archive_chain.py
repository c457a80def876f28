"""Archive fetch, decode, payload and outcome statuses against plain Python."""

import pytest

from pampa import jobs
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_capture_outcomes_match_brute_force(spark, sf):
    base = data_dir(sf)
    got = jobs.capture_outcomes(spark, base).toPandas()
    exp = brute.capture_outcomes(base)
    key = ["crawl_id", "seq", "url", "status", "text"]
    g = sorted(map(tuple, got[key].astype(object).where(got[key].notna(), None).values.tolist()), key=repr)
    e = sorted(map(tuple, exp[key].astype(object).where(exp[key].notna(), None).values.tolist()), key=repr)
    assert len(g) == len(e)
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:3]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_range_fetch_bytes(spark, sf):
    base = data_dir(sf)
    idx = brute.table(base, "capture_index")
    files = brute.archive_files(brute.table(base, "archive_members"))
    exp = {}
    for r in idx.to_dict("records"):
        raw, st = brute.fetch(files, r["filename"], brute.byte_range(r["offset"], r["length"]))
        exp.setdefault((r["crawl_id"], r["seq"]), []).append((st, raw))
    got = {}
    for r in jobs.range_fetch(spark, base).collect():
        got.setdefault((r.crawl_id, r.seq), []).append((r.status, None if r.raw is None else bytes(r.raw)))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in exp.items()}


def test_every_status_occurs(spark):
    statuses = {r.status for r in jobs.capture_outcomes(spark, data_dir("sf0.01")).select("status").distinct().collect()}
    assert {"ok", "invalid_range", "fetch_error", "gzip_error", "decode_error"} <= statuses
