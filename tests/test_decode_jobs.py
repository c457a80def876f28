"""Decoding, payload and page-text jobs against plain Python, row by row."""

import zlib

import pytest

from pampa import jobs
from tests import brute
from tests.conftest import data_dir

SFS = ["sf0.01", "odd"]


def _decoded(base, latin1):
    files = brute.archive_files(brute.table(base, "archive_members"))
    out = {}
    for r in brute.table(base, "capture_index").to_dict("records"):
        raw, st = brute.fetch(files, r["filename"], brute.byte_range(r["offset"], r["length"]))
        rec = None
        if st == "ok":
            try:
                data = brute.gunzip(raw)
            except (zlib.error, EOFError):
                st = "gzip_error"
            else:
                try:
                    rec = data.decode("utf-8")
                except UnicodeDecodeError:
                    if latin1:
                        rec, st = data.decode("latin-1"), "ok_latin1"
                    else:
                        st = "decode_error"
        out.setdefault((r["crawl_id"], r["seq"]), []).append((st, rec))
    return {k: sorted(v, key=repr) for k, v in out.items()}


def _got(df, value):
    out = {}
    for r in df.collect():
        out.setdefault((r.crawl_id, r.seq), []).append((r.status, r[value]))
    return {k: sorted(v, key=repr) for k, v in out.items()}


@pytest.mark.parametrize("sf", SFS)
@pytest.mark.parametrize("latin1", [False, True])
def test_decode_records(spark, sf, latin1):
    base = data_dir(sf)
    job = jobs.decode_records_latin1 if latin1 else jobs.decode_records
    assert _got(job(spark, base), "record") == _decoded(base, latin1)


def test_latin1_fallback_only_changes_decode_errors(spark):
    base = data_dir("sf0.01")
    strict = _decoded(base, False)
    loose = _decoded(base, True)
    changed = {k for k in strict if strict[k] != loose[k]}
    assert changed
    assert all(s == "decode_error" for k in changed for s, _ in strict[k])


@pytest.mark.parametrize("sf", SFS)
def test_record_payload(spark, sf):
    base = data_dir(sf)
    exp = {}
    for k, rows in _decoded(base, False).items():
        out = []
        for st, rec in rows:
            if st != "ok":
                out.append((st, None))
                continue
            parts = rec.split("\r\n\r\n", 2)
            out.append(("ok", parts[2]) if len(parts) == 3 else ("malformed_record", None))
        exp[k] = sorted(out, key=repr)
    assert _got(jobs.record_payload(spark, base), "payload") == exp
