"""Ranged reads from archive files, retries and HTTP answers.

The archive files are written by the test from the archive_members table, so
reading ranges from them must give exactly what the table-based fetch gives.
HTTP is exercised with made-up response objects, never a server.
"""

import io
import os
import urllib.error

import pytest
from pyspark.sql import functions as F

from pampa import jobs
from pampa.sources.files import (
    PermanentReadError,
    TransientReadError,
    fetch_file_ranges,
    http_range,
    retrying,
)
from pampa.sources.index import with_range
from tests import brute
from tests.conftest import data_dir


def _write_files(base, folder):
    files = brute.archive_files(brute.table(base, "archive_members"))
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return files


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_file_ranges_equal_table_fetch(spark, tmp_path, sf):
    base = data_dir(sf)
    folder = str(tmp_path / "archives")
    _write_files(base, folder)
    req = with_range(spark.read.parquet(os.path.join(base, "capture_index.parquet"))).select(
        "crawl_id", "seq", "filename", "first", "last"
    ).repartition(3)
    got = fetch_file_ranges(req, "file://" + folder, timeout_s=5, attempts=2, backoff_s=0)
    got = sorted(((r.crawl_id, r.seq, r.status, None if r.raw is None else bytes(r.raw))
                  for r in got.collect()), key=repr)
    exp = sorted(((r.crawl_id, r.seq, r.status, None if r.raw is None else bytes(r.raw))
                  for r in jobs.range_fetch(spark, base).collect()), key=repr)
    assert got == exp


def test_file_ranges_report_reasons(spark, tmp_path):
    folder = str(tmp_path / "archives")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.bin"), "wb") as f:
        f.write(b"0123456789")
    req = spark.createDataFrame(
        [(1, "a.bin", 2, 4), (2, "a.bin", 5, 10), (3, "gone.bin", 0, 1), (4, "a.bin", None, None)],
        "id int, filename string, first bigint, last bigint",
    )
    rows = {r.id: r for r in fetch_file_ranges(req, "file://" + folder, attempts=1).collect()}
    assert (bytes(rows[1].raw), rows[1].status, rows[1].error) == (b"234", "ok", None)
    assert rows[2].status == "fetch_error" and "past the end" in rows[2].error
    assert rows[3].status == "fetch_error" and "no such file" in rows[3].error
    assert rows[4].status == "invalid_range" and rows[4].raw is None


def test_decoding_follows_file_reads(spark, tmp_path):
    base = data_dir("odd")
    folder = str(tmp_path / "archives")
    _write_files(base, folder)
    from pampa.sources.archive import decode_records

    req = with_range(spark.read.parquet(os.path.join(base, "capture_index.parquet"))).select(
        "crawl_id", "seq", "filename", "first", "last"
    )
    dec = decode_records(fetch_file_ranges(req, "file://" + folder, attempts=1))
    table = {(r.crawl_id, r.seq): (r.status, r.record) for r in jobs.decode_records(spark, base).collect()}
    for r in dec.where(F.col("status") != "fetch_error").collect():
        assert (r.status, r.record) == table[(r.crawl_id, r.seq)]


def test_retrying_retries_transient_errors_only():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise TransientReadError("timed out")
        return b"ok"

    assert retrying(flaky, attempts=3, backoff_s=0, sleep=lambda s: None) == (b"ok", None)
    assert len(calls) == 3

    calls.clear()

    def missing():
        calls.append(1)
        raise PermanentReadError("no such file")

    assert retrying(missing, attempts=5, backoff_s=0, sleep=lambda s: None) == (None, "no such file")
    assert len(calls) == 1

    data, err = retrying(lambda: (_ for _ in ()).throw(TransientReadError("reset")), 2, 0, lambda s: None)
    assert data is None and "2 attempts" in err


class _Response(io.BytesIO):
    """A made-up HTTP response carrying a status code."""

    def __init__(self, status, body):
        super().__init__(body)
        self.status = status


def _opener(status=None, body=b"", error=None):
    def open_(req, timeout):
        assert timeout == 7 and req.get_header("Range") == "bytes=10-12"
        if error is not None:
            raise error
        return _Response(status, body)

    return open_


def test_http_range_answers():
    assert http_range("http://x/a", 10, 12, 7, _opener(206, b"abc")) == b"abc"
    with pytest.raises(PermanentReadError):
        http_range("http://x/a", 10, 12, 7, _opener(200, b"whole file"))
    with pytest.raises(PermanentReadError):
        http_range("http://x/a", 10, 12, 7, _opener(206, b"ab"))
    with pytest.raises(TransientReadError):
        http_range("http://x/a", 10, 12, 7, _opener(error=urllib.error.HTTPError("u", 503, "busy", {}, None)))
    with pytest.raises(PermanentReadError):
        http_range("http://x/a", 10, 12, 7, _opener(error=urllib.error.HTTPError("u", 404, "gone", {}, None)))
    with pytest.raises(TransientReadError):
        http_range("http://x/a", 10, 12, 7, _opener(error=urllib.error.URLError("refused")))
