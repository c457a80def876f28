import gzip

import pyarrow as pa

from pampa.functions import slices
from pampa.sources.archive import decode_records


def test_results_of_a_batch_are_handed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_BYTES", 100)
    values = ["x" * 30, None, "", *["y" * 60] * 9]
    parts = list(slices.in_slices(lambda v: v and v * 2, iter([pa.array(values), pa.array([], pa.string())]), pa.string()))
    assert [v for p in parts for v in p.to_pylist()] == [v and v * 2 for v in values]
    assert max(sum(len(v or "") for v in p.to_pylist()) for p in parts) <= 100 + 120


def test_long_records_leave_the_worker_in_parts(spark):
    # Made up: small compressed records of two megabytes each, in one batch.
    rows = [(i, gzip.compress(bytes([65 + i]) * (2 << 20)), "ok") for i in range(12)] + [(12, None, "fetch_error"), (13, b"no gzip", "ok")]
    fetched = spark.createDataFrame(rows, "seq int, raw binary, status string").coalesce(1)
    got = decode_records(fetched).selectExpr("seq", "status", "length(record)", "left(record, 1)").collect()
    assert sorted(map(tuple, got)) == [*((i, "ok", 2 << 20, chr(65 + i)) for i in range(12)), (12, "fetch_error", None, None), (13, "gzip_error", None, None)]
