"""Captures copied into archive files of one's own."""

import os

import pytest

from pampa import jobs
from pampa.operators.outcomes import capture_outcomes
from pampa.plans.mirror import mirror_captures
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_each_capture_reads_back_from_the_new_files(spark, tmp_path, sf):
    base, out = data_dir(sf), str(tmp_path / "out")
    files, expected, failed = brute.archive_files(brute.table(base, "archive_members")), [], 0
    for r in brute.table(base, "capture_index").to_dict("records"):
        if brute.matches("*.ar", "domain", r["url"]):
            span = brute.byte_range(r["offset"], r["length"])
            raw = brute.fetch(files, r["filename"], span)[0]
            failed += raw is None
            if raw is not None:
                expected.append((r["crawl_id"], r["seq"], r["url"], bytes(raw), (r["filename"], *span)))
    got = jobs.mirror_captures(spark, base, out_dir=out).collect()
    assert sorted((r.crawl_id, r.seq, r.url, bytes(r.raw)) for r in got) == sorted(e[:4] for e in expected)
    places = {(r.filename, r.offset, r.length) for r in got}
    assert len(places) == len({e[4] for e in expected})
    # The copies fill the files without gaps.
    archives = os.path.join(out, "archives")
    sizes = {f: os.path.getsize(os.path.join(archives, f)) for f in os.listdir(archives) if not f.startswith(".")}
    ends = dict.fromkeys(sizes, 0)
    for name, offset, length in sorted(places):
        assert offset == ends[name]
        ends[name] += length
    assert ends == sizes
    assert spark.read.parquet(out + "/set_aside").count() == failed


def test_builds_from_the_copy_give_the_same_texts(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "out")
    index, members = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("capture_index", "archive_members"))
    copied = mirror_captures(index, members, out, "*.ar", file_bytes=2000)
    assert copied.columns == index.columns and len(os.listdir(out + "/archives")) > 1
    texts = [{(r.crawl_id, r.seq, r.text) for r in capture_outcomes(i, m).where("status = 'ok'").collect()}
             for i, m in ((copied, "file://" + out + "/archives"), (index.join(copied, ["crawl_id", "seq"], "left_semi"), members))]
    assert texts[0] == texts[1] and texts[0]
