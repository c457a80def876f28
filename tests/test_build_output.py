"""Builds that continue the output of an earlier one."""

import pytest

from pampa import jobs
from tests.conftest import data_dir


def _lines(spark, out):
    return sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(f"{out}/corpus").collect())


@pytest.mark.parametrize("build", [jobs.build_raw_corpus, jobs.build_clean_corpus])
def test_a_second_build_adds_only_what_is_missing(spark, tmp_path, build):
    base = data_dir("sf0.001")
    whole = sorted((r.crawl_id, r.seq) for r in build(spark, base).collect())
    out = str(tmp_path / "out")
    part = build(spark, base, "*.com.ar", out_dir=out).collect()
    rest = build(spark, base, out_dir=out).collect()
    assert part and rest
    assert sorted((r.crawl_id, r.seq) for r in part + rest) == whole
    lines = _lines(spark, out)
    assert len(lines) == len(whole)
    assert build(spark, base, out_dir=out).count() == 0
    assert _lines(spark, out) == lines
