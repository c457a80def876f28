"""Hand-written expectations for unusual URLs, pages, white space, ranges and table layouts."""

import os
import time

import pytest
from pyspark.sql import functions as F

from pampa.functions.html import main_text
from pampa.functions.text import trim_text
from pampa.functions.urls import url_host
from pampa.jobs.streams import stream_match_counts
from pampa.plans.corpus_merge import write_merged
from pampa.sources.corpus import read_corpus_files
from tests.conftest import data_dir


def test_user_info_is_no_host(spark):
    urls = ["http://user:pw@/x", "http://user@/x", "http://u:p@site.ar:80/x", "http://site.ar"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in rows.select(url_host("url")).collect()] == [None, None, "site.ar", "site.ar"]


def test_custom_elements_are_kept(spark):
    page = "<p>uno</p><footer-card>x</footer-card><p>dos</p><p>tres</p>"
    text = spark.createDataFrame([(page,)], "html string").select(main_text("html")).first()[0]
    assert all(word in text for word in ("uno", "dos", "tres"))


def test_trimming_is_linear(spark):
    text = " a" + " " * 1_000_000 + "b　\t"
    rows = spark.createDataFrame([(text,)], "t string")
    start = time.monotonic()
    assert rows.select(F.length(trim_text("t"))).first()[0] == 1_000_002
    assert time.monotonic() - start < 10


def test_merge_refuses_its_input_by_any_name(spark, tmp_path):
    source = tmp_path / "corpus"
    lines = spark.createDataFrame([('{"url": "u"}',)], "line string")
    lines.write.text(str(source))
    with pytest.raises(ValueError):
        write_merged(lines, f"file://{source}", [str(source)])
    assert spark.read.text(str(source)).count() == 1
    (source / "a.jsonl").write_text('{"url": "u"}\n')
    read = read_corpus_files(spark, str(source), root=f"file://{tmp_path}")
    assert [r["path"] for r in read.collect()] == ["corpus/a.jsonl"]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("crawl_catalog", "capture_index"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    wanted = sorted(map(tuple, stream_match_counts(spark, folder).collect()))
    assert wanted and sorted(map(tuple, stream_match_counts(spark, str(tmp_path)).collect())) == wanted
