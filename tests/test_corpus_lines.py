"""Which corpus lines count as one JSON object, and appended lines keep both fields."""

import os
import subprocess
import sys

from pampa.plans.corpus_merge import append_documents
from pampa.sources.corpus import parse_lines
from tests.conftest import ROOT

# Lines made up for the test: (line, url, content, reason).
LINES = [
    ('{"url":"u","content":"c"}', "u", "c", None),
    (' {"url":"u","content":5} ', "u", None, None),
    ('{"url":"u"}{"url":"w"}', None, None, "not_json"),
    ('{"url":"u"},{"url":"w"}', None, None, "not_json"),
    ('{"url":"u"} trailing', None, None, "not_json"),
    ('{"url":"u"}]', None, None, "not_json"),
    ('{"url":"u","n":NaN}', None, None, "not_json"),
    ('{"url":"u","url":"w","content":"c"}', "w", "c", None),
    ('{"url":"u","url":7,"content":["c"]}', None, None, "no_url"),
    ('{"url":"u","content":"[1]","a":{"b":1,"b":2}}', "u", "[1]", None),
    ('{"url":"u","url":"w","content":"5"}', "w", "5", None),
    ('"{}"', None, None, "not_object"),
    ("[1]", None, None, "not_object"),
    ("null", None, None, "not_object"),
    (" ", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_one_json_object_per_line(spark):
    got = parse_lines(spark.createDataFrame([(x[0],) for x in LINES], "line string").coalesce(1)).collect()
    assert [(r.line, r.url, r.content, r.reason) for r in got] == LINES
    assert [r.ok for r in got] == [r.reason in (None, "no_url") and not r.blank for r in got]


LONG_LINE = """
from pyspark.sql import SparkSession, functions as F
from pampa.sources.corpus import parse_lines

spark = SparkSession.builder.master("local[1]").config("spark.driver.memory", "6g").config("spark.ui.enabled", "false").getOrCreate()
text = F.repeat(F.lit("x"), F.col("id").cast("int"))
line = F.concat(F.lit('{"url":"long","content":"'), text, F.lit('"}'))
parsed = parse_lines(spark.range(130_000_000, 130_000_001).select(line.alias("line")))
print(*parsed.select("url", "reason", F.char_length("content")).first())
"""


def test_a_very_long_line_is_usable():
    """In a process of its own, as the line needs more memory than the tests' session has."""
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")} | {"PYTHONPATH": ROOT}
    out = subprocess.run([sys.executable, "-c", LONG_LINE], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.split() == ["long", "None", "130000000"], out.stderr[-2000:]


def test_appended_lines_hold_both_fields(spark, tmp_path):
    old = spark.createDataFrame([("p", 0, '{"url":"a","content":"b"}')], "path string, line_no bigint, line string")
    new = spark.createDataFrame([(None, "text"), ("u", None)], "url string, content string")
    append_documents(old, new, str(tmp_path / "out"))
    lines = {r.value for r in spark.read.text(str(tmp_path / "out" / "part-1-appended")).collect()}
    assert lines == {'{"url":null,"content":"text"}', '{"url":"u","content":null}'}
