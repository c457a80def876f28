"""Generated strings: Spark text expressions agree with plain Python.

Strings are built from fragments that matter to the cleaning chain and the
extractor (tags, entities, white space of every kind, zero-width characters,
comments, link and block elements), so each example exercises many cases at
once.  Many strings go through one Spark job per example.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pampa.functions.html import main_text
from pampa.functions.text import clean_steps, clean_text, strip_scripts, strip_styles, strip_tags
from tests import brute

FRAGMENTS = [
    "<script>", "</script>", "<script type='x'>", "<SCRIPT>", "<style>", "</style>", "<p>", "</p>",
    "<div class=a>", "</div>", "<br/>", "<a href='/'>", "</a>", "<nav>", "</nav>", "<article>",
    "</article>", "<main>", "<!-- c -->", "<!--", "<h2>", "<li>", "<b>", "</b>", "<>", "< ", " >",
    "&amp;", "&ntilde;", "&#8364;", "&#x41;", "&#0;", "&nosuch;", "& ;", "AT&T", "&",
    " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2028", "\u3000", "\u200b", "\ufeff", "\u200d",
    "\u001f", "\u0085", "palabra", "a\u00f1o", "x" * 30, "1 < 2", "3 > 2", "\U0001F600",
]

texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=40, max_size=40))
def test_cleaning_chain_matches_python(spark, values):
    assert _run(spark, values, clean_steps) == [brute.clean_steps(v) for v in values]
    gated = _run(spark, values, clean_text)
    assert gated == [c if len(c) > 50 else None for c in (brute.clean_steps(v) for v in values)]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=40, max_size=40))
def test_main_text_matches_python(spark, values):
    assert _run(spark, values, main_text) == [brute.main_text(v) for v in values]


@pytest.mark.parametrize("value", ["", "   ", "\u200b", "<p></p>", "&amp;"])
def test_edge_values(spark, value):
    assert _run(spark, [value], clean_steps) == [brute.clean_steps(value)]
    assert _run(spark, [value], main_text) == [brute.main_text(value)]


def test_nulls_and_marker_free_text_pass_through(spark):
    values = [None, "", "sin marcas", "<<<", "a</script"]
    for step in (strip_scripts, strip_styles, strip_tags):
        assert _run(spark, values, step) == values
    assert _run(spark, [None], main_text) == [None]
