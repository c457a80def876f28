"""Generated URLs and patterns: Spark URL keys and matching agree with plain Python.

The URLs are made up for the test from parts that stress parsing: schemes,
user info, ports, ``www.``, upper-case and non-ASCII hosts, look-alike
domains, empty paths, queries and fragments.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pampa.functions.urls import match_key, pattern_filter, url_host
from pampa.operators.selection import match_patterns
from tests import brute

SCHEMES = ["http://", "https://", "HTTP://", "ftp://", "", "//", "http:/"]
USERS = ["", "user@", "a:b@", "x.ar:pw@"]
HOSTS = ["diario.com.ar", "www.diario.com.ar", "DIARIO.AR", "ejemplo.bar", "ar.example.com", "a_b.ar",
         "ñandú.ar", "example.org", "blog.example.org", "www.example.org", "ar", ""]
PORTS = ["", ":8080", ":"]
PATHS = ["", "/", "/a", "/a b", "/x.ar", "/A/B/"]
QUERIES = ["", "?x=1", "?"]
FRAGMENTS = ["", "#top", "#"]
PATTERNS = ["*.ar", "*.com.ar", "*.example.com", "*.AR", "example.org/*", "example.org/a", "example.org",
            "www.example.org/A/*", "portal*", "http://x.ar/", "diario.com.ar/*", "*.ñandú.ar"]

urls = st.builds(
    lambda *parts: "".join(parts),
    st.sampled_from(SCHEMES), st.sampled_from(USERS), st.sampled_from(HOSTS), st.sampled_from(PORTS),
    st.sampled_from(PATHS), st.sampled_from(QUERIES), st.sampled_from(FRAGMENTS),
)


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, url string")


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(urls, min_size=60, max_size=60))
def test_host_and_match_key(spark, values):
    df = _frame(spark, values).select("seq", url_host("url").alias("h"), match_key("url").alias("k"))
    got = [(r.h, r.k) for r in df.orderBy("seq").collect()]
    assert got == [brute.host_and_key(v) for v in values]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(urls, min_size=60, max_size=60))
def test_pattern_filter_and_pattern_join(spark, values):
    df = _frame(spark, values)
    pats = spark.createDataFrame([(i, p) for i, p in enumerate(PATTERNS)], "pattern_id long, pattern string")
    joined = {(r.pattern_id, r.seq) for r in match_patterns(df.withColumn("crawl_id", F.lit("C")), pats).collect()}
    for pid, p in enumerate(PATTERNS):
        norm, kind = brute.norm_pattern(p)
        expected = {i for i, v in enumerate(values) if brute.matches(norm, kind, v)}
        got = {r.seq for r in df.where(pattern_filter(p, "url")).collect()}
        assert got == expected, p
        assert {s for q, s in joined if q == pid} == expected, p
