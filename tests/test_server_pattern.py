"""Index-server pattern matching: key ranges, brute force and scan pushdown."""

import pytest

from pampa.functions.urls import server_key_range
from pampa.jobs.selection import server_pattern_match
from tests import brute
from tests.conftest import data_dir

RANGES = [
    ("*.ar", ("ar,", "ar-")),
    (" *.AR ", ("ar,", "ar-")),
    ("*.example.com", ("com,example)/", "com,example-")),
    ("example.org/*", ("org,example)/", "org,example)0")),
    ("https://www.Example.org/a", ("org,example)/a", None)),
    ("portal-ejemplo.com.ar/", ("ar,com,portal-ejemplo)/", None)),
    ("x.ar:8080/a?b=1#f", ("ar,x:8080)/a?b=1", None)),
]


@pytest.mark.parametrize("pattern,expected", RANGES)
def test_key_ranges(pattern, expected):
    assert server_key_range(pattern) == expected


@pytest.mark.parametrize("pattern", [None, "", "   ", "http://"])
def test_empty_patterns_are_rejected(pattern):
    with pytest.raises(ValueError):
        server_key_range(pattern)


def _brute(idx, pattern):
    start, end = server_key_range(pattern)
    out = []
    for r in idx.to_dict("records"):
        k = r["urlkey"]
        if k is None:
            continue
        if (k == start) if end is None else (start <= k < end):
            out.append((r["crawl_id"], r["seq"], r["url"], k))
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_stored_pattern_matches_brute_force(spark, sf):
    base = data_dir(sf)
    idx = brute.table(base, "capture_index")
    patterns = [p for p in brute.table(base, "url_patterns")["pattern"] if p is not None and p.strip()]
    assert patterns
    for p in patterns:
        try:
            server_key_range(p)
        except ValueError:
            continue
        got = sorted(tuple(r) for r in server_pattern_match(spark, base, p).collect())
        assert got == _brute(idx, p), p


def test_domain_query_excludes_look_alikes_and_bare_tld(spark):
    rows = server_pattern_match(spark, data_dir("sf0.01"), "*.ar").collect()
    assert rows
    assert all(r.urlkey.startswith("ar,") for r in rows)


def test_key_range_reaches_the_scan(spark):
    df = server_pattern_match(spark, data_dir("sf0.01"), "*.com.ar")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(urlkey" in plan and "LessThan(urlkey" in plan
