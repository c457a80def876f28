"""Hand-checked input/output pairs for the column functions."""

import pytest
from pyspark.sql import functions as F

from pampa.functions import text as T
from pampa.functions.html import decode_references, extract_text, main_text
from pampa.functions.urls import match_key, pattern_filter, url_host, validate_patterns
from pampa.sources.archive import warc_payload
from pampa.sources.index import range_requests
from tests import brute

CLEAN = [
    ('a<script type="x">1\n2</script>b', "ab"),
    ("a<script>1</script>b<script>2</script>c", "abc"),
    ("a<SCRIPT>x</SCRIPT>b", "a x b"),
    ("a<script>x", "a x"),
    ("a<style>p{}</style>b", "ab"),
    ("a<b>c</b>d", "a c d"),
    ("1 < 2 y 3 > 2", "1 2"),
    ("a<>b", "a<>b"),
    ("a\n\t\u00a0\u001fb", "a b"),
    ("a &amp; b", "a   b"),
    ("a&ntilde;o", "a o"),
    ("AT&T", "AT&T"),
    ("&lt;b&gt;x", "b x"),
    ("a \u200b b", "a  b"),
    ("\ufeff a\u200db ", "ab"),
]

STEPS = [
    (T.strip_tags, "1 < 2 y 3 > 2", "1   2"),
    (T.strip_tags, "a<>b", "a<>b"),
    (T.strip_tags, "a>b<x<y<z", "a>b<x<y<z"),
    (T.strip_tags, "<a<b>c<d", " c<d"),
    (T.strip_scripts, "<script>a</script>b<script>c", "b<script>c"),
    (T.blank_entities, "&lt;b&gt;x", " b x"),
    (T.blank_entities, "& ;", "& ;"),
    (T.collapse_whitespace, "a\u200b \u3000b", "a\u200b b"),
    (T.trim_text, "\u3000 x \u200b", "x \u200b"),
    (T.strip_scripts, "<script>x", "<script>x"),
]

MAIN = [
    ('<script>t="</p>"</script><nav>menu</nav><div>ad</div><article><h1>T</h1><p><b>uno<br><p>dos</p></article><footer>f</footer>',
     "T\nuno\ndos"),
    ("<div>ad</div><MAIN><P>a&ntilde;o &amp;lt; &#8364;</P></MAIN>", "año &lt; €"),
    ('<body><div><a href="/">inicio</a> |</div><p>texto con <a href="/">un</a> enlace', "texto con un enlace"),
    ("<article><p>sin cierre", "sin cierre"),
    ("<html><head><title>t</title></head><body><!-- c --></body></html>", None),
    ("<p>&#x41;&#66;&#0;&#xD800;&#x110000;&nosuch;</p>", "AB&#0;&#xD800;&#x110000;&nosuch;"),
    ("<p>ab<a>c</a><a>d</a></p>", "abcd"),
    ("<p>texto largo del bloque <a href=x>enlace sin cierre", "texto largo del bloque enlace sin cierre"),
    ("<p>uno</p><nav>menu sin cierre <p>dos", "uno"),
    ("<p>uno</p>dos <!-- comentario sin cierre <p", "uno\ndos"),
    ("<p>a <a>b</a> c d e f <a>g", "a b c d e f g"),
    ("<p>a<a>b</a><a>c</a></p><p>keep</p>", "keep"),
    (None, None),
]

PAYLOAD = [
    ("WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n\r\n<p>hola</p>\r\n\r\n", "<p>hola</p>\r\n\r\n"),
    ("WARC/1.0\r\n\r\nHTTP/1.1 404 Not Found\r\n\r\ngone", "gone"),
    ("W\r\n\r\nH\r\n\r\na\r\n\r\nb", "a\r\n\r\nb"),
    ("W\r\n\r\nH\r\n\r\n", ""),
    ("W\r\n\r\nH", None),
    ("W\n\nH\n\nbody", None),
]

PATTERNS = [
    ("*.ar", "https://www.diario.com.ar/n", True),
    ("*.ar", "http://DIARIO.AR:8080/", True),
    ("*.ar", "http://a_b.ar/a b", True),
    ("*.ar", "http://ñandú.ar/", True),
    ("*.ar", "https://ejemplo.bar/", False),
    ("*.ar", "https://ar.example.com/x.ar", False),
    ("*.ar", "http://x.ar:pw@example.com/", False),
    ("*.example.com", "http://example.com/", True),
    ("*.example.com", "http://badexample.com/", False),
    ("example.org/*", "https://www.example.org/a", True),
    ("example.org/*", "https://example.org", True),
    ("example.org/*", "https://blog.example.org/a", False),
    ("example.org/a", "https://example.org/a#top", True),
    ("example.org/a", "https://example.org/a?x=1", False),
]

RANGES = [
    ("0", "1", "bytes=0-0"),
    ("100", "50", "bytes=100-149"),
    ("3000000000", "10", "bytes=3000000000-3000000009"),
    (" 7", "+3 ", "bytes=7-9"),
    ("-1", "10", None),
    ("5", "0", None),
    ("x", "10", None),
    (None, "10", None),
    ("", "10", None),
    ("9223372036854775807", "2", None),
    ("99999999999999999999", "1", None),
]


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("o")).collect()]


def test_cleaning_steps(spark):
    got = _one(spark, CLEAN, "i string, e string", T.clean_steps("i"))
    assert got == [e for _i, e in CLEAN]


@pytest.mark.parametrize("step,inp,exp", STEPS)
def test_single_steps(spark, step, inp, exp):
    assert _one(spark, [(inp,)], "i string", step("i")) == [exp]


def test_length_gate(spark):
    rows = [(None,), ("",), ("x" * 50,), ("ñ" * 50,), ("\U0001F600" * 26,), ("x" * 51,)]
    assert _one(spark, rows, "i string", T.long_enough("i")) == [False] * 5 + [True]


def test_main_text(spark):
    assert _one(spark, MAIN, "i string, e string", main_text("i")) == [e for _i, e in MAIN]


def test_payload(spark):
    assert _one(spark, PAYLOAD, "i string, e string", warc_payload("i")) == [e for _i, e in PAYLOAD]


def test_single_pattern_filter(spark):
    for pattern, url, exp in PATTERNS:
        assert _one(spark, [(url,)], "u string", pattern_filter(pattern, "u")) == [exp], (pattern, url)


def test_pattern_table_join_agrees(spark):
    from pampa.operators.selection import match_patterns

    pats = sorted({p for p, _u, _e in PATTERNS})
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(pats)], "pattern_id long, pattern string")
    cdf = spark.createDataFrame([("C", i, u) for i, (_p, u, _e) in enumerate(PATTERNS)],
                                "crawl_id string, seq long, url string")
    got = {(r.pattern_id, r.seq) for r in match_patterns(cdf, pdf).collect()}
    exp = set()
    for i, p in enumerate(pats):
        for j, (_p, u, _e) in enumerate(PATTERNS):
            if _one(spark, [(u,)], "u string", pattern_filter(p, "u"))[0]:
                exp.add((i, j))
    assert got == exp


def test_pattern_validation_examples(spark):
    rows = [(1, " *.AR "), (2, "http://x.ar/"), (3, "*ar"), (4, "a*b.com"), (5, ""), (6, None),
            (7, "WWW.Portal.COM.ar/Deportes/*"), (8, "example.org")]
    df = validate_patterns(spark.createDataFrame(rows, "pattern_id long, pattern string"))
    got = {r.pattern_id: (r.norm, r.kind, r.ok) for r in df.collect()}
    assert got == {
        1: ("*.ar", "domain", True),
        2: ("x.ar/", "exact", True),
        3: (None, None, False),
        4: (None, None, False),
        5: (None, None, False),
        6: (None, None, False),
        # "www." is removed before the host is lower-cased, so "WWW." stays.
        7: ("www.portal.com.ar/Deportes/*", "prefix", True),
        8: ("example.org/", "exact", True),
    }


def test_match_key(spark):
    rows = [("http://User:pw@WWW.Ejemplo.COM.ar:8080?q=1#f",), ("https://x.ar",), ("mailto:a@b",), ("http:///p",)]
    df = spark.createDataFrame(rows, "u string")
    got = [(r.h, r.k) for r in df.select(url_host("u").alias("h"), match_key("u").alias("k")).collect()]
    assert got == [("www.ejemplo.com.ar", "ejemplo.com.ar/?q=1"), ("x.ar", "x.ar/"), (None, None), (None, None)]


def test_range_requests(spark):
    df = spark.createDataFrame([("C", i, "f", o, n) for i, (o, n, _e) in enumerate(RANGES)],
                               "crawl_id string, seq long, filename string, offset string, length string")
    got = [r.byte_range for r in range_requests(df).orderBy("seq").collect()]
    assert got == [e for _o, _n, e in RANGES]


def test_entities_decode_once():
    assert decode_references("&amp;amp; &eacute; &#x1F600; &frac12;") == "&amp; é 😀 ½"


@pytest.mark.parametrize("page, text", [
    # Custom elements are other elements than those they are named after.
    ("<p>uno dos</p><article-teaser>x</article-teaser><p>tres cuatro</p>", "uno dos\nx\ntres cuatro"),
    ("<main-menu>menú</main-menu><main><p>texto</p></main><p>pie</p>", "texto"),
    ("<p><a-card>una ficha entera</a-card></p>", "una ficha entera"),
    ("<nav-bar>barra</nav-bar><p>texto</p>", "barra\ntexto"),
    # Elements end at their own end tag.
    ("<article><p>uno</p><article><p>dos</p></article><p>tres</p></article><p>no</p>", "uno\ndos\ntres"),
    ("<nav>a<nav>b</nav>c</nav><p>texto</p>", "texto"),
    ("<aside><!-- </aside> -->x</aside><p>texto</p>", "texto"),
    ("<footer><script>'</footer>'</script>x</footer><p>texto</p>", "texto"),
    ("<ARTICLE class=a>sin fin", "sin fin"),
    ("<p>antes<nav>sin fin<p>resto", "antes"),
])
def test_elements_are_matched_by_name_and_nesting(page, text):
    assert extract_text(page) == text
    assert brute.main_text(page) == text
