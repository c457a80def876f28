"""URL keys and URL-pattern matching as Spark Column expressions.

A capture is selected by comparing a *match key* derived from its URL with a
normalised pattern.  The match key is the lower-cased host without one leading
``www.``, followed by the path (``/`` when empty) and the query.  Scheme, user
info, port and fragment never enter the key.  Keys are for matching only:
deduplication and skipping stored URLs always use the untouched URL string.

Three pattern kinds are accepted:

* ``*.d``  (domain)  the host without ``www.`` is ``d`` or ends in ``.d``
* ``p*``   (prefix)  the match key starts with ``p``
* ``p``    (exact)   the match key equals ``p``

Any other use of ``*`` is rejected.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pampa.functions.text import materialize, trim_text

# scheme "://" [user info "@"] host [":" port] path ["?" query] ["#" fragment]
URL_RE = r"^[^:/?#]+://(?:[^/?#]*@)?+([^/?#:]+)(?::[^/?#]*)?([^?#]*)(\?[^#]*)?"
SCHEME_RE = r"^[^:/?#]+://"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL, or null when it has no scheme or no host."""
    u = _col(url)
    host = F.regexp_extract(u, URL_RE, 1)
    return F.when(host != "", F.lower(host))


def strip_www(host: Column | str) -> Column:
    """Remove one leading ``www.``."""
    return F.regexp_replace(_col(host), r"^www\.", "")


def match_key(url: Column | str) -> Column:
    """Host without ``www.`` + path (``/`` if empty) + query, or null without a host."""
    u = _col(url)
    host = url_host(u)
    path = F.regexp_extract(u, URL_RE, 2)
    query = F.regexp_extract(u, URL_RE, 3)
    return F.when(
        host.isNotNull(),
        F.concat(strip_www(host), F.when(path == "", F.lit("/")).otherwise(path), query),
    )


def reversed_host(host: Column | str) -> Column:
    """Host labels in reverse order, each followed by ``,``: ``ar,com,diario,``.

    ``www.`` is removed first.  A domain pattern ``*.d`` then selects exactly
    the rows whose reversed host starts with ``reversed_host(d)``, which a
    Parquet scan can evaluate from column statistics.
    """
    h = _col(host)
    labels = F.reverse(F.split(strip_www(h), r"\.", -1))
    return F.when(h.isNotNull(), F.concat(F.array_join(labels, ","), F.lit(",")))


def variant_key(url: Column | str) -> Column:
    """URL lower-cased, cut at the first ``#``, then without one trailing ``/``."""
    u = F.lower(_col(url))
    no_frag = F.regexp_replace(u, "(?s)#.*", "")
    return F.regexp_replace(no_frag, r"/\z", "")


def host_suffixes(host_nowww: Column | str) -> Column:
    """All label suffixes of a host: ``a.b.c`` gives ``[a.b.c, b.c, c]``."""
    labels = F.split(_col(host_nowww), r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."),
    )


# ---------------------------------------------------------------- patterns


def normalize_pattern(pattern: Column | str) -> Column:
    """Trimmed pattern without ``scheme://`` and one ``www.``, host part lower-cased."""
    p = _col(pattern)
    trimmed = trim_text(p)
    no_scheme = F.regexp_replace(trimmed, SCHEME_RE, "")
    no_www = F.regexp_replace(no_scheme, r"^www\.", "")
    host_part = F.regexp_extract(no_www, r"(?s)^([^/?#]*)(.*)$", 1)
    rest = F.regexp_extract(no_www, r"(?s)^([^/?#]*)(.*)$", 2)
    return F.concat(F.lower(host_part), rest)


def pattern_kind(norm: Column | str) -> Column:
    """``domain``, ``prefix``, ``exact`` or null (rejected) for a normalised pattern."""
    n = _col(norm)
    return (
        F.when(n.rlike(r"^\*\.[^*]+$"), F.lit("domain"))
        .when(n.rlike(r"^[^*]+\*$"), F.lit("prefix"))
        .when(n.rlike(r"^[^*]+$"), F.lit("exact"))
    )


def validate_patterns(patterns_df, pattern_col: str = "pattern"):
    """Add ``norm``, ``kind`` and ``ok`` to a DataFrame of user patterns.

    Exact patterns without ``/`` get one appended, so ``x.ar`` means ``x.ar/``.
    Rejected patterns (null, empty after normalising, misplaced ``*``) get
    ``ok = false`` with null ``norm`` and ``kind``.
    """
    # The normal form is computed once behind a barrier (see materialize), not
    # re-inlined into every expression that uses it.
    df = materialize(patterns_df, "_norm0", normalize_pattern(pattern_col))
    norm0 = F.col("_norm0")
    kind0 = pattern_kind(norm0)
    norm1 = F.when(
        (kind0 == "exact") & ~norm0.contains("/"), F.concat(norm0, F.lit("/"))
    ).otherwise(norm0)
    ok = F.coalesce(kind0.isNotNull(), F.lit(False))
    return df.select(
        *patterns_df.columns,
        F.when(ok, norm1).alias("norm"),
        F.when(ok, kind0).alias("kind"),
        ok.alias("ok"),
    )


def pattern_matches(host: Column | str, key: Column | str, norm: Column | str, kind: Column | str) -> Column:
    """Whether a capture (host, match key) is selected by a normalised pattern column."""
    h = strip_www(_col(host))
    k = _col(key)
    n = _col(norm)
    t = _col(kind)
    d = F.substring(n, 3, 1 << 30)
    prefix = F.regexp_replace(n, r"\*$", "")
    cond = (
        F.when(t == "domain", (h == d) | h.endswith(F.concat(F.lit("."), d)))
        .when(t == "prefix", k.startswith(prefix))
        .when(t == "exact", k == n)
        .otherwise(F.lit(False))
    )
    return F.coalesce(cond & h.isNotNull(), F.lit(False))


_PY_WS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def parse_pattern(pattern: str | None) -> tuple[str, str]:
    """Normalise one user pattern on the driver: returns ``(norm, kind)``.

    Mirrors :func:`validate_patterns` so that a single pattern given as a job
    parameter becomes a plain filter that Spark can push into the scan.
    Raises ``ValueError`` for a rejected pattern.
    """
    if pattern is None:
        raise ValueError("URL pattern is null")
    p = pattern.strip(_PY_WS)
    p = re.sub(r"^[^:/?#]+://", "", p)
    p = re.sub(r"^www\.", "", p)
    m = re.match(r"^([^/?#]*)(.*)$", p, re.S)
    norm = m.group(1).lower() + m.group(2)
    if re.fullmatch(r"\*\.[^*]+", norm, re.S):
        kind = "domain"
    elif re.fullmatch(r"[^*]+\*", norm, re.S):
        kind = "prefix"
    elif re.fullmatch(r"[^*]+", norm, re.S):
        kind = "exact"
        if "/" not in norm:
            norm += "/"
    else:
        raise ValueError(f"rejected URL pattern: {pattern!r}")
    return norm, kind


def pattern_filter(pattern: str, url: Column | str) -> Column:
    """Filter condition selecting the URLs that one literal pattern matches."""
    norm, kind = parse_pattern(pattern)
    host = url_host(url)
    h = strip_www(host)
    if kind == "domain":
        d = norm[2:]
        cond = (h == F.lit(d)) | h.endswith("." + d)
    elif kind == "prefix":
        cond = match_key(url).startswith(norm[:-1])
    else:
        cond = match_key(url) == F.lit(norm)
    return F.coalesce(cond & host.isNotNull(), F.lit(False))


def host_filter(pattern: str, rhost: Column | str) -> Column | None:
    """What the :func:`reversed_host` of every URL that a pattern selects fulfils; None if the pattern names no whole host.

    A plain comparison of one column, which a Parquet scan checks against its statistics.
    """
    norm, kind = parse_pattern(pattern)
    host, slash, _ = norm.removeprefix("*.").partition("/")
    key = ",".join(reversed(host.split("."))) + ","
    if kind == "domain":
        return _col(rhost).startswith(key)
    return _col(rhost) == key if slash else None


# ------------------------------------------------------- index-server ranges


def _sort_key(body: str) -> str:
    """Sort key of a lower-cased ``host[:port][/path][?query]``: reversed host labels.

    ``www.example.com/a`` gives ``com,example)/a``; an empty path becomes
    ``/`` and a fragment is dropped, as in the index's own ``urlkey``.
    """
    body = body.split("#", 1)[0]
    m = re.match(r"^([^/?]*)(.*)$", body, re.S)
    host, rest = m.group(1), m.group(2)
    host = re.sub(r"^www\.", "", host)
    port = ""
    if ":" in host:
        host, port = host.split(":", 1)
        port = ":" + port
    if not rest.startswith("/"):
        rest = "/" + rest
    return ",".join(reversed(host.split("."))) + port + ")" + rest


def _next_key(key: str) -> str:
    """The smallest string above every string that starts with ``key``."""
    return key[:-1] + chr(ord(key[-1]) + 1)


def server_key_range(pattern: str | None) -> tuple[str, str | None]:
    """``(start, end)`` of the ``urlkey`` range an index server scans for a pattern.

    The server compares patterns with its sorted capture keys rather than with
    parsed URLs.  The pattern is trimmed, lower-cased and stripped of its
    scheme.  ``*.d`` is a domain query: keys from ``D,`` (a top-level domain)
    or ``D)/`` (any other domain) up to ``D-``, where ``D`` is the reversed
    domain, so subdomains are included but the bare top-level name is not.
    ``p*`` is a prefix query: every key starting with the key of ``p``.  Any
    other pattern is an exact query (``end`` is None): the key must equal the
    pattern's key.
    """
    if pattern is None:
        raise ValueError("URL pattern is null")
    p = re.sub(r"^[^:/?#]+://", "", pattern.strip(_PY_WS).lower())
    if not p:
        raise ValueError("URL pattern is empty")
    if p.startswith("*."):
        host = re.sub(r"^www\.", "", re.split(r"[/?#]", p[2:], maxsplit=1)[0])
        rev = ",".join(reversed(host.split(".")))
        return (rev + ("," if "," not in rev else ")/"), rev + "-")
    if p.endswith("*"):
        start = _sort_key(p[:-1])
        return start, _next_key(start)
    return _sort_key(p), None
