"""Plain-Python versions of the jobs, written from their definitions, for tests.

They read the Parquet tables with pandas and loop over rows; slow but easy to
check by eye.  Spark results are compared with them on small tables.
"""

from __future__ import annotations

import gzip
import html.entities
import json
import os
import re
import zlib

import pandas as pd

WS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WS_RE = "[" + re.escape(WS) + "]"


def table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


# ---------------------------------------------------------------- cleaning

def clean_steps(s):
    if s is None:
        return None
    s = re.sub(r"<script[^>]*>.*?</script>", "", s, flags=re.S)
    s = re.sub(r"<style[^>]*>.*?</style>", "", s, flags=re.S)
    s = re.sub(r"<[^>]+>", " ", s)
    s = re.sub(WS_RE + "+", " ", s)
    s = re.sub(r"&[#0-9A-Za-z]+;", " ", s)
    s = re.sub("[\u200b\u200c\u200d\ufeff]", "", s)
    return s.strip(WS)


def clean_text(s):
    c = clean_steps(s)
    return c if c is not None and len(c) > 50 else None


# ---------------------------------------------------------------- main text

BLOCKS = "p div br h1 h2 h3 h4 h5 h6 li tr td th section blockquote pre".split()


def _decode_refs(s):
    """Each "&...;" whose inside names a character becomes that character."""
    head, *rest = s.split("&")
    for piece in rest:
        ref, semicolon, tail = piece.partition(";")
        char = html.entities.html5.get(ref + ";") if ref.isascii() and ref.isalnum() else None
        digits, base, allowed = ref[1:], 10, "0123456789"
        if ref[:2] in ("#x", "#X"):
            digits, base, allowed = ref[2:], 16, "0123456789abcdefABCDEF"
        if ref[:1] == "#" and digits and not digits.strip(allowed):
            code = int(digits, base)
            char = chr(code) if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF else None
        head += char + tail if semicolon and char else "&" + piece
    return head


def _html_tokens(page):
    """Texts as (None, text, False) and tags as (name, "", whether it closes); comments are gone, scripts stay whole."""
    out, i, raw = [], 0, None
    while i < len(page):
        end = page.find(">", i)
        if raw:  # inside a script or style only its own end tag counts
            here = page[i:].lower()
            if here.startswith("</" + raw) and here[len(raw) + 2:][:1] in tuple("\t\n\v\f\r />"):
                raw = None
            else:
                i += 1
                continue
        if page.startswith("<!--", i):
            close = page.find("-->", i + 4)
            i = close + 3 if close >= 0 else len(page)
            continue
        inside = page[i + 1:end] if page[i] == "<" and end >= 0 else ""
        name = inside.removeprefix("/")
        if name[:1].isascii() and name[:1].isalpha() or inside[:1] in ("!", "?"):
            for stop in "\t\n\v\f\r />":
                name = name.split(stop)[0]
            out.append((name.lower(), "", inside[0] == "/"))
            raw = name.lower() if name.lower() in ("script", "style") and inside[0] != "/" else None
            i = end + 1
        else:
            out.append((None, page[i], False))
            i += 1
    return out


def _element(tokens, start):
    """The place of the end tag of the element that opens at ``start``."""
    name, depth = tokens[start][0], 0
    for i in range(start, len(tokens)):
        if tokens[i][0] == name:
            depth += -1 if tokens[i][2] else 1
            if depth == 0:
                return i
    return len(tokens)


def _squash(chars):
    s = "".join(" " if c in WS else c for c in chars)
    return " ".join(word for word in s.split(" ") if word)


def main_text(page):
    if page is None:
        return None
    tokens, kept, i = _html_tokens(page), [], 0
    while i < len(tokens):
        if tokens[i][0] in ("script", "style", "head", "nav", "aside", "footer") and not tokens[i][2]:
            i = _element(tokens, i) + 1
        else:
            kept.append(tokens[i])
            i += 1
    for wanted in ("article", "main"):
        places = [i for i, (name, _, closes) in enumerate(kept) if name == wanted and not closes]
        if places:
            kept = kept[places[0] + 1:_element(kept, places[0])]
            break
    blocks, linked = [([], [])], False
    for name, char, closes in kept:
        if name in BLOCKS:
            blocks.append(([], []))
            linked = False
        elif name == "a":
            linked = not closes
        elif name is None:
            blocks[-1][0].append(char)
            if linked:
                blocks[-1][1].append(char)
    texts = [(_squash(text), _squash(links)) for text, links in blocks]
    return _decode_refs("\n".join(t for t, n in texts if t and len(n) * 2 <= len(t))) or None


# ---------------------------------------------------------------- ranges and archive

def parse_int(v):
    if v is None:
        return None
    s = str(v).strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    x = int(s)
    return x if -(2**63) <= x < 2**63 else None


def byte_range(offset, length):
    o, n = parse_int(offset), parse_int(length)
    if o is None or n is None or o < 0 or n <= 0 or o + n - 1 >= 2**63:
        return None
    return o, o + n - 1


def archive_files(members):
    files = {}
    for fn, grp in members.groupby("filename"):
        grp = grp.drop_duplicates(["offset"]).sort_values("offset")
        files[fn] = b"".join(bytes(m) for m in grp["member"])
    return files


def fetch(files, filename, rng):
    if rng is None:
        return None, "invalid_range"
    data = files.get(filename)
    if data is None or rng[1] >= len(data):
        return None, "fetch_error"
    return data[rng[0]: rng[1] + 1], "ok"


def gunzip(raw):
    out = []
    while raw:
        d = zlib.decompressobj(wbits=31)
        out.append(d.decompress(raw))
        if not d.eof:
            raise zlib.error("truncated")
        raw = d.unused_data
    return b"".join(out)


def outcome(files, row):
    raw, st = fetch(files, row["filename"], byte_range(row["offset"], row["length"]))
    if st != "ok":
        return st, None
    try:
        data = gunzip(raw)
    except (zlib.error, EOFError):
        return "gzip_error", None
    try:
        rec = data.decode("utf-8")
    except UnicodeDecodeError:
        return "decode_error", None
    parts = rec.split("\r\n\r\n", 2)
    if len(parts) < 3:
        return "malformed_record", None
    m = main_text(parts[2])
    if not m:
        return "no_text", None
    c = clean_steps(m)
    if len(c) <= 50:
        return "too_short", None
    return "ok", c


def capture_outcomes(base):
    idx = table(base, "capture_index")
    files = archive_files(table(base, "archive_members"))
    rows = []
    for r in idx.to_dict("records"):
        st, txt = outcome(files, r)
        rows.append((r["crawl_id"], r["seq"], r["url"], st, txt))
    return pd.DataFrame(rows, columns=["crawl_id", "seq", "url", "status", "text"])


# ---------------------------------------------------------------- URLs

def _before(text, stops):
    """``text`` up to the first of the characters ``stops``, and the rest."""
    at = min([text.index(c) for c in stops if c in text], default=len(text))
    return text[:at], text[at:]


def host_and_key(url):
    scheme, found, rest = (url or "").partition("://")
    if not found or not scheme or any(c in scheme for c in ":/?#"):
        return None, None
    authority, rest = _before(rest, "/?#")
    host = authority.rpartition("@")[2].partition(":")[0].lower()
    if not host:
        return None, None
    path, rest = _before(rest, "?#")
    query = _before(rest, "#")[0]
    return host, host.removeprefix("www.") + (path or "/") + query


def norm_pattern(p):
    if p is None:
        return None, None
    p = p.strip(WS)
    p = re.sub(r"^[^:/?#]+://", "", p)
    if p.startswith("www."):
        p = p[4:]
    m = re.match(r"^([^/?#]*)(.*)$", p, re.S)
    n = m.group(1).lower() + m.group(2)
    if re.fullmatch(r"\*\.[^*]+", n, re.S):
        return n, "domain"
    if re.fullmatch(r"[^*]+\*", n, re.S):
        return n, "prefix"
    if re.fullmatch(r"[^*]+", n, re.S):
        return (n if "/" in n else n + "/"), "exact"
    return None, None


def matches(norm, kind, url):
    host, key = host_and_key(url)
    if host is None or kind is None:
        return False
    hnw = host[4:] if host.startswith("www.") else host
    if kind == "domain":
        d = norm[2:]
        return hnw == d or hnw.endswith("." + d)
    if kind == "prefix":
        return key.startswith(norm[:-1])
    return key == norm


# ---------------------------------------------------------------- corpus lines

def parse_line(line):
    """(ok, url, content, reason) as a merge sees a line."""
    if line.strip(WS) == "":
        return False, None, None, None
    try:
        v = json.loads(line)
    except ValueError:
        return False, None, None, "not_json"
    if not isinstance(v, dict):
        return False, None, None, "not_object"
    url = v.get("url") if isinstance(v.get("url"), str) else None
    content = v.get("content") if isinstance(v.get("content"), str) else None
    return True, url, content, (None if url is not None else "no_url")


def is_merge_input(path):
    return re.fullmatch(r"corpus/[^/]*\.jsonl", path) is not None


def stored_url_set(base):
    lines = table(base, "stored_corpus")
    out = set()
    for line in lines["line"]:
        ok, url, _c, _r = parse_line(line)
        if url is not None:
            out.add(url)
    return out


def merge(base):
    lines = table(base, "stored_corpus")
    best = {}
    for r in lines.to_dict("records"):
        if not is_merge_input(r["path"]):
            continue
        ok, url, content, reason = parse_line(r["line"])
        if url is None:
            continue
        k = (r["path"].encode("utf-8"), r["line_no"])
        if url not in best or k < best[url][0]:
            best[url] = (k, r["path"], r["line_no"], r["line"], content)
    return best


__all__ = ["gzip"]
