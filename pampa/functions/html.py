"""Main-text extraction from HTML.

The extractor is a heuristic in the spirit of shallow-text-feature boilerplate
detection (Kohlschuetter et al., "Boilerplate Detection using Shallow Text
Features", WSDM 2010): it removes elements that are boilerplate by their tag,
keeps the main article when the page marks one, splits the rest into blocks
and drops blocks dominated by link text.

1. Remove comments and ``script``, ``style``, ``head``, ``nav``, ``aside`` and
   ``footer`` elements with their content.
2. Keep the first ``article`` element, else the first ``main``, else all.
3. Split into blocks at every opening or closing block-level tag.
4. Delete other tags in each block, collapse white space, trim; drop empty
   blocks and blocks where text inside ``a`` elements is more than half.  A link
   ends with its block at the latest.
5. Join blocks with ``\\n`` and decode character references once.

Tag names match as a whole and in any case: ``article-teaser`` is no
``article``.  An element ends at the end tag that belongs to it, so elements
may nest; tags inside comments and scripts don't count.  An element without an
end tag runs to the end of the page.

Regular expressions can't pair nested tags, and Spark has no function that
does, so a page is scanned in Python, in Arrow batches.  The scan goes forward
only: its time grows with the length of the page, whatever the page holds.
"""

from __future__ import annotations

import html.entities
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pampa.functions.slices import in_slices
from pampa.session import ship_package

BOILERPLATE_TAGS = ("script", "style", "head", "nav", "aside", "footer")
# Elements whose content is no markup.
RAW_TAGS = ("script", "style")
BLOCK_TAGS = frozenset(
    "p div br h1 h2 h3 h4 h5 h6 li tr td th section blockquote pre".split()
)

# A tag name ends before white space, "/" or ">".
_NAME_END = r"(?=[\x09-\x0D\x20/>])"


def _tags(*names: str) -> re.Pattern:
    """Finds a comment's start, or the start of a tag of one of the elements (groups: slash, name)."""
    return re.compile(rf"<!--|<(/?)({'|'.join(names)}){_NAME_END}", re.IGNORECASE | re.ASCII)


_BOILERPLATE = _tags(*BOILERPLATE_TAGS)
# What matters inside an element: its own tags, and what can hide them.
_INSIDE = {name: _tags(name, *RAW_TAGS) for name in ("head", "nav", "aside", "footer", "article", "main")}
_RAW_END = {name: re.compile(rf"</{name}{_NAME_END}", re.IGNORECASE | re.ASCII) for name in RAW_TAGS}
# A tag starts with a letter, "/", "!" or "?" right after "<"; "a < b" is prose.
_ANY_TAG = re.compile(r"<(?:(/?)([A-Za-z][^\x09-\x0D\x20/>]*)|[!?])")

# Character references: "&name;" (HTML5 names), "&#123;" and "&#x7B;".
_REFERENCE = re.compile(r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);")
# HTML5 named references from Python's standard library, "amp" -> "&" (only
# the forms that end in ";").
_NAMED = {k[:-1]: v for k, v in html.entities.html5.items() if k.endswith(";")}


def _replace_reference(m: re.Match) -> str:
    ref = m.group(1)
    if ref[0] == "#":
        hexa = ref[1] in "xX"
        digits = (ref[2:] if hexa else ref[1:]).lstrip("0") or "0"
        if len(digits) > 8:
            return m.group(0)
        cp = int(digits, 16 if hexa else 10)
        if 0 < cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF:
            return chr(cp)
        return m.group(0)
    return _NAMED.get(ref, m.group(0))


def decode_references(text: str) -> str:
    """Decode character references once; unknown or out-of-range ones stay."""
    return _REFERENCE.sub(_replace_reference, text) if "&" in text else text


def _after(page: str, end: str, start: int) -> int:
    """The position behind the next ``end``, or the end of the page."""
    at = page.find(end, start)
    return len(page) if at < 0 else at + len(end)


def _element_end(page: str, name: str, start: int) -> tuple[int, int]:
    """Where the content of an element that begins at ``start`` ends, and where its end tag does."""
    if name in RAW_TAGS:
        m = _RAW_END[name].search(page, start)
        return (m.start(), _after(page, ">", m.end())) if m else (len(page), len(page))
    depth = 1
    while m := _INSIDE[name].search(page, start):
        if m.group(2) is None:
            start = _after(page, "-->", m.end())
            continue
        start = _after(page, ">", m.end())
        found = m.group(2).lower()
        if found == name:
            depth += -1 if m.group(1) else 1
            if depth == 0:
                return m.start(), start
        elif not m.group(1):
            start = _element_end(page, found, start)[1]
    return len(page), len(page)


def without_boilerplate(page: str) -> str:
    """``page`` without comments and boilerplate elements."""
    kept, start, at = [], 0, 0
    while m := _BOILERPLATE.search(page, at):
        if m.group(2) is None:
            end = _after(page, "-->", m.end())
        elif m.group(1):
            at = m.end()  # an end tag of no open element
            continue
        elif (opened := page.find(">", m.end())) < 0:
            # No later tag is complete; a comment can still begin.
            comment = page.find("<!--", m.end())
            return "".join([*kept, page[start:comment if comment >= 0 else len(page)]])
        else:
            end = _element_end(page, m.group(2).lower(), opened + 1)[1]
        kept.append(page[start:m.start()])
        start = at = end
    return "".join([*kept, page[start:]])


def main_element(page: str) -> str:
    """The content of the first ``article`` element, else of the first ``main``, else all of ``page``."""
    for name in ("article", "main"):
        at = 0
        while m := _INSIDE[name].search(page, at):
            at = m.end()
            if m.group(2) is not None and m.group(2).lower() == name and not m.group(1):
                opened = page.find(">", m.end())
                if opened < 0:
                    break
                return page[opened + 1:_element_end(page, name, opened + 1)[0]]
    return page


def _squash(pieces: list[str]) -> str:
    """The pieces in one, with one space for each run of white space and none at the ends."""
    return " ".join("".join(pieces).split())


def text_blocks(page: str) -> list[str]:
    """The texts of the blocks that are neither empty nor mostly links."""
    blocks, text, links, in_link, at = [], [], [], False, 0

    def add(piece: str) -> None:
        text.append(piece)
        if in_link:
            links.append(piece)

    def finish() -> None:
        block = _squash(text)
        if block and 2 * len(_squash(links)) <= len(block):
            blocks.append(block)
        text.clear()
        links.clear()

    while m := _ANY_TAG.search(page, at):
        end = page.find(">", m.end())
        if end < 0:
            break
        add(page[at:m.start()])
        at = end + 1
        name = (m.group(2) or "").lower()
        if name in BLOCK_TAGS:
            finish()
            in_link = False
        elif name == "a":
            in_link = not m.group(1)
    add(page[at:])
    finish()
    return blocks


def extract_text(page: str | None) -> str | None:
    """Main text of one page, or None when nothing is left."""
    if page is None:
        return None
    blocks = text_blocks(main_element(without_boilerplate(page)))
    return decode_references("\n".join(blocks)) or None


@F.arrow_udf(StringType())
def _extract_texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_slices(extract_text, pages, pa.string())


def main_text(html_col: Column | str) -> Column:
    """Main text of an HTML page, or null when nothing is left."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return _extract_texts(F.col(html_col) if isinstance(html_col, str) else html_col)
