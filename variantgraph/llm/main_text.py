"""The main text of a web page, found by where its text is dense.

Markup is stripped and the page becomes a list of text blocks, one per line. Text lengths are summed over a
window sliding down the lines. Main text starts where the sum surges and ends where it dives to nothing;
what lies between the first surge and the last dive is kept, short paragraphs included.

Parts that a page itself declares to be something else (navigation, footers, forms, adverts, comments and
the like) are left out, and the text goes on behind them. A part that is never closed is not left out, nor
is a form around most of the page. Text of links counts for nothing, so the sum dives at a list of links. If
a page marks its article, only lines inside it can be main text, and any text there is a surge.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from variantgraph.llm.text import map_rows

WINDOW = 3
SURGE = 80

# Elements that hold no markup run to their end, or to that of the page.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
# A tag ends before the next < outside quotes, so pages with broken tags are read in one go.
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^<>]*+>")
NAMES = re.compile(r"(?:\s|^)(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
NOT_TEXT = frozenset("nav footer aside form button menu dialog noscript template svg iframe object select".split())
ARTICLE = frozenset("article main".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu nav navbar navigation newsletter notice notices popup "
    "promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)


def _declared_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOT_TEXT or (tag == "header" and not in_article):
        return True
    if tag in ARTICLE or tag in ("html", "body") or not attributes:
        return False
    # A name counts as a whole: "cookie-notice" is one, "has-sidebar" says something about the text's own part.
    for attribute, value in NAMES.findall(attributes):
        for name in [value] if attribute.lower() == "aria-label" else value.split():
            words = re.findall(r"[a-z]+", name.lower())
            if words and NOT_TEXT_NAMES.issuperset(words):
                return True
    return False


def _closing_tags(tags: list[re.Match]) -> list[int]:
    """For each tag the place of the one that closes it; 0 for closing tags and tags never closed."""
    closed_by = [0] * len(tags)
    opened: dict[str, list[int]] = {}
    for i, found in enumerate(tags):
        tag = (found[2] or "").lower()
        if not found[1]:
            opened.setdefault(tag, []).append(i)
        elif opened.get(tag):
            closed_by[opened[tag].pop()] = i
    return closed_by


def text_lines(page: str) -> tuple[list[tuple[str, int, bool]], bool]:
    """The page's blocks as ``(text, length without links, inside an article)``, and whether it marks an article."""
    page = UNSEEN.sub(" ", page)
    tags = list(TAG.finditer(page))
    closed_by = _closing_tags(tags)
    # Text from the page's start to each tag, without that of links.
    unlinked, total, at, link_end = [], 0, 0, -1
    for i, found in enumerate(tags):
        if i > link_end:
            total += len(page[at : found.start()].strip())
        if closed_by[i] and found[2] and found[2].lower() == "a":
            link_end = max(link_end, closed_by[i])
        unlinked.append(total)
        at = found.end()

    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = article = at = i = 0
    link_end = -1
    marked = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), article > 0))
        parts.clear()
        linked = 0

    while i < len(tags):
        found = tags[i]
        text = page[at : found.start()]
        if text:
            parts.append(text)
            if i <= link_end:
                linked += len(text)
        close, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        end = closed_by[i]
        if end and _declared_other(tag, attributes, article > 0):
            if tag != "form" or 2 * (unlinked[end] - unlinked[i]) <= total:
                end_block()
                i, at = end + 1, tags[end].end()
                continue
        i, at = i + 1, found.end()
        if not tag:
            continue
        if tag == "a" and end:
            link_end = end
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if tag in ARTICLE:
            marked = True
            article = max(0, article + (-1 if close else 1))
    parts.append(page[at:])
    end_block()
    return lines, marked


def dense_stretches(lengths: list[int], surge: int) -> list[tuple[int, int]]:
    """Stretches of lines without a dive of the window sums to 0, from the first that surges to the last."""
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    stretches, start, surged = [], None, False
    first, last = len(lengths), 0
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start, surged = i, False
        surged = surged or total >= surge
        if not total and start is not None:
            while not lengths[start]:  # the window saw the text before it began
                start += 1
            stretches.append((start, i))
            if surged:
                first, last = min(first, len(stretches) - 1), len(stretches)
            start = None
    return stretches[first:last]


def main_text(page: bytes | None) -> str:
    """The main text of a page: its blocks joined by line breaks; empty if there is none."""
    lines, marked = text_lines((page or b"").decode("utf-8", "replace"))
    if marked:
        lines = [(text, len(text), True) if inside else ("", 0, False) for text, _, inside in lines]
    lengths = [n for _, n, _ in lines]
    stretches = dense_stretches(lengths, 1 if marked else SURGE) or dense_stretches(lengths, 1)
    return "\n".join(text for start, end in stretches for text, _, _ in lines[start:end] if text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every page.

    A null or empty page has the text ''. Repeated rows each get a result; an empty table gives no rows.
    Pages of any length are read whole, in time that grows with their length alone.
    """

    def rows(found: Iterator[tuple]) -> Iterable[tuple]:
        for key, url, page in found:
            text = main_text(page)
            yield key, None if url is None else url.decode(), text, len(text)

    kind = pages.select(id_col).schema[0].dataType.simpleString()
    return map_rows(pages.select(id_col, url_col, html_col), f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long", rows)
