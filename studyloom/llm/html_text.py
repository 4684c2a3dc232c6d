"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines of text, one for each block of the page. The text
lengths of a few neighbouring lines, links not counted, are then summed in a
sliding window: the sum surges where the main text begins and dives where it
ends. All lines from the first surge to the last dive are kept, and the short
ones beside them in the same element. Where the page marks its articles, the
window tells which of them hold the main text, and these are kept whole.

Notices, adverts, forms and the like within the text are known by their tags,
roles and class names. An article is never left out for what it lies in, unless
that is a menu, a footer or a side column by its very tag.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from .batches import map_texts

WINDOW = 3
SURGE = 80       # characters in a window of lines that make them main text

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
SPACES = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo br big cite code data del dfn em font i img ins kbd label mark q s "
             "samp small span strike strong sub sup td th time tt u var wbr".split())
# An element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
SCOPES = set("ul ol dl table select div section article main aside nav header footer form".split())
ASIDE_TAGS = set("head nav aside menu dialog select button footer".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies cookie-banner cookie-notice disqus footer main-menu main-nav menu "
                  "nav navbar navigation newsletter notice page-footer popup promo related related-posts "
                  "share share-buttons sharing sidebar site-footer social sponsor sponsored subscribe "
                  "toolbar".split())
HEADER_NAMES = {"header", "page-header", "site-header"}


class Line(NamedTuple):
    """A block of text, its length without links, its parent element and the marked article it lies in (or 0)."""

    text: str
    weight: int
    parent: int
    article: int


class Element(NamedTuple):
    tag: str
    number: int
    aside: bool
    by_tag: bool        # left out for a tag, so an article in it is left out too
    article: int


def _is_aside(tag: str, attrs: str, in_article: bool, forms: bool) -> bool:
    """Whether the attributes or the place of an element make it page furniture."""
    if tag == "form" and forms or tag == "header" and not in_article:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    named = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attrs)}
    names = {*named.get("class", "").split(), *named.get("id", "").split()}
    if tag == "article":
        return not names.isdisjoint(("comment", "comments"))
    return ("hidden" in named or named.get("aria-hidden") == "true"
            or "display:none" in named.get("style", "").replace(" ", "")
            or named.get("role") in ASIDE_ROLES
            or not names.isdisjoint(ASIDE_NAMES)
            or not in_article and not names.isdisjoint(HEADER_NAMES))


def text_lines(page: str, forms: bool = True) -> list[Line]:
    """The blocks of text of a page, without furniture; ``forms`` tells whether forms are some."""
    lines: list[Line] = []
    buffer: list[str] = []
    stack = [Element("", 0, False, False, 0)]
    count = linked = 0
    in_link = False

    def flush():
        nonlocal linked
        text = SPACES.sub(" ", html.unescape("".join(buffer))).strip()
        if text:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 1)
            lines.append(Line(text, max(len(text) - linked, 0), stack[at - 1].number, stack[-1].article))
        buffer.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        text = token["text"]
        if text is not None:
            if not stack[-1].aside:
                buffer.append(text)
                linked += len(text) if in_link else 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "td", "th") and not stack[-1].aside:
                buffer.append(" ")
            in_link = not token["end"] if tag == "a" else in_link
        else:
            flush()
        if token["end"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if at is not None:
                del stack[at:]
        elif tag == "body":
            stack[1:] = [Element("body", 0, False, False, 0)]
        elif tag not in VOID:
            ended = ENDS.get(tag, set()) | ({"p"} if tag not in INLINE else set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    del stack[i:]
                    break
                if stack[i].tag in SCOPES:
                    break
            around, count = stack[-1], count + 1
            marked = tag in ("article", "main")
            by_tag = around.by_tag or tag in ASIDE_TAGS
            aside = (by_tag or around.aside and (not marked or around.article > 0)
                     or _is_aside(tag, token["attrs"], around.article > 0, forms))
            if aside and not around.aside:
                flush()
            stack.append(Element(tag, count, aside, by_tag, around.article or (count if marked else 0)))
    flush()
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by line ends; empty if there is none."""
    lines = text_lines(page or "")
    if not any(line.weight for line in lines):      # a form around the whole page
        lines = text_lines(page or "", forms=False)
    if not lines:
        return ""
    weights = [line.weight for line in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(lines))]
    full = [i for i, total in enumerate(sums) if total >= min(SURGE, max(sums))]
    if 2 * sum(len(line.text) for line in lines if line.article) > sum(len(line.text) for line in lines):
        articles = {lines[i].article for i in full} - {0}
        return "\n".join(line.text for line in lines if line.article in articles)
    # a window that is full begins and ends with text that counts
    first = next(i for i in range(full[0], len(lines)) if weights[i] or not max(sums))
    last = max((i for i in range(full[-1], min(full[-1] + WINDOW, len(lines))) if weights[i]), default=len(lines) - 1)
    beside = {line.parent for line in lines[first:last + 1] if line.weight >= SURGE}
    return "\n".join(line.text for i, line in enumerate(lines) if first <= i <= last or line.parent in beside)


def extract_main_text(pages: DataFrame, html_column: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Return the columns ``keep`` and ``text, n_chars`` for every row of ``pages``.

    Whole pages are read, however long. A null or empty page has an empty text;
    rows with null or repeated ids are treated like all others.
    """
    def extract(texts):
        found = [main_text(t) for t in texts]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return map_texts(pages, list(keep), html_column, "text string, n_chars long", extract)
