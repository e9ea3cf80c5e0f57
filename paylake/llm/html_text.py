"""Main text of web pages by composite text density.

Each node of a page gets its characters per tag, lowered where much of the text
is links.  The article lies where the densities of a node's children add up to
the most.  From there the selection widens to the surrounding nodes as long as
they stay as dense as the sparsest node between the article and the page body.
Parts that are never article text (menus, forms, scripts, notices, adverts,
reader comments and the like) are left out from the start.  A class or id name
alone drops no element that holds an article, or most of the text of a page
without one, except for reader comments.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "script style noscript template head title nav aside footer form button select textarea option iframe object "
    "svg canvas menu dialog".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(("article", "main"))
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu".split())
# Words in class and id names of page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social related recommended comment comments "
    "commentlist disqus respond reply replies pagination pager toolbar widget".split())
# Those for what readers wrote, which is often longer than the article.
COMMENTS = frozenset("comment comments commentlist disqus respond reply replies".split())
# Words that may stand beside them; with any other word a name says nothing ("related-work", "share-price").
GENERIC = frozenset(
    "area articles bar block body bottom box btn button buttons center col column container content footer form global "
    "group header icons inner item items left links list main message module news outer page panel posts primary right "
    "row secondary section site slot social stories text thread title top unit wrap wrapper".split())
_NAME_PART = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[A-Z])")
# Start tags that end an open paragraph or list item.
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split())
_P = frozenset(("p",))
_HOLDS_P = _ENDS_P - {"p"}
_ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"},
          "option": {"select"}}


def is_skipped(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element is never article text, by its tag, role or style."""
    if tag in SKIPPED or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or tag in ("html", "body"):
        return False
    return any(name == "hidden" or name == "role" and (value or "").lower() in ROLES
               or name == "style" and "display:none" in (value or "").replace(" ", "").lower() for name, value in attrs)


def furniture_words(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """The words for page furniture in the first class or id name that consists of such."""
    for name, value in attrs:
        if name in ("class", "id"):
            for label in (value or "").split():
                parts = frozenset(p.lower() for p in _NAME_PART.split(label) if p and not p.isdigit())
                if parts & FURNITURE and parts <= FURNITURE | GENERIC:
                    return parts & FURNITURE
    return frozenset()


class Page(HTMLParser):
    """A page as flat lists of nodes, parents first, and of its text pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.skipped, self.article = ["#page"], [0], [False], [False]
        self.named: list[frozenset[str]] = [frozenset()]
        self.open = [0]
        self.n_open: dict[str, int] = {}
        self.block = 0
        self.text: list[tuple[int, int, str]] = []  # node, block, characters
        self.feed(html)
        self.close()

    def _leave(self, wanted: set[str] | frozenset[str], barrier: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of the wanted tags and all within it."""
        for tag in wanted:
            if self.n_open.get(tag):
                break
        else:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in wanted:
                for node in self.open[depth:]:
                    self.n_open[self.tags[node]] -= 1
                del self.open[depth:]
                return
            if tag in barrier:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_P:
            self._leave(_P, _HOLDS_P)
        elif tag in _ENDS_SAME:
            self._leave(_ENDS_SAME[tag], _HOLDS[tag])
        if tag not in INLINE:
            self.block += 1
        parent = self.open[-1]
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.article.append(self.article[parent] or tag in ARTICLE)
        self.skipped.append(self.skipped[parent] or is_skipped(tag, attrs, self.article[parent]))
        self.named.append(furniture_words(attrs) if attrs and tag not in ("html", "body") else frozenset())
        if tag == "br" and not self.skipped[node]:
            self.text.append((node, self.block, " "))
        if tag not in VOID:
            self.open.append(node)
            self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in VOID:
            self._leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1]]:
            self.text.append((self.open[-1], self.block, data))


def _density(chars: int, links: int, tags: int, link_tags: int, body_chars: int, body_links: int) -> float:
    """Characters per tag, adjusted by how much of the text and tags are links."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - links, 1) * links + body_links / max(body_chars, 1) * chars + math.e)
    plain = chars / max(links, 1) * max(tags, 1) / max(link_tags, 1)
    return chars / max(tags, 1) * max(math.log(plain), 0.0) / base


def drop_named_furniture(page: Page) -> None:
    """Skip what its class or id name calls furniture, unless the article is in it."""
    n = len(page.tags)
    plain, holds_article = [0] * n, [False] * n
    for node, _, piece in page.text:
        plain[node] += len(piece) - piece.count(" ")
    for node in range(n - 1, 0, -1):  # children come after their parents
        if not page.skipped[node]:
            parent = page.parents[node]
            holds_article[node] |= page.tags[node] in ARTICLE and not page.named[node]
            holds_article[parent] |= holds_article[node]
            plain[parent] += plain[node] if page.tags[node] != "a" else 0
    for node in range(1, n):
        page.skipped[node] |= page.skipped[page.parents[node]]
        if page.named[node]:
            by_element = holds_article[0] or page.named[node] & COMMENTS
            page.skipped[node] |= not (holds_article[node] if by_element else 2 * plain[node] > plain[0])
    page.text = [piece for piece in page.text if not page.skipped[piece[0]]]


def densities(page: Page) -> tuple[list[float], list[float], list[int], list[int]]:
    """Per node its density, the sum of its children's densities, its characters and those in links."""
    n = len(page.tags)
    chars, links, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, _, piece in page.text:
        chars[node] += len(piece) - piece.count(" ")
    for node in range(n - 1, 0, -1):
        if page.skipped[node]:
            continue
        if page.tags[node] == "a":
            links[node], link_tags[node] = chars[node], tags[node] + 1
        parent = page.parents[node]
        chars[parent] += chars[node]
        links[parent] += links[node]
        tags[parent] += tags[node] + 1
        link_tags[parent] += link_tags[node]
    density = [_density(chars[i], links[i], tags[i], link_tags[i], chars[0], links[0]) for i in range(n)]
    sums = [0.0] * n
    for node in range(1, n):
        sums[page.parents[node]] += density[node]
    return density, sums, chars, links


def main_text(html: str) -> str:
    """The article of a page: its blocks, joined by an empty line."""
    page = Page(html)
    drop_named_furniture(page)
    n = len(page.tags)
    density, sums, chars, links = densities(page)
    best = max(range(n), key=lambda i: (sums[i], chars[i], -i))
    path = [best]
    while path[-1] and page.tags[path[-1]] != "body":
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    articles = [i for i in path if page.article[i]]
    # An article element is whole; without one, go up while it stays dense.
    top = articles[-1] if articles else next((i for i in reversed(path) if density[i] >= threshold), best)
    within = [False] * n
    within[top] = True
    for node in range(top + 1, n):
        parent = page.parents[node]
        mostly_links = not articles and page.tags[node] not in INLINE and 2 * links[node] > chars[node] \
            and density[node] < threshold
        within[node] = within[parent] and not mostly_links
    blocks: dict[int, list[str]] = {}
    for node, block, piece in page.text:
        if within[node]:
            blocks.setdefault(block, []).append(piece)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, the article's text and n_chars of every row of pages.

    A null or empty page has an empty text, as has one without an article.
    Repeated rows stay; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return (rows.mapInArrow(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
