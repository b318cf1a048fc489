"""Main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers by the running text in them.  The scores of a
host's pages add up by generalised path: the tags and classes from the top down,
numbers left out.  The path with the most votes is where that host keeps its
articles, and each page's text is taken from there, with the headline and lead
beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from replisync.llm.flat import slices
from replisync.llm.frames import packed, stored, unpacked

#: What a tag holds behind its name.  Quoted values may hold ">"; a tag that nothing closes ends at the next "<".
INSIDE = r"""(?:[^=<>]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
#: Comments, elements whose content is not markup, and tags.
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b{INSIDE}>.*?(?:</\1\s*+>|\Z)"""
                   rf"""|<(/?)([a-z][^\s/<>]*+)({INSIDE})(?:>|(?=<)|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a block of text.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th summary address".split())
CONTAINERS = set("html body div article main section ul ol dl table thead tbody tfoot tr figure details center".split())
#: Containers that can hold anything; figures, lists and tables are part of the text around them.
BOXES = set("div section article main center details".split())
#: Elements that never belong to an article.
LEFT_OUT = set("head nav header footer aside form button select dialog menu".split())
#: Classes, ids and roles that say the same.  Layouts also put them, or a form, around the whole article.
LEFT_OUT_WORDS = set("ad ads advert advertisement sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe"
                     " nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer masthead related share social"
                     " comment comments disqus respond login search complementary contentinfo".split())
#: Words behind them that only speak of layout: "comment-list" is one of comments, but "share-price" is none to share.
LAYOUT_WORDS = set("area bar block body box bottom buttons container content form group holder icons inner item items left links list main"
                   " media outer overlay panel posts right section signup slot toggle tools top unit wrap wrapper".split())
#: Words that lists and boxes have for what is left out, but paragraphs and single words of an article for what they are.
BOX_WORDS = {"comment", "comments", "menu"}
#: How many times as much running text counts beside a page's headline.
HEADLINE = 4


class Block(NamedTuple):
    """A block of text with its tag ("": loose text), its container, and how many of its characters are links.

    ``doubt``: the innermost element around it that looks left out but may hold the article; 0 if none does.
    """

    node: int
    text: str
    linked: int
    tag: str
    doubt: int

    @property
    def running(self) -> int:
        """Characters of running text: links count against it."""
        return max(0, len(self.text) - 2 * self.linked)


class Layout:
    """The containers of a page as a tree.

    Containers with the same tag and classes below the same one are one node.
    Nodes are numbered from the page itself, 0, and after their parents.  ``keys``
    tells nodes of different pages apart: those on equal paths have equal keys.
    """

    def __init__(self) -> None:
        self.parents, self.tags, self.keys = [-1], [""], [b""]
        self._known: dict[tuple[int, str], int] = {}

    def below(self, parent: int, tag: str, attributes: str) -> int:
        step = _step(tag, attributes)
        node = self._known.setdefault((parent, step), len(self.parents))
        if node == len(self.parents):
            self.parents.append(parent)
            self.tags.append(tag)
            self.keys.append(blake2b(self.keys[parent] + step.encode("utf-8", "replace"), digest_size=16).digest())
        return node


class Element(NamedTuple):
    """An open element and what it tells those inside it."""

    tag: str
    node: int  # nearest container
    block: str  # nearest tag that holds a block of text, "" directly in a container
    doubt: int | None  # as in Block; None: left out
    title_doubt: int | None  # the same for a headline inside, where only that belongs to the article
    article: bool


def _value(attribute: re.Match) -> str:
    return attribute[2] or attribute[3] or attribute[4] or ""


def _names_left_out(name: str) -> bool:
    """Whether a class like "site-footer" or "comment-list" names something beside the article."""
    parts = re.findall(r"[a-z]+", name)
    while len(parts) > 1 and parts[-1] in LAYOUT_WORDS:
        parts.pop()
    return bool(parts) and parts[-1] in LEFT_OUT_WORDS


def _left_out(tag: str, attributes: str) -> bool:
    if tag in LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    values = [_value(m).lower() for m in ATTRIBUTE.finditer(attributes)]
    if tag in BOXES or tag in ("ul", "ol"):
        return any(_names_left_out(name) for value in values for name in value.split())
    return any(value.strip() in LEFT_OUT_WORDS - BOX_WORDS for value in values)


def _step(tag: str, attributes: str) -> str:
    """Tag and classes, without what numbers one page or item."""
    names = next((_value(m) for m in ATTRIBUTE.finditer(attributes) if m[1].lower() == "class"), "")
    return "/" + ".".join([tag, *sorted({re.sub(r"\d+", "#", name) for name in names.split()})])


class OpenElements:
    """The elements open at a point of the page, innermost last, each tag's places at hand."""

    def __init__(self) -> None:
        self.stack = [Element("", 0, "", 0, None, False)]
        self.places: dict[str, list[int]] = {}
        self.walls = [0]  # places of elements that an end tag of a paragraph or an inline element does not close

    @property
    def inner(self) -> Element:
        return self.stack[-1]

    def last(self, tag: str) -> int:
        places = self.places.get(tag)
        return places[-1] if places else -1

    def open(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.stack))
        if element.tag in CONTAINERS or element.tag in LEFT_OUT:
            self.walls.append(len(self.stack))
        self.stack.append(element)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.stack) > place:
            self.places[self.stack.pop().tag].pop()
        while self.walls[-1] >= place:
            self.walls.pop()


def _all_blocks(html: str) -> tuple[list[Block], Layout, list[int]]:
    """The text blocks of a page in order, doubtful ones included, its layout, and for each doubt the one around it.

    Unclosed and stray tags are tolerated.  The work grows with the length of the page, however deep it nests.
    """
    found, layout, doubts, elements = [], Layout(), [-1], OpenElements()
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            inner = elements.inner
            found.append(Block(inner.node, text, linked, inner.block, inner.doubt or 0))
        parts.clear()

    for token in TOKEN.finditer(html):
        if token.start() > at and elements.inner.doubt is not None:
            parts.append(html[at:token.start()])
            linked += (token.start() - at) * (elements.last("a") > 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        block = tag in TEXT_BLOCKS or tag in CONTAINERS or tag in LEFT_OUT or tag == "hr"
        if block:
            flush()
            linked = 0
        if tag in VOID:
            parts.append(" " if tag == "br" else "")
        elif token[2]:
            place = elements.last(tag)
            if place > 0 and (tag in CONTAINERS or tag in LEFT_OUT or place > elements.walls[-1]):
                elements.close(place)
        else:
            if elements.inner.tag == "head":  # its end tag is optional, and no element that gets here belongs in it
                elements.close(len(elements.stack) - 1)
            wall = elements.walls[-1]
            if block and (elements.last("p") > wall or tag in TEXT_BLOCKS and elements.last(tag) > wall):
                elements.close(wall + 1)  # a new block ends the paragraph before it, with what was left open in it
            around = elements.inner
            doubt, title_doubt = around.doubt, around.title_doubt
            if _left_out(tag, token[4]):
                title_doubt = doubt if tag == "header" and around.article else None
                if doubt is not None and (tag in CONTAINERS or tag == "form"):
                    doubts.append(doubt)
                    doubt = len(doubts) - 1
                else:
                    doubt = None
            elif tag == "h1" and doubt is None:
                doubt = title_doubt
            container = tag in CONTAINERS
            elements.open(Element(tag, layout.below(around.node, tag, token[4]) if container else around.node,
                                  tag if tag in TEXT_BLOCKS else "" if container else around.block,
                                  doubt, title_doubt, around.article or tag in ("article", "main")))
    if elements.inner.doubt is not None:
        parts.append(html[at:])
    flush()
    return found, layout, doubts


def blocks(html: str) -> tuple[list[Block], Layout]:
    """The text blocks of a page in order, without menus, adverts and the like, and its layout.

    A form, or an element named like a menu or sidebar, stays if it is around the
    article: if the page has little running text without it.  Long comments
    beside a short article do not pass for one, since the headline is not theirs.
    Of an article's own header the headline stays.
    """
    found, layout, doubts = _all_blocks(html)
    running, titled = Counter({0: 0}), set()
    for block in found:
        running[block.doubt] += 0 if block.tag in ("h1", "h2", "h3") else block.running
    for doubt in {b.doubt for b in found if b.tag == "h1"}:
        while doubt not in titled:
            titled.add(doubt)
            doubt = doubts[doubt] if doubts[doubt] > 0 else doubt
    for doubt in titled:
        running[doubt] *= HEADLINE
    most = max(running, key=lambda d: (running[d], d))
    around, doubt = [], most
    while doubt > 0:
        around.append(doubt)
        doubt = doubts[doubt]
    kept, text = {0}, running[0]
    for doubt in reversed(around):
        if running[most] <= HEADLINE * text:
            break
        kept.add(doubt)
        text += running[doubt]
    return [b for b in found if b.doubt in kept], layout


def container_votes(found: list[Block], layout: Layout) -> dict[int, float]:
    """Share of the page's running text in each container.  The nearest container counts most, articles count double."""
    weights = [0.0] * len(layout.parents)
    for block in found:
        weights[block.node] += block.running
    for node in range(len(weights) - 1, 0, -1):
        weights[layout.parents[node]] += 0.9 * weights[node]
    total = sum(len(b.text) for b in found)
    return {node: weight * (2 if layout.tags[node] in ("article", "main") else 1) / total for node, weight in enumerate(weights) if weight}


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        votes: Counter[tuple[str, bytes]] = Counter()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            found, layout = blocks(html or "")
            for node, vote in container_votes(found, layout).items():
                votes[host, layout.keys[node]] += vote
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.binary()),
                                          pa.array(list(votes.values()), pa.float64())], ["host", "path", "vote"])


def _whole_article(found: list[Block], layout: Layout, top: int) -> list[Block]:
    """The blocks below the container ``top``, and what its parents add to the article: headline, lead, lists, captions.

    The text goes on to a parent as long as that adds nothing but such blocks.
    While the headline is missing, they may be in boxes of their own, and a
    parent with other text beside them still gives its headline and direct text.
    """
    above = {top}
    node = top
    while node > 0:
        node = layout.parents[node]
        above.add(node)
    # for each container, the nearest of those above that holds it, and whether a box lies between
    meets, boxed = [0] * len(layout.parents), [False] * len(layout.parents)
    for node, parent in enumerate(layout.parents):
        if node in above:
            meets[node] = node
        else:
            meets[node], boxed[node] = meets[parent], boxed[parent] or layout.tags[node] in BOXES
    beside: dict[int, list[int]] = {}
    for i, block in enumerate(found):
        beside.setdefault(meets[block.node], []).append(i)
    kept = beside.get(top, [])
    titled = any(found[i].tag == "h1" for i in kept)
    while kept and top > 0 and not (titled and layout.tags[top] == "article"):
        top = layout.parents[top]
        more = beside.get(top, [])
        fitting = [i for i in more if found[i].tag and 2 * found[i].linked <= len(found[i].text) and not (titled and boxed[found[i].node])]
        headline = any(found[i].tag == "h1" for i in fitting)
        if len(fitting) < len(more):
            if not titled and headline:
                kept += [i for i in fitting if found[i].tag == "h1" or found[i].node == top]
            break
        kept += more
        titled = titled or headline
    return [found[i] for i in sorted(kept)]


def main_text(html: str, path: bytes | None) -> str:
    """The article around the blocks below ``path``, one block per line; without such blocks, around the page's own best container."""
    found, layout = blocks(html)
    article = _whole_article(found, layout, layout.keys.index(path)) if path in layout.keys else []
    if not article:
        votes = container_votes(found, layout)
        article = _whole_article(found, layout, max(votes, key=lambda n: (votes[n], n))) if votes else found
    return "\n".join(b.text for b in article)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "row.html"):
        pages = zip(batch.column("row").field("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([main_text(html or "", path) for html, path in pages], pa.string())], ["row", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return the input columns (``url``, ``html`` among them) plus ``text``, the page's article with one block per line.

    A page without the container that its host agreed on gives the text of its
    own best one.  NULL or empty html and pages without text give an empty text.
    Pages without a readable host vote together.  Repeated pages are extracted alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), "html").mapInArrow(_vote, "host string, path binary, vote double")
    winners = (votes.groupBy("host", "path").agg(F.sum("vote").alias("votes"))
               .groupBy("host").agg(F.max_by("path", F.struct(F.round("votes", 6), "path")).alias("path")))
    rows = packed(pages, host=host).join(stored(winners, "host-paths"), "host", "left").select("row", "path")
    schema = StructType([rows.schema["row"], StructField("text", StringType())])
    return unpacked(rows.mapInArrow(_extract, schema), text=F.col("text"))
