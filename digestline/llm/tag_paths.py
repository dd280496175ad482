"""The main text of web pages, found by the ratios of their tag paths.

Text nodes that share a path of tags from the root usually play one part in a
page. For each path the text per node and the punctuation per node are taken,
smoothed over neighbouring nodes and multiplied: running text scores high on
both, menus and labels on neither. Nodes above the threshold are the content, and
headings and short blocks that belong to them join. An article element around all
content is kept whole. Elements that never belong to an article are left out; names
and classes tell those, unless the scores say that the text itself lies in one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text.
RAW = ("iframe", "noembed", "noframes", "noscript", "object", "script", "style", "svg", "template", "textarea", "title")
#: Elements that hold no part of an article, unless most of its text is in them.
ASIDE = {"aside", "button", "datalist", "dialog", "fieldset", "footer", "form", "head", "menu", "nav", "select"}
#: Words of class, id or role that mark such elements, if the rest of the name only says where or what shape.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "comentario", "comentarios", "commentaire", "commentaires", "kommentar", "kommentare", "replies", "responses",
}
SHAPES = {
    "", "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "group", "header", "icons", "inner", "item",
    "items", "left", "link", "links", "list", "main", "media", "nav", "page", "post", "posts", "primary", "reader", "right", "secondary", "section",
    "site", "slot", "thread", "top", "unit", "user", "widget", "wrap", "wrapper",
}
#: A heading that begins what readers wrote.
REPLIES = re.compile(
    r"\W*(?:\d+\s+)?(?:(?:reader|user|leser|all)\W*)?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)\W*\d*\W*", re.IGNORECASE
)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that end an open element of the same row when they start, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"article", "body", "div", "html", "main", "section", "table", "td", "ul", "ol", "dl", "blockquote"}
ARTICLES = {"article", "main"}
#: Elements that divide a page; lists, tables and quotes belong to the section around them.
SECTIONS = {"#page", "article", "body", "div", "html", "main", "section"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    rf"|<(?P<raw>{'|'.join(RAW)})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>""",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：؟،]")
#: Elements nested deeper than this become neighbours, as in browsers.
DEEPEST = 512
#: How much more text than the page's article elements a marked element outside of them must hold to be the article.
OUTWEIGHS = 4
#: Weights of a node and its neighbours when scores are smoothed.
KERNEL = np.array([0.25, 0.5, 0.25])


@dataclass(eq=False)
class Element:
    name: str
    parent: Element | None
    #: Whether its name or marks are those of an aside.
    marked: bool = False
    path: str = field(init=False)
    depth: int = field(init=False)

    def __post_init__(self):
        while self.parent and self.parent.depth >= DEEPEST:
            self.parent = self.parent.parent
        self.depth = self.parent.depth + 1 if self.parent else 0
        self.path = f"{self.parent.path}/{self.name}" if self.parent else self.name
        #: The innermost marked element around this one, or itself.
        self.aside: Element | None = self if self.marked else self.parent and self.parent.aside
        self.in_article: bool = self.name in ARTICLES or bool(self.parent and self.parent.in_article)

    def asides(self) -> Iterator[Element]:
        """The marked elements around this one, itself included."""
        at = self.aside
        while at:
            yield at
            at = at.parent and at.parent.aside

    def line(self) -> list[Element]:
        """This element and those around it, from the root."""
        found, at = [], self
        while at:
            found.append(at)
            at = at.parent
        return found[::-1]


#: A text node and the element it stands in.
Node = tuple[Element, str]


def page_blocks(html: str) -> list[list[Node]]:
    """Text blocks in page order, each with its text nodes; open ends are closed like a browser would."""
    at = Element("#page", None)
    blocks, last, new = [], 0, True

    def add(text: str) -> None:
        nonlocal new
        if text:
            if new:
                blocks.append([])
                new = False
            blocks[-1].append((at, unescape(text) if "&" in text else text))

    for tag in _TAG.finditer(html):
        add(html[last : tag.start()])
        last = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        new = new or name not in INLINE
        if tag["end"]:
            found = at
            while found.parent and found.name != name:
                found = found.parent
            at = found.parent or at
        elif name not in EMPTY:
            closes = ENDS.get(name) or ({"p"} if name not in INLINE else set())
            found = at
            while found.parent and found.name not in closes and found.name not in CONTAINERS:
                found = found.parent
            if found.name in closes:
                at = found.parent
            names = [set(re.split("[^a-z]+", n)) for m in _MARKS.findall(tag["attributes"]) for n in m.lower().split()]
            marks = any(n & ASIDE_WORDS and n <= ASIDE_WORDS | SHAPES for n in names)
            header = name == "header" and not any(e.name in ARTICLES for e in at.line())
            at = Element(name, at, name in ASIDE or header or marks and name not in ("html", "body"))
    add(html[last:])
    return blocks


def content_nodes(nodes: list[Node]) -> list[Node]:
    """The text nodes whose tag path reads like running text."""
    paths, path = np.unique([e.path for e, _ in nodes], return_inverse=True)
    count = np.bincount(path)
    ratio = lambda sizes: np.bincount(path, sizes, len(paths)) / count
    scores = [ratio([len(t) for _, t in nodes]), ratio([len(_PUNCTUATION.findall(t)) for _, t in nodes])]
    smooth = [np.convolve(np.pad(s[path], 1, "edge"), KERNEL, "valid") for s in scores]
    fused = smooth[0] * (smooth[1] + 1e-3)  # texts without any punctuation still differ in length
    chosen = fused >= min(fused.std(), fused.max())
    return [node for node, c in zip(nodes, chosen) if c]


def text_nodes(blocks: list[list[Node]]) -> list[Node]:
    return [(e, t.strip()) for b in blocks for e, t in b if t.strip()]


def without_asides(blocks: list[list[Node]]) -> list[list[Node]]:
    """The blocks outside of asides; a marked element that holds most of the text, and of the running text, is none.

    Beside an article element with text of its own it must hold OUTWEIGHS times
    that text, so the long footer of a short article stays an aside.
    """
    nodes = text_nodes(blocks)
    if not any(e.aside for e, _ in nodes):
        return blocks

    def held(some: list[Node]) -> Counter[Element | None]:
        """Characters in each marked element, and in all as None."""
        found = Counter({None: sum(len(t) for _, t in some)})
        for e, t in some:
            for aside in e.asides():
                found[aside] += len(t)
        return found

    text, running = held(nodes), held(content_nodes(nodes))
    article = sum(len(t) for e, t in nodes if e.in_article and not e.aside)
    most = {a for a in running if a and 2 * running[a] > running[None] and 2 * text[a] > text[None]}
    wrappers = {a for a in most if a.in_article or text[a] > OUTWEIGHS * article}
    kept = [[(e, t) for e, t in b if all(a in wrappers for a in e.asides())] for b in blocks]
    return [b for b in kept if b]


def without_replies(blocks: list[list[Node]]) -> list[list[Node]]:
    """The blocks without those that follow a heading like "Comments" in its section, and without that heading."""
    ended: set[Element] = set()
    kept = []
    for block in blocks:
        line = block[0][0].line()
        if any(e.name in HEADINGS for e in line) and REPLIES.fullmatch("".join(t for _, t in block)):
            ended.add(next(e for e in reversed(line) if e.name in SECTIONS))
        if not ended.intersection(line):
            kept.append(block)
    return kept


def article_around(content: list[Node]) -> Element | None:
    """The innermost article or main element that holds all content."""
    lines = [e.line() for e, _ in content]
    shared = [level[0] for level in zip(*lines) if all(e is level[0] for e in level)]
    return next((e for e in reversed(shared) if e.name in ARTICLES), None)


def with_neighbours(blocks: list[list[Node]], content: list[Node]) -> list[list[Node]]:
    """The blocks of the content and those that belong to them, in page order.

    These are blocks of the same path or section, blocks between two of one
    section, headings before them with what stands in between, and the next blocks
    of a section around them. Links without punctuation are menus and never join.
    """
    lines = [b[0][0].line() for b in blocks]
    sections = [next(e for e in reversed(line) if e.name in SECTIONS) for line in lines]
    paths = [next(e for e in reversed(line) if e.name not in INLINE).path for line in lines]
    heading = [any(e.name in HEADINGS for e in line) for line in lines]
    prose = [any(_PUNCTUATION.search(t) for _, t in b) for b in blocks]
    linked = [all(any(e.name == "a" for e in at.line()) for at, t in b if t.strip()) for b in blocks]
    menu = [l and not (h or p) for l, h, p in zip(linked, heading, prose)]

    chosen = {e for e, _ in content}
    scored = [i for i, b in enumerate(blocks) if any(e in chosen for e, t in b if t.strip())]
    # Smoothing also lifts labels beside long texts.
    core = set([i for i in scored if prose[i]] or [i for i in scored if not menu[i]] or scored)
    core_sections, core_paths = {sections[i] for i in core}, {paths[i] for i in core}
    kept = [i for i in range(len(blocks)) if i in core or not menu[i] and (sections[i] in core_sections or paths[i] in core_paths)]
    joined = set(kept)
    for i, j in zip(kept, kept[1:]):
        if sections[i] is sections[j]:
            joined.update(k for k in range(i + 1, j) if not menu[k])
    for i in kept:
        first = at = i
        while at and not menu[at - 1] and at - 1 not in joined:
            at -= 1
            first = at if heading[at] else first
        joined.update(range(first, i))
    for step in (-1, 1):
        for i in sorted(joined):
            at = i + step
            while 0 <= at < len(blocks) and at not in joined and (menu[at] or sections[at] in lines[i]):
                if not menu[at]:
                    joined.add(at)
                at += step
    return [blocks[i] for i in sorted(joined)]


def main_text(html: str) -> str:
    """The article of a page: a line for each block, single spaces inside; empty if the page has no text."""
    blocks = [b for b in without_replies(without_asides(page_blocks(html))) if any(t.strip() for _, t in b)]
    if not blocks:
        return ""
    content = content_nodes(text_nodes(blocks))
    article = article_around(content)
    found = [b for b in blocks if article in b[0][0].line()] if article else with_neighbours(blocks, content)
    texts = ["".join(t for _, t in b) for b in found]
    return "\n".join(" ".join(t.split()) for t in texts)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of each page, and ``text``: its main text.

    Every page gives a row, repeated ones too; a null html or a page without
    text gives an empty ``text``. Other columns of ``pages`` are left out.
    """
    rows = pages.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.coalesce(html_col, F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    schema = "".join(f"k{i} {pages.schema[c].dataType.simpleString()}, " for i, c in enumerate(keep))
    return rows.mapInArrow(extract, f"{schema}text string").toDF(*keep, "text")
