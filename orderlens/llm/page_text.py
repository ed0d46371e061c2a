"""Main text of web pages by the template that pages of the same host share.

Pages of one host and layout share a template. Every text of a page is known
by the path of elements above it; over all pages of a host, texts that stand at
the same path on nearly every page with that layout are template, and what
varies is content. All varying texts of a page are returned in page order. If
the page marks its article and most of the varying text is in it, the rest is
left out. Forms and class names are hints only: an element around the page's
article is read whatever it is called.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.checkpoints import checkpointed

#: A text is template if this part of the pages that have its path have it there.
TEMPLATE_SHARE = 0.9

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "nav", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Blocks that hold text rather than other blocks; they do not tell layouts apart.
TEXT_BLOCKS = {"blockquote", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "ol", "p", "pre", "table", "ul"}
#: Elements that never hold article text.
SILENT = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "input", "menu", "nav", "noscript", "object", "script", "select",
    "style", "svg", "template", "textarea", "title",
}
#: Elements that can stand around a whole page or article only by mistake.
NEVER_AROUND = SILENT - {"form"} | {"header"}
#: Words of class, id or role that mark menus, notices, adverts and reader comments.
ROLES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
}
#: Start tags that end an open element of the named kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

SPACE = re.compile(r"\s+")
WORD = re.compile(r"[a-z]+")
HEADING_PATH = re.compile(r"/h[1-6][^/]*$")

PLACES = T.StructType([
    T.StructField("site", T.LongType()),
    T.StructField("place", T.LongType()),
    T.StructField("node", T.LongType()),
    T.StructField("page", T.LongType()),
])
TEXT = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


class Node:
    __slots__ = ("tag", "label", "silent", "parts")

    def __init__(self, tag: str, attributes=()):
        marks = " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower()
        self.tag = tag
        self.label = f"{tag}.{'.'.join(sorted(marks.split()))}" if marks else tag
        self.silent = tag in SILENT or bool(marks and tag not in ("html", "body", "article", "main") and ROLES.intersection(WORD.findall(marks)))
        self.parts: list[Node | str] = []

    def children(self) -> list[Node]:
        return [x for x in self.parts if not isinstance(x, str)]


class TreeBuilder(HTMLParser):
    """A tree of elements from markup of any quality; every start tag is kept."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open = [self.root]
        #: Silent elements around each title, main part and article.
        self.around: dict[str, list[list[Node]]] = {"h1": [], "main": [], "article": []}

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            # A block ends an open paragraph and the inline elements left open in it.
            self._end({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._end(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        node = Node(tag, attrs)
        if tag == "header" and not any(x.tag in ("article", "main") for x in self.open):
            node.silent = True  # the page's header; an article's own header has its title
        if tag in self.around:
            self.around[tag].append([x for x in self.open if x.silent])
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def _end(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def text_size(root: Node) -> int:
    """Characters below an element, without those of elements that never hold article text."""
    size, left = 0, [root]
    while left:
        for part in left.pop().parts:
            if isinstance(part, str):
                size += len(part.strip())
            elif part.tag not in NEVER_AROUND:
                left.append(part)
    return size


def parse(html: str) -> Node:
    """The page's tree. A form or marked element with the title or the only article and most of the page's text is no side part."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    articles = builder.around["article"]
    # Several articles can be teasers or comments.
    chains = builder.around["h1"] + builder.around["main"] + (articles if len(articles) == 1 else [])
    silent = {id(x): x for chain in chains if not any(x.tag in NEVER_AROUND for x in chain) for x in chain}
    if silent:
        total = text_size(builder.root)
        for node in silent.values():
            node.silent = 2 * text_size(node) <= total
    return builder.root


class Block(NamedTuple):
    text: str
    path: str
    in_article: bool


def blocks(root: Node) -> list[Block]:
    """Texts of the blocks below ``root`` in page order, without silent elements; white space is one space."""
    found, inline = [], []
    # Open elements: what is left of their parts, whether they are blocks, and the path and article of their text.
    stack = [(iter(root.parts), True, "", False)]

    def close():
        text = SPACE.sub(" ", "".join(inline)).strip()
        if text:
            found.append(Block(text, *stack[-1][2:]))
        inline.clear()

    while stack:
        parts, ends, path, in_article = stack[-1]
        part = next(parts, None)
        if part is None:
            if ends:
                close()
            stack.pop()
        elif isinstance(part, str):
            inline.append(part)
        elif part.tag == "br":
            inline.append(" ")
        elif not part.silent:
            block = part.tag in BLOCKS
            if block:
                close()
                path = f"{path}/{part.label}"
            stack.append((iter(part.parts), block, path, in_article or part.tag in ("article", "main")))
    return found


def layout(root: Node) -> str:
    """The kinds of containers in the body, whatever their number and order."""
    level = [root]
    for tag in ("html", "body"):
        level = [x for node in level for x in node.children() if x.tag == tag] or level
    return " ".join(sorted({x.label for node in level for x in node.children() if x.tag in BLOCKS - TEXT_BLOCKS and not x.silent}))


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def places(root: Node, found: list[Block]) -> list[tuple[int, int]]:
    """Keys of each block's path within the layout of its page, and of its text there."""
    kind = layout(root)
    return [(_key(kind, x.path), _key(kind, x.path, x.text)) for x in found]


def main_text(html: str, template: list[int] | None) -> str:
    """The text of a page without the nodes of its host's template; a page of nothing else is returned whole.

    A heading that all pages have stays if it stands in the article, right above text of this page.
    """
    root = parse(html)
    found = blocks(root)
    if template:
        constant = set(template)
        own = [node not in constant for _, node in places(root, found)]
        heads = [x.in_article and bool(HEADING_PATH.search(x.path)) and below for x, below in zip(found, own[1:] + [False], strict=True)]
        found = [x for x, varies, head in zip(found, own, heads, strict=True) if varies or head] or found
    inside = [x for x in found if x.in_article]
    if 2 * sum(len(x.text) for x in inside) > sum(len(x.text) for x in found):
        found = inside
    return "\n".join(x.text for x in found)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for site, page, html in zip(*(batch.column(c).to_pylist() for c in ("site", "page", "html")), strict=True):
            root = parse(html)
            pairs = set(places(root, blocks(root)))
            # A row without a node counts the page for the place.
            rows += [(site, place, node, page) for place, node in pairs] + [(site, place, None, page) for place in {x for x, _ in pairs}]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=PLACES.names)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "", template.as_py()) for html, template in zip(batch.column("html"), batch.column("template"), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=TEXT.names)


def host_of(url) -> F.Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _site(url) -> F.Column:
    """A hash of the host, null without one."""
    return F.when(host_of(url) != "", F.xxhash64(host_of(url)))


def host_templates(pages: DataFrame) -> DataFrame:
    """(site, template): the constant nodes of every host that has any, counted over all its pages.

    A node is constant only if two different pages have it; copies of one page prove nothing.
    """
    found = (
        pages.select(_site(F.col("url")).alias("site"), F.xxhash64("html").alias("page"), "html")
        .where(F.col("site").isNotNull() & (F.length("html") > 0)).mapInArrow(_places, PLACES))
    counts = checkpointed(
        found.groupBy("site", "place", "node").agg(F.count(F.lit(1)).alias("n"), F.min("page").alias("low"), F.max("page").alias("high"))
        .where("low < high").select("site", "place", "node", "n"))
    pages_of = counts.where("node is null").select("site", "place", F.col("n").alias("n_pages"))
    return (
        counts.where("node is not null").join(pages_of, ["site", "place"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages"))
        .groupBy("site").agg(F.collect_list("node").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and its length in code points.

    Blocks are joined by a line feed, white space inside a block is one space,
    character references are decoded. Menus, headers and footers of the page,
    side bars, notices, adverts, forms, scripts, reader comments and texts that
    the pages of the host share are left out, and what stands outside the
    article of a page that marks it; nothing else is.

    Null or empty markup gives an empty text. A null or relative url has no
    host; such pages are treated one by one. Repeated rows are answered row by
    row; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    # Written first: Spark splits the pages of a large host over tasks only if the join deals both sides itself.
    templates = checkpointed(host_templates(pages))
    return (
        pages.withColumn("site", _site(F.col("url"))).join(templates, "site", "left")
        .select("page_id", "url", "html", "template").mapInArrow(_extract, TEXT))
