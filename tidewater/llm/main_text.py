"""The main text of web pages, by composite text density.

Every block element gets a density: characters per tag, lowered where much of the text stands in
links. The element whose children have the largest sum of densities is the core of the
article. From there the choice widens to enclosing elements as long as they add text at least as
dense as the thinnest element on the path from the core to the body.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--(?:(?!-->).)*+(?:-->|$)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+>",
    re.S,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that hold no text to read, up to their end tag whatever stands inside.
RAW = frozenset("script style textarea title noscript template iframe svg math canvas object audio video xmp".split())
#: Elements around the article rather than in it.
AROUND = frozenset("nav header footer aside form menu dialog button select head".split())
#: Elements inside a line; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr nobr img picture source map area input br".split()
)
VOID = frozenset("hr meta link base col embed param track".split())
#: Names of classes, ids and roles that mark menus, adverts, notices, comments and the like.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say nothing of what an element holds; a name of these and marked words marks it too, as in "site-footer".
PLAIN = frozenset(
    "area bar block body bottom box container content global group inner item items left link links list main message outer page "
    "panel primary right secondary section site slot top wrap wrapper".split()
)
#: Marks of what readers write, which is often longer than the article.
REPLIES = frozenset("comment comments discussion disqus replies".split())
#: Never taken for surroundings by their class or id.
WHOLE = frozenset("html body main article".split())
#: A start tag ends these open elements, if they are the innermost ones.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Node:
    __slots__ = ("children", "articles", "density", "chars", "link_chars", "link_tags", "parent", "parts", "tag", "tags", "text", "doubtful", "replies", "skip")

    def __init__(self, tag: str, parent: _Node | None, skip: bool, doubtful: bool = False):
        self.tag, self.parent, self.skip, self.doubtful = tag, parent, skip, doubtful
        self.replies = False
        self.parts: list = []  # text and child nodes, in page order
        self.children: list[_Node] = []
        self.chars = self.link_chars = self.tags = self.link_tags = self.text = self.articles = 0
        self.density = 0.0


def _marks(attrs: str) -> set[str]:
    """The marked words in classes, ids and roles that name surroundings; "no-sidebar" or "has-sidebar" does not."""
    names = (name for m in _MARKS.finditer(attrs) for name in "".join(filter(None, m.groups())).lower().split())
    words = ({w for w in re.split(r"[^a-z]+", name) if w} for name in names)
    return {w for own in words if own <= MARKED | PLAIN for w in own & MARKED}


def _skip_surroundings(nodes: list[_Node]) -> None:
    """Skip doubtful elements, except those around all articles of the page or, if it has none, most of its text."""
    for node in reversed(nodes):
        node.text += node.chars - node.link_chars
        if node.parent is not None:
            node.parent.text += node.text
            node.parent.articles += node.articles
    page = nodes[0]
    for node in nodes[1:]:
        holds_page = node.articles == page.articles if page.articles else 2 * node.text > page.text and not node.replies
        node.skip = node.skip or node.parent.skip or (node.doubtful and not holds_page)


def parse(page: str) -> list[_Node]:
    """The block elements of a page in order of their start, surroundings marked with ``skip``."""
    root = here = _Node("", None, False)
    nodes, at, link = [root], 0, None
    opened: Counter[str] = Counter()
    tags_end = page.rfind(">") + 1  # what stands behind is no tag, however it starts

    def text(piece: str) -> None:
        if piece and not here.skip:
            piece = html.unescape(piece) if "&" in piece else piece
            here.parts.append(piece)
            n = len(piece) if not piece.isspace() else 0
            here.chars += n
            here.link_chars += n * (link is not None)

    def close() -> None:
        nonlocal here
        opened[here.tag] -= 1
        here = here.parent

    while token := _TOKEN.search(page, at, tags_end):
        text(page[at : token.start()])
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(page)
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag in RAW and not token["end"]:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in INLINE:
            if tag == "br":
                text(" ")
            elif tag == "a":
                link = None if token["end"] else here
            if not token["end"]:
                here.tags += 1
                here.link_tags += tag == "a"
            continue
        if tag in VOID:
            here.parts.append(None)
            continue
        if token["end"]:
            while opened[tag] and here.tag != tag:
                close()
            if opened[tag]:
                close()
        else:
            if here.tag == "p" or here.tag in CLOSES.get(tag, ()):
                while here.parent is not None and (here.tag == "p" or here.tag in CLOSES.get(tag, ())):
                    close()
            marked = _marks(token["attrs"]) if token["attrs"] else set()
            # A form may stand around a whole page.
            new = _Node(tag, here, here.skip or (tag in AROUND and tag != "form"), tag == "form" or (bool(marked) and tag not in WHOLE))
            new.replies = not marked.isdisjoint(REPLIES)
            new.articles = int(tag == "article" and not marked and not new.skip)
            here.parts.append(new)
            here.children.append(new)
            nodes.append(new)
            opened[tag] += 1
            here = new
        if link is not None and link is not here:
            link = None  # an unclosed link ends with its block
    text(page[at:].partition("<!--")[0])
    _skip_surroundings(nodes)
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Totals and densities of every element, innermost first."""
    for node in reversed(nodes):
        if node.skip:
            continue
        node.tags += 1
        if node.parent is not None:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.skip or not node.chars:
            continue
        chars, links, tags = node.chars, max(1, node.link_chars), max(1, node.tags)
        base = math.log(chars * links / max(1, chars - node.link_chars) + share * chars + math.e)
        node.density = chars / tags * max(0.0, math.log(chars / links * tags / max(1, node.link_tags)) / math.log(max(base, 1.0001)))


def _article(nodes: list[_Node]) -> _Node:
    """The element that holds the whole article.

    An enclosing element is chosen if what it adds is text: words of its own, or a child as dense as the thinnest element
    on the path to the body, or a child without links, such as a headline in an element of its own. Menus beside the
    core or directly in the body, thinner than the path and mostly links, are skipped.
    """
    core = max(nodes, key=lambda n: (sum(c.density for c in n.children), n.density))
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min((n.density for n in path if n.tag not in ("html", "")), default=0.0)
    chosen = core
    for below, node in zip([None, *path], path, strict=False):
        others = [c for c in node.children if c is not below and not c.skip and c.chars]
        if node is not core or node.tag == "body":
            for child in others:
                child.skip = child.density < threshold and 2 * child.link_chars > child.chars
        dense = any(not c.link_chars or c.density >= threshold and c.chars > c.link_chars for c in others)
        if node.tag in ("article", "main") or dense or any(isinstance(p, str) and not p.isspace() for p in node.parts):
            chosen = node
    return chosen


def _blocks(node: _Node) -> Iterator[str]:
    """Texts of the blocks below an element, white space not yet reduced."""
    line: list[str] = []
    work = [iter([*node.parts, None])]
    while work:
        for part in work[-1]:
            if isinstance(part, str):
                line.append(part)
                continue
            yield "".join(line)
            line = []
            if part is not None and not part.skip:
                work.append(iter([*part.parts, None]))
                break
        else:
            work.pop()


def main_text_of(page: str) -> str:
    """The article's blocks, white space reduced, joined by empty lines; empty if there is none."""
    nodes = parse(page)
    _measure(nodes)
    return "\n\n".join(filter(None, (" ".join(b.split()) for b in _blocks(_article(nodes)))))


def main_text(page: Column) -> Column:
    """``main_text_of`` as a column; null pages give the empty text."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text_of(p.as_py() or "") for p in batch], pa.string())

    return F.arrow_udf(extract, "string")(page)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: id, url, ``text`` and ``n_chars`` (code points). Repeated rows and null urls are kept as they are."""
    return pages.select(id_col, url_col, main_text(F.col(html_col)).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
