"""Extract the main text of web pages by composite text density.

The density of a node is its characters for each tag inside it, adjusted so that
text made of links weighs little. An article is where dense nodes lie side by
side: the node whose children have the greatest sum of densities. The lowest density
on the way from there up to the body is what other parts of the page must reach
to belong to the text, each again with its own best node. Within the article or main
element around the best node all blocks belong to the text unless they are mostly
links; on a page without one, the element with the title and most of the text takes its
place. Parts that are named as menus, adverts, notices or comments are left out
beforehand, but not an element around the page's article or most of its text. Within an
article, only whole names tell; part of a name ("market-share") does so for links alone.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)>)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var br img wbr".split()
)
# A start tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LIST_SCOPE = frozenset("ul ol dl table".split())
_LEFT_OUT = frozenset("head nav footer aside button select menu dialog svg object canvas audio video".split())
_KEPT_WHOLE = frozenset("html body main article".split())
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "notices alert popup modal overlay sidebar widget menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment "
    "comments respond disqus share sharing social related recommended newsletter subscribe subscription login signup search "
    "pagination pager contentinfo complementary dialog skip".split()
)
#: These tell even as part of a name within an article.
_ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsored".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENT_NAMES = frozenset("comment comments respond disqus".split())
#: Comments may be longer than the article: an element named so holds the article only if it has this share of the page's text.
_COMMENTS_SHARE = 0.95


class _Node:
    __slots__ = ("tag", "parent", "out", "names", "hints", "start", "end", "chars", "tags", "link_chars", "links", "children", "density", "sum", "best")

    def __init__(self, tag: str, parent: "_Node | None", out: bool, start: int):
        self.tag, self.parent, self.out, self.start, self.end = tag, parent, out, start, start
        self.chars = self.tags = self.link_chars = self.links = 0
        self.children: list[_Node] = []
        self.names: frozenset[str] = frozenset()
        self.hints: frozenset[str] = frozenset()


def _telling_names(tag: str, attributes: str, in_article: bool) -> tuple[frozenset[str], frozenset[str]]:
    """The words by which an element may be left out, and those by which it may if it is mostly links."""
    if tag in _KEPT_WHOLE or (in_article and tag in _HEADINGS):
        return frozenset(), frozenset()
    names = " ".join(a or b or c for _, a, b, c in _NAMED.findall(attributes)).lower() if "=" in attributes else ""
    found = _LEFT_OUT_NAMES.intersection(re.split(r"[^a-z]+", names)) if names else frozenset()
    hints = frozenset()
    if found and in_article:
        whole = found & (_ADVERT_NAMES | set(names.split()))
        found, hints = whole, found - whole
    return (found | {"form"} if tag == "form" else found), hints


def _parse(html: str) -> tuple[list[_Node], list[str | None]]:
    """Block nodes in page order, and the page's text pieces, with None where a block begins or ends."""
    root = _Node("body", None, False, 0)
    nodes, pieces, open_ = [root], [], [root]
    links, at, inside = 0, 0, 0
    n_open = Counter()

    def add_text(text: str) -> None:
        node = open_[-1]
        if text and not node.out:
            text = unescape(text) if "&" in text else text
            size = len("".join(text.split()))
            node.chars += size
            node.link_chars += size if links else 0
            pieces.append(text)

    def close() -> None:
        nonlocal inside
        node = open_.pop()
        n_open[node.tag] -= 1
        inside -= node.tag in ("article", "main")
        pieces.append(None)
        node.end = len(pieces)

    def close_to(names, scope=frozenset()) -> None:
        if not any(n_open[name] for name in names):
            return
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].tag in names:
                while len(open_) > depth:
                    close()
                return
            if open_[depth].tag in scope:
                return

    while found := _TAG.search(html, at):
        add_text(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag not in _INLINE and tag not in ("html", "body"):
                close_to((tag,))
            continue
        if tag in _RAW:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in ("html", "body"):
            continue
        parent = open_[-1]
        if tag in _INLINE or tag in _VOID:
            parent.tags += 1
            if tag == "a":
                links += 1
                parent.links += 1
            if tag == "br":
                add_text(" ")
            elif tag not in _INLINE:
                pieces.append(None)
            continue
        close_to(("p",), _LIST_SCOPE)
        if tag in _ENDS:
            close_to(_ENDS[tag], _LIST_SCOPE)
        links, parent = 0, open_[-1]
        pieces.append(None)
        node = _Node(tag, parent, parent.out or tag in _LEFT_OUT or (tag == "header" and not inside), len(pieces))
        inside += tag in ("article", "main")
        if not node.out:
            node.names, node.hints = _telling_names(tag, found[3], inside > 0)
            parent.children.append(node)
            nodes.append(node)
        open_.append(node)
        n_open[tag] += 1
    add_text(html[at:])
    while open_:
        close()
    return nodes, pieces


def _without_named(nodes: list[_Node], pieces: list[str | None]) -> list[_Node]:
    """``nodes`` without the elements that are named as other parts of the page, and their text taken out of ``pieces``.

    An element around the page's article stays, or if it has no article, one with most of its text.
    """
    if not any(node.names or node.hints for node in nodes):
        return nodes
    sizes, links = {node: node.chars for node in nodes}, {node: node.link_chars for node in nodes}
    for node in reversed(nodes[1:]):
        sizes[node.parent] += sizes[node]
        links[node.parent] += links[node]
    for node in nodes:
        if links[node] * 2 > sizes[node]:
            node.names |= node.hints
    named = [node for node in nodes if node.names]
    inside: set[_Node] = set()
    for node in nodes:
        if node.names or node.parent in inside:
            inside.add(node)
    total, outside = sizes[nodes[0]], sum(node.chars for node in nodes if node not in inside)
    article = max((node for node in nodes if node.tag in ("article", "main")), key=sizes.get, default=None)
    if article and (article not in inside or sizes[article] > outside):
        around = set()
        while article:
            around.add(article)
            article = article.parent
    else:
        around = {node for node in named if sizes[node] * 2 > total}
    gone: set[_Node] = set()
    for node in nodes:
        stays = node in around and (_COMMENT_NAMES.isdisjoint(node.names) or sizes[node] >= _COMMENTS_SHARE * total)
        if node.parent in gone:
            gone.add(node)
        elif node.names and not stays:
            gone.add(node)
            node.parent.children.remove(node)
            pieces[node.start : node.end] = [None] * (node.end - node.start)
    return [node for node in nodes if node not in gone]


def _weigh(nodes: list[_Node]) -> None:
    """Densities and sums of all nodes, and each node's descendant (or itself) with the greatest sum."""
    for node in reversed(nodes):
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.links = up.link_chars + node.link_chars, up.links + node.links
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        chars, tags = node.chars, max(node.tags, 1)
        plain, link_chars, links = max(chars - node.link_chars, 1), max(node.link_chars, 1), max(node.links, 1)
        base = math.log(chars / plain * node.link_chars + body_links * chars + math.e)
        ratio = max(chars, 1) / link_chars * tags / links
        node.density = chars / tags * max(0.0, math.log(max(ratio, 1)) / base)
        node.sum = sum(c.density for c in node.children) or node.density
        node.best = max([node, *(c.best for c in node.children)], key=lambda n: n.sum)


def _with_title(nodes: list[_Node]) -> set[_Node]:
    """The main headings and all elements around them."""
    titled = set()
    for node in (n for n in nodes if n.tag == "h1"):
        while node and node not in titled:
            titled.add(node)
            node = node.parent
    return titled


def _link_blocks(blocks: list[_Node], nodes: list[_Node]) -> Iterator[_Node]:
    """The parts of ``blocks`` that are mostly links, such as menus; a page's title or a paragraph may be one link."""
    titled = _with_title(nodes)
    waiting = list(blocks)
    while waiting:
        block = waiting.pop()
        one_link = block.links == 1 and (block.tag == "p" or block.tag in _HEADINGS)
        if block.link_chars * 2 > block.chars and not one_link:
            if block not in titled:
                yield block
            elif block.tag != "h1":
                waiting += block.children


def _around_title(way: list[_Node], nodes: list[_Node]) -> _Node:
    """The first element on the ``way`` from the best node up to the body that holds a title and most of the text; else the best node."""
    titled = _with_title(nodes)
    return next((node for node in way[:-1] if node in titled and node.chars * 2 > way[-1].chars), way[0])


def main_text(html: str | None) -> str:
    """The page's article: one line for each block, white space within a block as one space."""
    nodes, pieces = _parse(html or "")
    nodes = _without_named(nodes, pieces)
    _weigh(nodes)
    best = nodes[0].best
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold = min(node.density for node in way)
    article = next((node for node in way if node.tag in ("article", "main")), None) or _around_title(way, nodes)
    on_way = set(way)
    beside = [c for below, node in pairwise(way[: way.index(article) + 1]) for c in node.children if c is not below]
    for block in _link_blocks(beside, nodes):
        pieces[block.start : block.end] = [None] * (block.end - block.start)
    chosen, waiting = [], [nodes[0]]
    while waiting:
        node = waiting.pop()
        if node is article:
            chosen.append(node)
        elif node not in on_way and node.density >= threshold and node.density > 0:
            chosen.append(node.best)
        elif node in on_way:
            waiting += node.children
    blocks, words = [], []
    for node in sorted(chosen, key=lambda n: n.start):
        for piece in [*pieces[node.start : node.end], None]:
            if piece is not None:
                words.append(piece)
            elif words:
                blocks.append(" ".join("".join(words).split()))
                words = []
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    A null or empty page, or one without an article, has an empty text. Repeated rows
    are all returned. A column
    of ``pages`` named ``text`` is replaced, and ``html`` is dropped.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    rows = pages.select(*kept, F.col("html").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(len(kept))], batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema=batch.schema)

    return rows.mapInArrow(extract, rows.schema)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
