"""Main-text extraction from web pages by composite text density.

A page's article has many characters for each tag and few of them in links;
menus are the reverse. For every block of the parsed page the density is its
characters per tag, lowered where much of the text stands in links. A node's
density sum is the sum over its children. The threshold is the lowest density
on the way from the densest node up to the body. In every subtree that reaches
it, the node with the largest density sum is main text; inside an article
element, the whole element is.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that never hold main text, and those without an end tag.
DROPPED = frozenset("script style noscript template nav header footer aside button select textarea iframe svg canvas object head title menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noscript template svg".split())
# Elements that part one block of text from the next.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# A start tag of these ends an open element of the named kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Words in a class, id or role that name parts beside the article. Wrappers of the article can have them too, such as "has-sidebar".
_COMMENTS = r"comments?(?:list|area|section|thread|body|text)?(?![_-](?:open|closed|enabled|disabled))|replies|disqus"
_NOTICES = r"ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|notices?|popup|newsletter|subscribe|share"
BESIDE = re.compile(
    rf"(?:^|[\s_-])(?:{_COMMENTS}|{_NOTICES}|sidebar|side|menu|nav(?:bar|igation)?|breadcrumbs?|modal|social|related|footer|header|masthead|widget|"
    r"complementary|search)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(rf"(?:^|\s)(?:{_COMMENTS})(?:$|[\s_-])", re.I)
LONG_BESIDE = re.compile(rf"(?:^|\s)(?:{_COMMENTS}|{_NOTICES})(?:$|[\s_-])", re.I)  # may well be longer than the article
HEADER = re.compile(r"(?:^|[\s_-])header(?=$|[\s_-])", re.I)
ATTRIBUTE = re.compile(r"""\s(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>?""", re.S)
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "chars", "link_chars", "tags", "link_tags", "density", "total", "best", "marked", "most", "comments")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, most: float | None = None):
        self.tag, self.parent, self.dropped, self.children = tag, parent, dropped, []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0
        self.best, self.marked = self, False
        self.comments = parent is not None and parent.comments  # a reader's comment, or within one
        self.most = most  # of a part that seems to stand beside the article: the share of the page's text from which it is a wrapper


def parse(html: str) -> tuple[Node, list[Node]]:
    """The root and all nodes, parents first. Texts are children of type str.

    Only blocks, links and dropped elements are nodes; other inline elements
    belong to the text around them. Unclosed elements end with their parent.
    """
    root = at = Node("html", None, False)
    nodes, position, size = [root], 0, len(html)
    while position < size:
        found = TAG.search(html, position)
        text = html[position : found.start() if found else size]
        if text and not at.dropped:
            at.children.append(unescape(text))
        if not found:
            break
        position, name = found.end(), (found[2] or "").lower()
        if not name or name == "html":
            continue
        if found[1]:
            above = at
            while above is not None and above.tag != name:
                above = above.parent
            if above is not None and above.parent is not None:
                at = above.parent
            continue
        if name == "br":
            at.children.append(" ")
            continue
        if name in BLOCKS:  # ends a paragraph, also through inline elements
            above = at
            while above.tag not in BLOCKS and above.parent is not None:
                above = above.parent
            if above.tag == "p":
                at = above.parent
        if at.tag in CLOSES.get(name, ()):
            at = at.parent
        marks = " ".join((v or k).strip("\"'") for k, v in ATTRIBUTE.findall(found[3])) if found[3] else ""
        comments = bool(marks and name not in ("body", "main") and COMMENTS.search(marks))
        title = False
        if name == "header" or marks and HEADER.search(marks):  # within an article it holds the title
            title = in_article(at)
            marks = HEADER.sub(" ", marks) if title else marks
        beside = comments or name not in ("body", "article", "main") and (name == "form" or bool(marks and (BESIDE.search(marks) or "hidden" in marks.split())))
        dropped = name in DROPPED and not (name == "header" and title)
        if not (name in BLOCKS or dropped or name == "a" or beside or at.dropped):
            continue
        node = Node(name, at, at.dropped or dropped, (0.95 if LONG_BESIDE.search(marks) else 0.5) if beside else None)
        node.comments = node.comments or comments
        nodes.append(node)
        at.children.append(node)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, position)
            position = end.end() if end else size
        elif name not in VOID and not found[3].endswith("/"):
            at = node
    drop_beside(nodes)
    return root, nodes


def in_article(node: Node | None) -> bool:
    while node is not None and node.tag != "article":
        node = node.parent
    return node is not None


def drop_beside(nodes: list[Node]) -> None:
    """Drop the parts beside the article, but none that wraps it.

    A wrapper holds the main or article element with most text; readers' comments can be
    article elements too, which count only on a page without others. A part with most of the
    page's text is one too, if such elements are missing or no more than teasers beside it.
    Text in links doesn't count.
    """
    if all(n.most is None for n in nodes):
        return
    plain: dict[Node, int] = {}
    for node in reversed(nodes):  # children first
        plain[node] = 0 if node.dropped or node.tag == "a" else sum(
            (0 if c.isspace() else len(c)) if isinstance(c, str) else plain[c] for c in node.children)
    articles = [n for n in nodes if n.tag in ("main", "article") and plain[n]]
    article = max([n for n in articles if not n.comments] or articles, key=plain.get, default=None)
    around, at = set(), article
    while at is not None:
        around.add(at)
        at = at.parent
    for node in nodes:  # parents first
        if node.parent is not None and node.parent.dropped:
            node.dropped = True
        elif node.most is not None:
            most = plain[node] > node.most * plain[nodes[0]] and plain[node] > 10 * plain.get(article, 0)
            node.dropped = node.dropped or not (node in around or most)


def mark_main(root: Node, nodes: list[Node]) -> None:
    """Mark the nodes whose whole subtree is main text."""
    for node in reversed(nodes):  # children first
        if node.dropped:
            continue
        for child in node.children:
            if isinstance(child, str):
                node.chars += 0 if child.isspace() else len(child)
            elif not child.dropped:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += 1 + child.tags
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    inside = [n for n in nodes if not n.dropped and n.chars]
    if not inside:
        return
    body = next((n for n in nodes if n.tag == "body"), root)
    in_links = body.link_chars / max(body.chars, 1)
    for node in inside:
        tags, link_chars, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + in_links * node.chars + math.e)
        node.density = node.chars / tags * math.log(1 + node.chars / link_chars * tags / link_tags) / math.log(1 + base)
    for node in reversed(inside):
        below = [c for c in node.children if not isinstance(c, str) and not c.dropped]
        own_text = any(isinstance(c, str) and not c.isspace() for c in node.children)
        node.total = sum(c.density for c in below) + own_text * node.density
        node.best = max([node, *(c.best for c in below)], key=lambda n: n.total)
    at: Node | None = max(inside, key=lambda n: n.density)
    threshold = at.density
    while at is not None and at is not body:
        at = at.parent
        threshold = min(threshold, at.density if at is not None else threshold)
    for node in inside:
        if node.density >= threshold:
            found: Node | None = node.best
            article = found
            while article is not None and article.tag not in ("article", "main"):
                article = article.parent
            (article or found).marked = True


def main_text(html: str | None) -> str:
    """The page's main text: one line for each block, with white space made one space. Null or empty: empty."""
    if not html:
        return ""
    root, nodes = parse(html)
    mark_main(root, nodes)
    blocks: list[list[str]] = [[]]
    work: list = [(root, False)]
    while work:  # in page order; None ends a block
        item, marked = work.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            if marked:
                blocks[-1].append(item)
        elif not item.dropped:
            marked = marked or item.marked
            if item.tag in BLOCKS:
                blocks.append([])
                work.append((None, marked))
            work.extend((c, marked) for c in reversed(item.children))
    lines = (SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of the column ``html``, to each row of ``pages``.

    Null, empty and textless pages give an empty text; broken markup is read as
    far as it goes, to its end. Repeated rows stay. A column ``text`` of ``pages``
    is replaced.
    """
    extract = F.pandas_udf(lambda pages: pages.map(main_text, na_action=None), "string")
    return pages.withColumn("text", extract(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
