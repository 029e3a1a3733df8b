"""The main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame

from shelfline.llm.texts import text_batches

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(?:[^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+>|[^>]*+>?)", re.S)
# Elements without an end tag, whose text isn't markup, and that start a new block of text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
# A start tag of the first kind also ends an open element of the second.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table div article section body".split())
ITEMS = set(ENDS)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# What isn't part of an article, by element and by its id, role or one of its classes.
ASIDE = set("""aside button canvas dialog footer form head iframe input menu nav noembed noframes noscript object
    option script select style svg template textarea title xmp""".split())
ASIDE_NAMES = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices pagination popup
    promo promotion related search share sharing sidebar social sponsor sponsored subscribe widget""".split())
# Words that such names are joined with, as in "comment-list", without changing what they mean.
JOINED_NAMES = ASIDE_NAMES | set("""area bar block bottom box button buttons container content form global group header inner
    items left links list main message modal outer page panel posts primary right secondary section site slot thread top
    unit user wrap wrapper""".split())
SENTENCE_CHARS = 25
ATTRIBUTES = re.compile(r"([^\s=>\"'/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"']++)))?+")


class Node:
    __slots__ = ("tag", "aside", "parent", "parts", "chars", "link_chars", "head_chars", "tags", "link_tags", "block", "depth",
                 "paragraph", "item", "speaks")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.parts: list[Node | str] = []
        self.chars = self.link_chars = self.head_chars = self.tags = self.link_tags = 0
        self.block = tag in BLOCKS
        self.speaks = False  # whether a block in it holds a sentence
        # The nearest open paragraph and list or table item that a start tag in here could end.
        inner = parent is not None and tag not in SCOPES
        self.depth = parent.depth + 1 if parent is not None else 0
        self.paragraph = self if tag == "p" else parent.paragraph if inner else None
        self.item = self if tag in ITEMS else parent.item if inner else None


def _ends_in_sentence(text: str) -> bool:
    text = text.rstrip(" \t\r\n\"'”’»)")
    return text[-1:] in tuple(".!?") and len(text) - max(text.rfind(mark, 0, -1) for mark in ".!?") > SENTENCE_CHARS


def _is_aside(name: str) -> bool:
    words = re.split("[-_]+", name)
    return not ASIDE_NAMES.isdisjoint(words) and JOINED_NAMES.issuperset(words)


def _named_aside(tag: str) -> bool:
    """Whether a start tag's id, role or one of its classes names something beside the article."""
    for name, *values in ATTRIBUTES.findall(tag, re.match(r"<[^\s/>]+", tag).end()):
        value = "".join(values).lower()
        if name.lower() in ("class", "role", "id") and any(map(_is_aside, value.split())):
            return True
    return False


def parse(html: str) -> Node:
    """The tree of a page. Unclosed and misnested elements end where browsers end them, nearly."""
    root = here = Node("body", None)
    at, named, articles, opened = 0, [], [], Counter()

    def leave(node: Node) -> Node:
        """Closes everything open up to ``node``, itself included."""
        inner = here
        while inner is not node.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while found := MARKUP.search(html, at):
        if found.start() > at:
            here.parts.append(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if opened[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = leave(node)
            elif tag == "p" or tag in BLOCKS:
                here.parts.append(Node("p", here))
            continue
        if tag in ("html", "body"):
            continue
        if tag == "head" or (tag in BLOCKS and tag != "p" and here.tag == "head"):
            while here is not root and here.tag == "head":
                here = leave(here)
        ended = [here.paragraph] if tag in BLOCKS and here.paragraph else []
        item = here.item if tag in ENDS else None
        while item is not None:
            ended += [item] if item.tag in ENDS[tag] else []
            item = item.parent.item
        if ended:
            here = leave(min(ended, key=lambda node: node.depth))
        aside = tag in ASIDE or tag == "header" and not opened["article"] and not opened["main"]
        node = Node(tag, here, aside)
        if tag in ("article", "main"):
            articles.append(node)
        if not aside and tag not in HEADINGS and "=" in found[0] and _named_aside(found[0]):
            named.append(node)
        here.parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            here = node
            opened[tag] += 1
    if at < len(html):
        here.parts.append(html[at:])
    if named:
        sizes: dict[int, int] = {}
        for node in reversed(_in_order(root)):
            own = sizes.get(id(node), 0) + sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
            sizes[id(node)] = own
            sizes[id(node.parent)] = sizes.get(id(node.parent), 0) + own
        # A name sets aside neither an article element nor, without one, most of a page.
        around: set[int] = set()
        for node in articles:
            while node is not None and id(node) not in around:
                around.add(id(node))
                node = node.parent
        for node in named:
            node.aside = id(node) not in around if articles else 2 * sizes.get(id(node), 0) <= sizes[id(root)]
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes that aren't set aside, parents before children."""
    found, open_ = [], [root]
    while open_:
        node = open_.pop()
        found.append(node)
        open_.extend(x for x in node.parts if isinstance(x, Node) and not x.aside)
    return found


def keep_main(root: Node) -> None:
    """Takes out of a page what isn't dense enough to be main text.

    A node's density is its characters per tag, lowered as links take a larger part of
    both. The node whose children have the largest sum of densities is main text, with the
    ``article`` or ``main`` around it. The lowest density on the way from there up to the body
    is the threshold for everything else: elements, and text that stands beside elements.
    Elements that hold a sentence and few links stay as well, with their short blocks, and so do
    headings before kept text in the same element."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.parts = [x for x in node.parts if isinstance(x, str) or not x.aside]
        node.chars += sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.tag in HEADINGS:
            node.head_chars = node.chars
        if node.tag in BLOCKS and not node.speaks:
            own = [x if isinstance(x, str) else x.parts[-1] if x.tag not in BLOCKS and x.parts and isinstance(x.parts[-1], str) else ""
                   for x in node.parts]
            node.speaks = _ends_in_sentence("".join(own))
        if node.parent is not None:
            up = node.parent
            up.chars, up.link_chars = up.chars + node.chars, up.link_chars + node.link_chars
            up.tags, up.link_tags = up.tags + node.tags + 1, up.link_tags + node.link_tags
            up.head_chars, up.block = up.head_chars + node.head_chars, up.block or node.block
            up.speaks = up.speaks or node.speaks
    share = root.link_chars / max(1, root.chars)

    def density(c: int, t: int, link_chars: int, link_tags: int) -> float:
        if not c:
            return 0.0
        t, links, plain = max(1, t), max(1, link_chars), max(1, c - link_chars)
        base = log(c / plain * link_chars + share * c + e)
        return c / t * log(1 + c / links * t / max(1, link_tags)) / log(1 + base)

    densities = {id(x): density(x.chars, x.tags, x.link_chars, x.link_tags) for x in nodes}
    sums = {id(node): sum(densities[id(x)] for x in node.parts if isinstance(x, Node)) for node in nodes}
    best = max(nodes, key=lambda node: sums[id(node)])
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(densities[id(node)] for node in path)
    top = max((i for i, node in enumerate(path) if node.tag in ("article", "main")), default=0)
    above, whole = {id(node) for node in path[top + 1:]}, {id(path[top])}
    for node in nodes:
        if id(node.parent) in whole or id(node) not in above and node.chars and (
                densities[id(node)] >= threshold or node.speaks and 4 * node.link_chars < node.chars):
            whole.add(id(node))
    held = set(whole)

    def dense(run: list[Node | str]) -> bool:
        inner = [x for x in run if isinstance(x, Node)]
        chars = sum(len(x) - x.count(" ") for x in run if isinstance(x, str)) + sum(x.chars for x in inner)
        return any(id(x) in held or id(x) in above for x in inner) or chars > 0 and density(
            chars, sum(x.tags + 1 for x in inner), sum(x.link_chars for x in inner), sum(x.link_tags for x in inner)) >= threshold

    def heading(node: Node) -> bool:
        return 0 < node.chars == node.head_chars

    for node in reversed(nodes):
        if id(node) in whole or id(node) not in above and (heading(node) or not node.block):
            continue
        kept: list[Node | str] = []
        run: list[Node | str] = []
        for part in [*reversed(node.parts), None]:
            if isinstance(part, str) or part is not None and not part.block:
                run.append(part)
                continue
            if run and dense(run):
                kept += run
            run = []
            if part is not None and (id(part) in held or kept and heading(part)):
                kept.append(part)
        node.parts = kept[::-1]
        if kept:
            held.add(id(node))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line feeds between them."""
    if not html:
        return ""
    blocks, line = [], []
    root = parse(html)
    keep_main(root)
    open_: list[Node | str | None] = [root]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            blocks.append("".join(line))
            line = []
        if part is not None:
            if part.tag == "br":
                line.append("\n")
            if part.tag in BLOCKS:
                open_.append(None)
            open_.extend(reversed(part.parts))
    blocks.append("".join(line))
    return "\n\n".join(text for x in blocks if (text := " ".join(unescape(x).split())))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, text, n_chars) for every page.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, markup and reader comments. Character references are decoded and white
    space inside a block becomes one space. ``n_chars`` counts code points.

    Pages whose html is null, empty or holds no text have an empty text. Repeated rows and
    null ids come back as they are; other columns aren't read.
    """
    kinds = {name: pages.schema[name].dataType.simpleString() for name in (id_col, url_col)}

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for part in text_batches(batch[html_col]):
                texts = [main_text(html) for html in part]
                own = batch.iloc[done:done + len(part)]
                yield pd.DataFrame({id_col: own[id_col].to_numpy(), url_col: own[url_col].to_numpy(),
                                    "text": texts, "n_chars": [len(t) for t in texts]})
                done += len(part)

    return pages.select(id_col, url_col, html_col).mapInPandas(
        extract, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars long")
