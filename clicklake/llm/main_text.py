"""The main text of web pages, by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them on to its ancestors: all to
its parent, half to the next, less to those above. Points are discounted by the share of a container's
text that stands in links. The best container is kept, with the rest of the article or main element
around it apart from lists of links within the site; links to other sites are its sources. Without such
an element, those siblings are kept that score nearly as well, are headings or hold a sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of an article.
DROPPED = frozenset("script style noscript template svg math iframe object embed canvas audio video nav header footer aside form button select textarea input menu dialog head title".split())
#: Elements whose content is text up to their own end tag, whatever it looks like.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new block of the same kind ends.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id and role that name what is never part of an article.
BESIDE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|modal|newsletter|notice|pagination|popup|promo\w*|"
    r"related|replies|reply|respond|share|sharing|social|sponsor\w*|subscribe"
)
#: Words that name the page's frame. Wrappers around everything have such names, too.
FRAME = re.compile(r"footer|header|masthead|menu|nav\w*|sidebar|toolbar|widget")
#: With one of these in it, a name such as ``has-sidebar`` tells of something elsewhere.
ELSEWHERE = frozenset("closed disabled enabled has have hide is no not open with without".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HEADING = re.compile("h[1-6]")
_OTHER_SITE = re.compile(r"\bhref\s*=\s*[\"']?\s*(?:https?:)?//", re.I)
#: What is left of an element: everything, only its headings (an article's own header), or nothing.
KEPT, HEADINGS, DROP = range(3)


class Node:
    __slots__ = ("blocks", "chars", "children", "dropped", "frame", "link_chars", "parent", "score", "site_link_chars", "tag")

    def __init__(self, tag: str, parent: Node | None, dropped: int, frame: bool = False):
        self.tag, self.parent, self.dropped, self.frame = tag, parent, dropped, frame
        self.children: list[Node] = []
        self.blocks: list[tuple[int, str]] = []  # (place in the page, text)
        self.score = 0.0
        self.chars = self.link_chars = self.site_link_chars = 0  # text, in links, in links within the site

    def above(self) -> Iterator[Node]:
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


def _named(attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes hide it or name it as none of the article, and as part of the frame."""
    beside = frame = False
    for found in _ATTRIBUTE.finditer(attributes):
        name, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        if name in ("class", "id", "role"):
            for words in (re.split("[-_]+", token) for token in value.split()):
                if ELSEWHERE.isdisjoint(words):
                    beside |= any(BESIDE.fullmatch(w) for w in words)
                    frame |= any(FRAME.fullmatch(w) for w in words)
        elif name == "hidden" and value != "until-found" or name == "aria-hidden" and value == "true":
            beside = True
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            beside = True
    return beside, frame


def _parse(html: str) -> Node:
    """The tree of block elements; unclosed and misplaced tags are borne with."""
    root = node = Node("html", None, KEPT)
    opened: Counter[str] = Counter()  # elements around the current place, by tag
    buffer: list[str] = []
    place, at, links, link_chars, site_link_chars = 0, 0, 0, 0, 0

    def leave() -> None:
        nonlocal node
        opened[node.tag] -= 1
        node = node.parent

    def flush() -> None:
        nonlocal place, link_chars, site_link_chars
        if buffer:
            text = " ".join(unescape("".join(buffer)).split())
            buffer.clear()
            if text and not node.dropped:
                node.blocks.append((place, text))
                node.chars += len(text)
                node.link_chars += min(link_chars, len(text))
                node.site_link_chars += min(site_link_chars, len(text))
                place += 1
        link_chars = site_link_chars = 0

    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            buffer.append(text)
            link_chars += len(text) if links else 0
            site_link_chars += len(text) if links == 1 else 0
        if found is None:
            break
        at = found.end()
        if found[2] is None:
            continue
        closing, tag, attributes = bool(found[1]), found[2].lower(), found[3]
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 2 if _OTHER_SITE.search(attributes) else 1
            elif tag == "br":
                buffer.append(" ")
            continue
        flush()
        links = 0
        if closing:
            if opened[tag]:
                while node.tag != tag:
                    leave()
                leave()
            continue
        ends = SELF_CLOSING.get(tag, ())
        while node.parent is not None and (node.tag == "p" or _HEADING.fullmatch(node.tag) and _HEADING.fullmatch(tag) or node.tag in ends):
            leave()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        beside, frame = _named(attributes) if attributes and tag not in ("html", "body", "article", "main") else (False, False)
        if tag == "header" and (opened["article"] or opened["main"]) and not beside:
            dropped = max(node.dropped, HEADINGS)
        elif tag in DROPPED or beside:
            dropped = DROP
        else:
            dropped = KEPT if node.dropped == HEADINGS and _HEADING.fullmatch(tag) else node.dropped
        child = Node(tag, node, dropped, frame and tag != "header")
        opened[tag] += 1
        node.children.append(child)
        node = child
    flush()
    return root


def _nodes(root: Node) -> list[Node]:
    """All nodes, parents first."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo.extend(node.children)
    return found


def _drop_frame(nodes: list[Node]) -> None:
    """Empty the elements named as the page's frame, but for those around the article.

    Such a one holds most of the text that isn't in links, and every article or main element.
    """
    if not any(node.frame for node in nodes):
        return
    held = {id(n): (n.chars - n.link_chars, int(n.tag in ("article", "main") and not n.dropped)) for n in nodes}
    for node in reversed(nodes[1:]):
        held[id(node.parent)] = tuple(map(sum, zip(held[id(node.parent)], held[id(node)], strict=True)))
    text, articles = held[id(nodes[0])]
    for node in nodes:
        own_text, own_articles = held[id(node)]
        if node.parent is not None and node.parent.dropped == DROP or node.frame and (own_text <= text / 2 or own_articles < articles):
            node.dropped = DROP
            node.blocks, node.chars, node.link_chars, node.site_link_chars = [], 0, 0, 0


def _reads_as_text(node: Node) -> bool:
    """Whether an element beside the best container is a heading or holds a sentence in a paragraph."""
    if _HEADING.fullmatch(node.tag):
        return node.link_chars == 0
    return node.link_chars < node.chars / 4 and any(n.tag == "p" and n.blocks and n.blocks[-1][1][-1] in ".!?" for n in _nodes(node))


def main_text(html: str | None) -> str:
    """The article of a page, one line a block, in page order; empty if the page has no text."""
    root = _parse(html or "")
    nodes = _nodes(root)
    _drop_frame(nodes)
    for node in nodes:
        for _, text in node.blocks:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            holder = node if node.tag not in ("p", "pre", "blockquote") and not re.fullmatch("h[1-6]|li|td", node.tag) else node.parent or node
            holder.score += points
            for depth, ancestor in enumerate(holder.above(), start=1):
                ancestor.score += points / (2 if depth == 1 else 3 * depth)
                if depth == 5:
                    break
    for node in reversed(nodes):
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.site_link_chars += node.site_link_chars
    best, score = root, -1.0
    for node in nodes:
        node.score *= 1 - node.link_chars / max(node.chars, 1)
        if node.score > score:
            best, score = node, node.score
    kept, loose = [best], []
    around = next((tag for tag in ("article", "main") if any(n.tag == tag for n in (best, *best.above()))), None)
    if around and best.tag != around:
        node = best
        while node.tag != around:
            kept += [n for n in node.parent.children if n is not node and n.site_link_chars <= n.chars / 2]
            node = node.parent
            loose += node.blocks
    elif best.parent is not None:
        for node in best.parent.children:
            long = node.tag == "p" and node.chars > 80 and node.link_chars < node.chars / 4
            if node is not best and not node.dropped and (node.score >= max(10, 0.2 * score) or long or _reads_as_text(node)):
                kept.append(node)
    blocks = [block for top in kept for node in _nodes(top) for block in node.blocks] + loose
    return "\n".join(text for _, text in sorted(blocks))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is the article with character references decoded, white space inside a block turned into
    one space, and blocks joined by one line break; ``n_chars`` counts its code points. Null and empty
    pages give an empty text. Repeated rows are extracted each, and other columns are ignored.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(html) for html in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
