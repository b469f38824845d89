"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text.  A small classifier gives each block a cost
for being called content and one for being called boilerplate, from how long it
is, how much of it is links, where it stands and what its elements are called.
These costs are edges to the two terminals of a graph; blocks that follow each
other or share a parent element are joined by smoothness edges.  The minimum cut is
the cheapest labelling: where a block's own signs are weak, its neighbours decide.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.llm.common import parts

# Elements whose content is never shown as text.
HIDDEN = "script style noscript template svg math iframe object canvas video audio select textarea title".split()
# Elements that do not start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text.
CHROME = frozenset("nav aside footer form menu button dialog fieldset".split())
CHROME_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adv|advert\w*|sponsor\w*|promo\w*|banner\w*|cookies?\w*|consent|gdpr|notices?|alert|popup|modal|overlay|side-?bar|aside|widgets?|menus?|nav\w*|breadcrumbs?|foot(?:er)?|site-?header|page-?header|masthead|top-?bar|share|sharing|social|related|recommended|newsletter|subscri\w+|signup|login|search|pagination|pager|tags?|copyright)(?:$|[\s_-])",
    re.I,
)
COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies)|respond|disqus)(?:$|[\s_-])", re.I)
CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article\w*|post|entry|story|content|main|body|text)(?:$|[\s_-])", re.I)

# Every alternative reads on to the end of the page if its own end is missing, as
# browsers do, and none gives back what it read, so a page is read once.
ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+(?:>|\Z)"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})\b{ATTRIBUTES}.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

LEGAL_LINE = re.compile(r"©|\ball rights reserved\b", re.I)
# Elements whose own text is prose, and those that are there for the layout.
PROSE = frozenset(["", "body", "p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6"])
LAYOUT = frozenset(["div", "section", "header", "center"])

# What the signs of a block cost against its label, in points; a character of text is one point, up to a limit.
CHROME_SIGN, ARTICLE_SIGN, LINKED, LEGAL, IN_PROSE, IN_LAYOUT, BEFORE_TITLE, SENTENCE, FEW_CHARACTERS = 700, 300, 300, 200, 150, 150, 60, 40, 40
MOST_FOR_LENGTH = 300
# What it costs to label two neighbours differently.
FOLLOWS, SHARES_PARENT = 40, 60


class _Element:
    """An open block element; what it says about its text holds for all elements inside."""

    __slots__ = ("tag", "parent", "chrome", "named_chrome", "article", "last")

    def __init__(self, tag: str, names: str, parent: _Element | None) -> None:
        self.tag, self.parent, self.last = tag, parent, None
        starts_article = tag in ("article", "main")
        self.article = starts_article or bool(parent and parent.article)
        self.chrome = bool(parent and parent.chrome) or tag in CHROME or (tag == "header" and not self.article) or bool(COMMENT_NAME.search(names))
        # A page's outer element may be named after its sidebar, so an article inside counts for more.
        self.named_chrome = bool(parent and parent.named_chrome) and not starts_article
        if names and tag not in ("html", "body", "article", "main"):
            self.named_chrome = self.named_chrome or bool(CHROME_NAME.search(names))
            self.article = self.article or bool(CONTENT_NAME.search(names))


def _blocks(html: str) -> list[tuple[str, int, _Element]]:
    """Text, number of linked characters and parent element of each block, in page order."""
    here = _Element("", "", None)
    blocks, pieces, linked, link, at = [], [], 0, 0, 0
    opened: Counter[str] = Counter()  # elements around the current place, by tag

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, linked, here))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            pieces.append(unescape(raw) if "&" in raw else raw)
            linked += len(raw) if link else 0

    for found in TOKEN.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag, closing = tag.lower(), found[2]
        if tag == "a":
            link = 0 if closing else 1
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                pieces.append(" " if tag == "br" else "")
            continue
        end_block()
        if closing:
            if opened[tag]:
                while here.tag != tag:
                    opened[here.tag] -= 1
                    here = here.parent
                opened[tag] -= 1
                here, link = here.parent, 0
        elif tag not in VOID and tag not in ("html", "head"):
            link = 0
            while here.tag == "p":  # its end tag may be missing
                opened["p"] -= 1
                here = here.parent
            names = " ".join(a or b or c for a, b, c in NAMES.findall(found[4])) if "=" in found[4] else ""
            here = _Element(tag, names, here)
            opened[tag] += 1
    add(html[at:])
    end_block()
    return blocks


def _costs(text: str, linked: int, element: _Element, before_title: bool) -> tuple[int, int]:
    """What it costs to drop the block, and what it costs to keep it."""
    drop = min(len(text), MOST_FOR_LENGTH) + SENTENCE * text.endswith((".", "!", "?", ":")) + IN_PROSE * (element.tag in PROSE)
    keep = LINKED * (2 * linked > len(text)) + LEGAL * bool(LEGAL_LINE.search(text)) + IN_LAYOUT * (element.tag in LAYOUT)
    keep += BEFORE_TITLE * before_title + FEW_CHARACTERS * (len(text) < 25)
    if element.chrome or element.named_chrome:
        keep += CHROME_SIGN
    elif element.article:
        drop += ARTICLE_SIGN
    return drop, keep


def minimum_cut(costs: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``costs`` has each node's capacities from the source and to the sink;
    ``edges`` join two nodes with a capacity in both directions.
    """
    spare = [a - b for a, b in costs]  # the flow straight through a node is already sent
    to: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in costs]
    for a, b, capacity in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        level = [0 if s > 0 else -1 for s in spare]
        queue = deque(i for i, s in enumerate(spare) if s > 0)
        reached = False
        while queue:
            i = queue.popleft()
            for e in out[i]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    reached = reached or spare[to[e]] < 0
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        tried = [0] * len(spare)
        for start in range(len(spare)):
            path: list[int] = []
            at = start
            while spare[start] > 0 and level[start] == 0:
                if spare[at] < 0:  # a sink: send what fits along the path
                    sent = min(spare[start], -spare[at], *(room[e] for e in path))
                    spare[start] -= sent
                    spare[at] += sent
                    for e in path:
                        room[e] -= sent
                        room[e ^ 1] += sent
                    path, at = [], start
                    continue
                while tried[at] < len(out[at]):
                    e = out[at][tried[at]]
                    if room[e] and level[to[e]] == level[at] + 1:
                        break
                    tried[at] += 1
                if tried[at] < len(out[at]):
                    path.append(out[at][tried[at]])
                    at = to[path[-1]]
                elif path:
                    at = to[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by an empty line."""
    blocks = _blocks(html)
    edges = []
    for i, (_, _, element) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        parent = element.parent or element
        if parent.last is not None:
            edges.append((parent.last, i, SHARES_PARENT))
        parent.last = i
    title = next((i for i, (_, _, element) in enumerate(blocks) if element.tag == "h1"), 0)
    kept = minimum_cut([_costs(*block, i < title) for i, block in enumerate(blocks)], edges)
    return "\n\n".join(block[0] for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``, from ``html``.

    The text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments.  Character references are
    decoded and white space inside a block becomes one space.  A null or empty
    page gives an empty text; repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "html"):
            found = [main_text(html or "") for html in part.column("html").to_pylist()]
            found = [t.encode("utf-8", "replace").decode() for t in found]  # lone surrogates
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
