"""Main text of web pages by minimum cut.

A page is cut into text blocks.  A linear classifier gives each block a cost for
calling it boilerplate and one for calling it content; neighbouring blocks and
blocks of one DOM parent pay for being called differently.  The labelling with
the least total cost is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+[^>]*)(?:>|\Z)",
    re.DOTALL,
)
# One whole attribute: name, and value in double, single or no quotes.
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that are never shown and hold plain characters up to their own end tag.
RAW = frozenset("script style noscript template title textarea iframe".split())
# Elements that hold other elements, whose text is never shown as running text.
UNSEEN = frozenset("select option svg math object canvas audio video".split())
# Elements of other markup languages, in which a slash can end any element.
FOREIGN = frozenset("svg math".split())
# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay inside a line; any other tag ends the current block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that the next start tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# The classifier: log-odds of content that each feature adds.
ELEMENT_ODDS = {
    "article": 3.0, "main": 2.0, "nav": -8.0, "footer": -8.0, "header": -5.0, "aside": -8.0,
    "form": -8.0, "button": -8.0, "menu": -8.0, "dialog": -8.0, "fieldset": -8.0,
    "h1": 1.0, "p": 0.5, "blockquote": 0.5, "pre": 0.5,
}
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notices alert popup modal overlay nav navigation navbar menu breadcrumb breadcrumbs "
    "pagination pager sidebar aside widget footer masthead topbar toolbar share sharing social related "
    "recommended newsletter subscribe subscription signup login comment comments reply replies respond disqus "
    "discussion copyright disclaimer legal form search contentinfo complementary".split()
)
# Words that say what shape an element has; with one of those above they still name boilerplate.
SHAPE_NAMES = frozenset(
    "area bar block body bottom box button buttons container content count group header heading icons inner item "
    "items left link links list panel posts right section slot thread title top unit wrap wrapper".split()
)
CONTENT_NAMES = frozenset("article content story entry post main body text".split())
BOILERPLATE_ODDS, CONTENT_ODDS = -8.0, 1.5
LONG_TEXT_ODDS, LINKED_ODDS, START_ODDS = 1.5, -3.0, -0.5

NEIGHBOUR_COST, PARENT_COST = 0.6, 0.4


@dataclass
class Element:
    tag: str
    odds: float
    parent: int
    hidden: bool = False
    # Whether its class, id or role is one that boilerplate has.
    named: bool = False


@dataclass
class Block:
    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def boilerplate_name(value: str, inside_article: bool) -> bool:
    """Whether a class, id or role names boilerplate.

    Inside an article a name must consist of such words: a section ``legal-history``
    may well be about its history, while ``related-links`` are links anywhere.
    """
    if not inside_article:
        return any(w.lower() in BOILERPLATE_NAMES for w in WORDS.findall(value))
    names = [{w.lower() for w in WORDS.findall(name)} for name in value.split()]
    return any(n & BOILERPLATE_NAMES and n <= BOILERPLATE_NAMES | SHAPE_NAMES for n in names)


def element_odds(tag: str, attributes: str, inside_article: bool) -> tuple[float, bool, bool]:
    """What an element says about the text inside it, whether it is hidden, and named like boilerplate."""
    odds = ELEMENT_ODDS.get(tag, 0.0)
    if tag == "header" and inside_article:
        odds = 0.0
    hidden = named = False
    if attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            value, name = "".join(values), name.lower()
            if name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
                hidden = True
            elif name in ("class", "id", "role"):
                boilerplate = boilerplate_name(value, inside_article)
                named = named or boilerplate
                if boilerplate and tag not in ("html", "body", "article", "main"):
                    odds += BOILERPLATE_ODDS
                elif any(w.lower() in CONTENT_NAMES for w in WORDS.findall(value)):
                    odds += CONTENT_ODDS
    return odds, hidden, named


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Elements and text blocks of a page in order; unclosed and stray tags are tolerated."""
    elements = [Element("", 0.0, -1)]
    stack, blocks, current = [0], [], None
    opened: Counter[str] = Counter()
    position, end = 0, len(html)

    def add(text: str) -> None:
        nonlocal current
        if not text or elements[stack[-1]].hidden:
            return
        if current is None:
            if text.isspace():
                return
            holder = next(e for e in reversed(stack) if elements[e].tag not in INLINE)
            current = Block(holder)
            blocks.append(current)
        current.parts.append(text)
        if any(elements[e].tag == "a" for e in stack[-3:]):
            current.linked += len(text)

    while position < end:
        start = html.find("<", position)
        if start < 0:
            add(html[position:])
            break
        token = TOKEN.match(html, start)
        if token is None:
            add(html[position : start + 1])
            position = start + 1
            continue
        add(html[position:start])
        position = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            current = None
        if token["close"]:
            while opened[tag]:
                closed = elements[stack.pop()].tag
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        attributes = token["attrs"]
        foreign = tag in FOREIGN or any(opened[t] for t in FOREIGN)
        if tag in RAW and not (foreign and attributes.endswith("/")):
            closing = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, position)
            position = closing.end() if closing else end
        elif tag not in VOID:
            if tag == "option" or tag not in INLINE and tag not in UNSEEN:
                close_implied(elements, stack, opened, tag)
            parent = stack[-1]
            odds, hidden, named = element_odds(tag, attributes, opened["article"] > 0)
            elements.append(Element(tag, odds, parent, hidden or tag in UNSEEN or elements[parent].hidden, named))
            if not attributes.endswith("/") or tag in UNSEEN and not foreign:
                stack.append(len(elements) - 1)
                opened[tag] += 1
    return elements, blocks


def close_implied(elements: list[Element], stack: list[int], opened: Counter[str], tag: str) -> None:
    """Close what a block's start tag ends: an open paragraph, or an open item of its own kind."""
    for depth in range(len(stack) - 1, 0, -1):
        open_tag = elements[stack[depth]].tag
        if open_tag == "p" or open_tag == tag and tag in SELF_CLOSING:
            opened.subtract(elements[e].tag for e in stack[depth:])
            del stack[depth:]
            return
        if open_tag not in INLINE:
            return


def minimum_cut(capacity: list[dict[int, float]], source: int, sink: int) -> set[int]:
    """Nodes on the source's side of a minimum cut; ``capacity`` is used up by the flow.

    Each round measures how far nodes are from the source and then sends flow along all
    shortest ways, looking at every edge once.  Blocks are few steps apart, by way of
    the elements around them, so a few rounds are enough however many blocks there are.
    """
    while True:
        distance, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for other, left in capacity[node].items():
                if left > 1e-9 and other not in distance:
                    distance[other] = distance[node] + 1
                    queue.append(other)
        if sink not in distance:
            return set(distance)
        edges = {node: list(capacity[node]) for node in distance}
        tried = dict.fromkeys(distance, 0)
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                steps = list(pairwise(path))
                flow = min(capacity[a][b] for a, b in steps)
                for a, b in steps:
                    capacity[a][b] -= flow
                    capacity[b][a] = capacity[b].get(a, 0.0) + flow
                # Go on before the first edge that is full now.
                full = next(i for i, (a, b) in enumerate(steps) if capacity[a][b] <= 1e-9)
                del path[full + 1 :]
            elif tried[node] == len(edges[node]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            else:
                other = edges[node][tried[node]]
                if distance.get(other) == distance[node] + 1 and capacity[node][other] > 1e-9:
                    path.append(other)
                else:
                    tried[node] += 1


def content_blocks(elements: list[Element], odds: list[float], blocks: list[Block]) -> list[bool]:
    """Label each block by the minimum cut."""
    if all(o >= 0 for o in odds) or all(o < 0 for o in odds):
        return [o >= 0 for o in odds]
    holders = {e: len(blocks) + i for i, e in enumerate(dict.fromkeys(b.element for b in blocks))}
    parents = {elements[e].parent for e in holders}
    groups = {e: len(blocks) + len(holders) + i for i, e in enumerate(parents)}
    source = len(blocks) + len(holders) + len(groups)
    capacity: list[dict[int, float]] = [{} for _ in range(source + 2)]

    def join(a: int, b: int, cost: float) -> None:
        capacity[a][b] = capacity[a].get(b, 0.0) + cost
        capacity[b][a] = capacity[b].get(a, 0.0) + cost

    for i, (block, o) in enumerate(zip(blocks, odds)):
        if o >= 0:
            capacity[source][i] = o
        else:
            capacity[i][source + 1] = -o
        join(i, holders[block.element], PARENT_COST)
        if i:
            join(i - 1, i, NEIGHBOUR_COST)
    for element, node in holders.items():
        join(node, groups[elements[element].parent], PARENT_COST)
    content = minimum_cut(capacity, source, source + 1)
    return [i in content for i in range(len(blocks))]


def inherited_odds(elements: list[Element]) -> list[float]:
    """What each element and all around it say about its text."""
    inherited = [0.0] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        inherited[i] = max(-20.0, inherited[element.parent] + element.odds)
    return inherited


def layout_wrappers(elements: list[Element], blocks: list[Block], inherited: list[float], tag: str) -> list[int]:
    """Elements around the largest ``tag`` whose names tell of the page's layout, not of their text.

    There are none if more text outside it does not look like boilerplate; it may
    be a teaser or a comment then.
    """
    candidates = [i for i, e in enumerate(elements) if e.tag == tag]
    candidates = [i for i in candidates if not elements[i].named] or candidates
    if all(inherited[elements[i].parent] >= 0 for i in candidates):
        return []
    sizes, visible = [0] * len(elements), [0] * len(elements)
    for block in blocks:
        size = sum(map(len, block.parts))
        sizes[block.element] += size
        visible[block.element] += size * (inherited[block.element] >= 0)
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
        visible[elements[i].parent] += visible[i]
    largest = max(candidates, key=sizes.__getitem__)
    if sizes[largest] <= visible[0] - visible[largest]:
        return []
    wrappers, i = [], elements[largest].parent
    while i > 0:
        if elements[i].odds < 0 and (elements[i].tag == "form" or elements[i].tag not in ELEMENT_ODDS):
            wrappers.append(i)
        i = elements[i].parent
    return wrappers


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, one per line; empty if there is none."""
    elements, blocks = page_blocks(html or "")
    inherited = inherited_odds(elements)
    for tag in ("main", "article"):
        for i in layout_wrappers(elements, blocks, inherited, tag):
            elements[i].odds = 0.0
        inherited = inherited_odds(elements)
    kept, texts, odds = [], [], []
    for block in blocks:
        text = " ".join(unescape("".join(block.parts)).split())
        if text:
            kept.append(block)
            texts.append(text)
            linked = block.linked > len(text) / 2
            odds.append(
                inherited[block.element]
                + START_ODDS
                + LONG_TEXT_ODDS * min(1.0, len(text) / 80)
                + LINKED_ODDS * linked
            )
    labels = content_blocks(elements, odds, kept)
    return "\n".join(text for text, content in zip(texts, labels) if content)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Null and empty pages, and pages of boilerplate alone, give an empty text.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
