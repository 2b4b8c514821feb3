"""Extracts the main text of web pages by minimum-cut labelling.

A page is parsed into blocks of text. A classifier gives each block two costs: that of calling it
boilerplate and that of calling it content. They rest on the elements around the block, the words
in their class and id, the share of linked text and the length. The costs are the capacities of
edges from a source and to a sink. Neighbouring blocks, and blocks under the same parent, are joined
by edges whose capacity is the cost of labelling them differently. The minimum cut is the cheapest
labelling; the blocks on the source's side are the main text.

Pages are independent, so a page is one row in one task. A null or empty page gives an empty text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page's text.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas"}
#: All that can stand in a page's head. Anything else ends it, as its end tag may be left out.
HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Controls and forms: shown, but never main text.
CONTROLS = {"form", "button", "select", "textarea", "input", "label", "fieldset", "dialog"}
#: Elements that start or end a block of text. All others are part of the running text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements that never have an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Cost of going against an element: above zero speaks for content, below zero for boilerplate.
ELEMENT_COST = {"article": 8.0, "main": 6.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "menu": -12.0, "header": -3.0}
#: Words in class or id that speak for boilerplate or for content.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination pager "
    "popup promo promoted related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that say where or in what form an element stands. Beside them a boilerplate word is the element's name.
LAYOUT_WORDS = set(
    "area bar block bottom box button buttons column container content feed footer form group header icons inline inner item items "
    "left line link links list mid middle outer panel post posts right row section slot stories tags thread title top unit wrap wrapper".split()
)
CONTENT_WORDS = set("article body content entry main post story text".split())

#: A word after one of these names something that an element has or is about, not what it is.
QUALIFIERS = set("category has no tag with without".split())

#: Blocks with at most this score are boilerplate whatever surrounds them.
CLEAR = -8.0

_WORDS = re.compile(r"[a-z]+|\s+")


def _boilerplate_names(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether one of an element's names says nothing but which kind of boilerplate it is.

    ``comments-area`` does, ``share-price`` does not.
    """
    names = " ".join(value.lower() for name, value in attrs if value and name in ("class", "id", "role")).split()
    words = [set(re.findall("[a-z]+", name)) for name in names]
    return any(w & BOILERPLATE_WORDS and w <= BOILERPLATE_WORDS | LAYOUT_WORDS for w in words)


def _named(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words in class, id and role that say what an element is."""
    found = set()
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            before = ""
            for word in _WORDS.findall(value.lower()):
                if before not in QUALIFIERS:
                    found.add(word)
                before = word
    return found


class _Blocks(HTMLParser):
    """Collects blocks as (text, innermost element, parent, linked characters)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # One entry for each open element: name, number, number of its block, hidden.
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        # One entry for each element: number of the one around it, name, what class, id and role call it.
        self.elements: list[tuple[int, str, set[str]]] = [(0, "", set())]
        # Elements with a name that only says which kind of boilerplate they are.
        self.plainly_named: set[int] = set()
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, int, int, int]] = []

    def _around_main_text(self) -> set[int]:
        """The elements around the page's main element, or around its longest article if it has none."""
        texts = [i for i, (_, tag, named) in enumerate(self.elements) if tag in ("article", "main") and not named & BOILERPLATE_WORDS]
        if not texts:
            return set()
        sizes = [0] * len(self.elements)
        for text, element, _, _ in self.blocks:
            sizes[element] += len(text)
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[i][0]] += sizes[i]
        at, around = max(texts, key=lambda i: (self.elements[i][1] == "main", sizes[i])), set()
        while at:
            at = self.elements[at][0]
            around.add(at)
        return around

    def evidence(self) -> list[float]:
        """What every element says about the text in it.

        The innermost element with evidence counts, but boilerplate holds no content. Pages often name
        a wrapper of everything after one of its parts, so words don't count around the main text. Inside an
        article or main element, names may tell what the text is about, so there only plain names count.
        """
        wrappers, found, inside = self._around_main_text(), [0.0], [False]
        for i, (parent, tag, named) in enumerate(self.elements[1:], 1):
            around, own = found[parent], ELEMENT_COST.get(tag, 0.0)
            if tag == "header" and around > 0:
                own = 0.0  # an article's own heading
            if tag in CONTROLS:
                own = -12.0
            if named and i not in wrappers and tag not in ("html", "body"):
                words = named & BOILERPLATE_WORDS - ({"header"} if inside[parent] else set())
                if words and (i in self.plainly_named or not inside[parent]):
                    own = min(own, -12.0)
                elif named & CONTENT_WORDS:
                    own = max(own, 3.0) if own >= 0 else own
            found.append(around if own == 0 or around <= -10 else own)
            inside.append(inside[parent] or tag in ("article", "main"))
        return found

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, element, number, _ = self.open[-1]
            self.blocks.append((text, element, number, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD and self.open[-1][0] in ("head", "title"):
            self._close("head")
        if tag in BLOCKS:
            self._end_block()
            if self.open[-1][0] == "p" or tag in ("p", "li") and any(o[0] == tag for o in self.open[-8:]):
                self._close(tag if tag == "li" else "p", stop=("ul", "ol", "div", "article", "section", "td", "blockquote"))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, around, number, hidden = self.open[-1]
        element = len(self.elements)
        self.elements.append((around, tag, _named(attrs) if attrs else set()))
        if attrs and _boilerplate_names(attrs):
            self.plainly_named.add(element)
        self.open.append((tag, element, element if tag in BLOCKS else number, hidden or tag in HIDDEN))
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tag: str, stop: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.links -= sum(o[0] == "a" for o in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._close("head")
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def finish(self) -> list[tuple[str, float, int, int]]:
        """Blocks as (text, evidence, parent, linked characters)."""
        self.close()
        self._end_block()
        evidence = self.evidence()
        return [(text, evidence[element], parent, linked) for text, element, parent, linked in self.blocks]


def block_score(text: str, evidence: float, linked: int) -> float:
    """The classifier: above zero for content, below zero for boilerplate."""
    words = text.count(" ") + 1
    return evidence + min(2.0, words / 20) - (4.4 if 2 * linked > len(text) else 0.0)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of the minimum cut.

    A node's score is its capacity from the source, or to the sink where it is below zero. Edges
    hold both ways. Flow is pushed along shortest paths from one node at a time. Nodes found
    in a search that reaches no sink can never reach one later, so they are settled.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left, settled = list(scores), [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not settled[start]:
            came, queue, sink = {start: -1}, deque([start]), -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not settled[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:
                for a in came:
                    settled[a] = True
                break
            path = [sink]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(left[start], -left[sink], *(room[a][b] for b, a in zip(path, path[1:])))
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[sink] += flow
    return settled


def main_text(html: str | None, neighbour: float = 0.5, sibling: float = 0.5) -> str:
    """The main text of one page, one block a line."""
    if not isinstance(html, str) or not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    blocks = parser.finish()
    scores = [block_score(text, evidence, linked) for text, evidence, _, linked in blocks]
    edges, last = [(i, i + 1, neighbour) for i in range(len(blocks) - 1)], {}
    for i, (_, _, parent, _) in enumerate(blocks):
        if parent in last:
            edges.append((last[parent], i, sibling))
        last[parent] = i
    # Clear boilerplate says nothing about what stands beside it.
    content = minimum_cut(scores, [e for e in edges if (scores[e[0]] <= CLEAR) == (scores[e[1]] <= CLEAR)])
    return "\n".join(b[0] for b, keep in zip(blocks, content) if keep)


def extract(html: Column) -> Column:
    """The main text of each page; never null."""

    def main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return F.pandas_udf(main_texts, "string")(html)
