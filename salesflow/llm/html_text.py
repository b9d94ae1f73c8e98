"""Main text of web pages by a tree-structured graphical model.

Every block element of a page and every run of text inside one is a node that
is either content or not. A node's tag, names and text speak for one of the
two, and potentials between parent and child let neighbours decide where a
node alone can't: a two-word paragraph is content inside an article. Messages
passed from the leaves to the root and back give each node's exact marginal,
and the text runs that are more likely content than not are the main text.

Potentials between parent and child are smoothed frequencies counted on
labelled pages, by default those of `html_training`. The weights of features
start from frequencies too and are then fitted, so that the marginals of all
nodes with a feature add up to the number of them that are content.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.llm.html_training import labelled_pages

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img br".split())
# Their content is never text of the page.
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select "
                   "textarea datalist".split())
# A start tag of the first kind ends an open element of the second, up to the nearest of the third.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
             "option": ({"option"}, {"select"})}
NAMES = re.compile(r"[a-z]+")
SPACE = re.compile(r"[\s\x1c-\x1f]+")
LABEL = "data-main"
ROUNDS = 20


class Node:
    __slots__ = ("tag", "parent", "features", "text", "linked", "label")

    def __init__(self, tag: str, parent: int, features: list[str], label: int | None):
        self.tag, self.parent, self.features, self.label = tag, parent, features, label
        self.text: list[str] = []
        self.linked = 0


class PageTree(HTMLParser):
    """The nodes of a page, parents first and in page order; forgives missing and stray end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1, [], None)]
        # Open elements: tag, and the node of the block that each lies in or is.
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.run: int | None = None
        self.unseen = self.links = 0
        self.feed(html)
        self.close()
        for node in self.nodes:
            if node.tag == "text":
                self.describe(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "img":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            # A paragraph ends where any block begins.
            closes, within = CLOSED_BY.get(tag, ({"p"}, {"page", "td", "th", "li", "button"}))
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in within:
                    break
                if self.open[i][0] in closes:
                    self.end(i)
                    break
            self.run = None
            given = dict(attrs)
            names = NAMES.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role", "itemprop")).lower())
            parent = self.open[-1][1]
            label = int(given[LABEL]) if LABEL in given else self.nodes[parent].label
            self.nodes.append(Node(tag, parent, [f"tag {tag}", *(f"name {n}" for n in dict.fromkeys(names))], label))
            self.open.append((tag, len(self.nodes) - 1))
        else:
            self.open.append((tag, self.open[-1][1]))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.end(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def end(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
            if tag not in INLINE:
                self.run = None
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if self.run is None:
            if not SPACE.sub("", data):
                return
            parent = self.open[-1][1]
            self.nodes.append(Node("text", parent, [], self.nodes[parent].label))
            self.run = len(self.nodes) - 1
        node = self.nodes[self.run]
        node.text.append(data)
        node.linked += len(data) * bool(self.links)

    @staticmethod
    def describe(node: Node) -> None:
        raw = "".join(node.text)
        text = SPACE.sub(" ", raw).strip()
        words = text.count(" ") + 1
        node.features = [f"words {min(6, words.bit_length())}", f"linked {3 * node.linked // len(raw)}",
                         f"sentence {text[-1:] in '.!?…'}"]
        node.text = [text]


class Model(NamedTuple):
    """Log odds of content: of a root, of a child by its parent's state, and of each feature."""

    root: float
    given: tuple[tuple[float, float], tuple[float, float]]  # log P(child state | parent state)
    features: dict[str, float]


def train(pages: Iterable[str]) -> Model:
    """Fit a model to pages whose elements carry data-main="0" or "1", which holds for all inside."""
    pairs, seen, totals = Counter(), Counter(), Counter()
    trees = [PageTree(html).nodes for html in pages]
    for nodes in trees:
        for node in nodes[1:]:
            state = node.label or 0
            pairs[(nodes[node.parent].label or 0) if node.parent >= 0 else 0, state] += 1
            totals[state] += 1
            seen.update((f, state) for f in node.features)
    given = tuple(tuple(math.log((pairs[p, s] + 1) / (pairs[p, 0] + pairs[p, 1] + 2)) for s in (0, 1)) for p in (0, 1))
    odds = {f: math.log((seen[f, 1] + 0.5) / (totals[1] + 1)) - math.log((seen[f, 0] + 0.5) / (totals[0] + 1))
            for f in {f for f, _ in seen}}
    model = Model(-math.log(totals.total() + 1), given, odds)
    for _ in range(ROUNDS):
        missing: dict[str, float] = dict.fromkeys(odds, 0.0)
        for nodes in trees:
            for node, found in zip(nodes[1:], marginals(nodes, model)[1:]):
                gap = (node.label or 0) - 0.5 * (1 + math.tanh(found / 2))
                for f in node.features:
                    missing[f] += gap
        for f, gap in missing.items():
            odds[f] += gap / (seen[f, 0] + seen[f, 1] + 1)
    return model


def marginals(nodes: list[Node], model: Model) -> list[float]:
    """Each node's log odds of being content, given the whole page: sum-product on the tree."""
    own = [sum(model.features.get(f, 0.0) for f in node.features) for node in nodes]
    own[0] += model.root
    (a, b), (c, d) = model.given
    up = own[:]  # own evidence and that of all below
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        sent[i] = _log_sum(c, d + up[i]) - _log_sum(a, b + up[i])
        up[nodes[i].parent] += sent[i]
    out = up[:]
    for i in range(1, len(nodes)):
        # What the parent knows from everywhere but this child.
        rest = out[nodes[i].parent] - sent[i]
        out[i] = up[i] + _log_sum(b, d + rest) - _log_sum(a, c + rest)
    return out


def _log_sum(x: float, y: float) -> float:
    high, low = (x, y) if x > y else (y, x)
    return high + math.log1p(math.exp(low - high))


@lru_cache(maxsize=1)
def default_model() -> Model:
    return train(labelled_pages())


def extract(html: str | None, model: Model) -> str:
    """The main text: blocks in page order, white space inside a block as one space, a blank line between blocks."""
    nodes = PageTree(html or "").nodes
    return "\n\n".join(node.text[0] for node, odds in zip(nodes, marginals(nodes, model))
                       if node.tag == "text" and odds > 0 and node.text[0])


def main_text(html: Column, model: Model | None = None) -> Column:
    """The main text of whole pages; empty where there is none, never null."""
    chosen = model or default_model()

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p, chosen) for p in pages], dtype=object)

    return texts(html)
