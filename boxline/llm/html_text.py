"""Main text of web pages, found by a graphical model on the page's element tree.

Every block element is a node that is either article text or not. A node has a
potential from its own features and one with its parent; sum-product message passing, once
up the tree and once down, gives each node's exact marginal probability. Both
kinds of potential are trained from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.common import slices
from boxline.llm.page_layouts import labelled_pages
from boxline.sources.tables import read_table

SPECIAL = r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
NAME = r"<(/?)([a-zA-Z][^\s/>]*)"
#: Quotes enclose a value only right after ``=``; elsewhere in a tag they are characters like any other.
TOKEN = re.compile(SPECIAL + "|" + NAME + r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)""", re.S)
#: For what follows a quote that is never closed: tags end at the next ``>``.
PLAIN_TOKEN = re.compile(SPECIAL + "|" + NAME + "([^>]*)(>?)", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z]+")
#: Elements whose content is never page text: those that hold no markup of their own, and those that do.
RAW = frozenset("script style head title iframe textarea".split())
HIDDEN = frozenset("template svg canvas select button".split())
#: Elements that start a block of their own.
BLOCKS = frozenset((
    "html body main article section nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot"
    " tr td th caption blockquote pre figure figcaption form fieldset details summary address hr menu dialog center").split())
VOID = frozenset(("hr",))
#: A new one of these ends an open one of the same set, up to the boundary that may hold another.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "table tr"), "th": ("td th", "table tr")}
#: Words in an element's class, id or role that speak for or against article text.
FOR = frozenset("article content post entry story main text body prose".split())
AGAINST = frozenset((
    "nav navigation menu sidebar footer header banner ad ads advert advertisement sponsor sponsored cookie consent notice comment"
    " comments disqus share social related recommended promo newsletter subscribe breadcrumb breadcrumbs widget login popup modal"
    " pagination legal copyright masthead toolbar search form").split())
GROUPS = ("article main", "nav menu header footer aside form dialog fieldset", "p blockquote pre figure figcaption", "h1 h2 h3 h4 h5 h6",
          "ul ol li dl dt dd", "table thead tbody tfoot tr td th caption", "html body", "div section details summary address center")
GROUP = {tag: k for k, tags in enumerate(GROUPS) for tag in tags.split()}
FEATURES = len(GROUPS) + 9


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    hints: frozenset
    label: str | None = None
    own: int = 0  # characters of text, those in links, and commas and full stops; with all below
    linked: int = 0
    marks: int = 0


@dataclass(slots=True)
class Page:
    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)  # node and text, in page order


def read_page(source: str) -> Page:
    """The tree of block elements and the text blocks in them, in time linear in the page.

    Any input gives a tree. An element that is not closed ends with its parent.
    """
    page = Page([Node("body", -1, frozenset())])
    nodes, at, held = page.nodes, 0, []
    links = 0
    hidden, hidden_in = "", 0  # the hidden element that is open, and the node it stands in
    endless: set[str] = set()  # elements whose end no longer comes
    token = TOKEN

    def end_block() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            page.blocks.append((at, text))
            nodes[at].own += len(text)
            nodes[at].marks += text.count(",") + text.count(".")

    def close(tags: Iterable[str], within: Iterable[str]) -> None:
        nonlocal at, hidden
        up = at
        while up > 0 and nodes[up].tag not in within:
            if nodes[up].tag in tags:
                at = nodes[up].parent
                if at < hidden_in:
                    hidden = ""
                return
            up = nodes[up].parent

    place, size = 0, len(source)
    while place < size:
        found = token.search(source, place)
        if found and found[2] and not found[4] and token is TOKEN:
            token = PLAIN_TOKEN
            found = token.match(source, found.start())
        text = source[place: found.start() if found else size]
        if text and not hidden:
            text = html.unescape(text)
            held.append(text)
            if links:
                nodes[at].linked += len(text)
        if not found:
            break
        place = found.end()
        if not found[2]:
            continue
        ends, tag = found[1], found[2].lower()
        if tag == "a":
            links = 0 if ends else 1
        elif tag in RAW:
            if not ends and not found[3].endswith("/") and tag not in endless:
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(source, place)
                if end:
                    place = end.end()
                elif tag in ("script", "style"):
                    place = size
                else:
                    endless.add(tag)
            held.append(" ")
        elif tag in HIDDEN:
            if ends and tag == hidden:
                hidden = ""
            elif not ends and not hidden and not found[3].endswith("/"):
                hidden, hidden_in = tag, at
            held.append(" ")
        elif tag not in BLOCKS:
            if tag in ("br", "img", "input"):
                held.append(" ")
        else:
            end_block()
            links = 0
            if ends:
                close((tag,), ())
                continue
            close(("p",), ("td", "th", "table", "li", "blockquote", "div"))
            if tag in CLOSES:
                same, within = CLOSES[tag]
                close(same.split(), within.split())
            said = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(found[3])}
            hints = frozenset(WORD.findall(" ".join(said.get(k, "") for k in ("class", "id", "role"))))
            if tag not in VOID:
                nodes.append(Node(tag, at, hints, said.get("data-label")))
                at = len(nodes) - 1
    end_block()
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.own, above.linked, above.marks = above.own + node.own, above.linked + node.linked, above.marks + node.marks
    return page


def features(node: Node) -> list[int]:
    """Which of the node's ``FEATURES`` hold."""
    held = [GROUP.get(node.tag, len(GROUPS) - 1), len(GROUPS)]
    tests = (bool(node.hints & FOR), bool(node.hints & AGAINST), 2 * node.linked > node.own, 8 * node.linked > node.own,
             node.own > 60, node.own > 250, node.own > 1000, node.marks > 3)
    return held + [len(GROUPS) + 1 + k for k, test in enumerate(tests) if test]


@dataclass(frozen=True)
class TextModel:
    """Log-odds of each feature, and log potentials [parent is text][node is text]."""

    weights: tuple[float, ...]
    pair: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being article text, by sum-product on the tree."""
        own = [sum(map(self.weights.__getitem__, features(node))) for node in nodes]
        (a, b), (c, d) = self.pair

        def passed(x: float, stay0: float, go0: float, stay1: float, go1: float) -> float:
            """Log-odds received over an edge from a node with log-odds ``x``."""
            x = min(max(x, -30.0), 30.0)
            e = math.exp(x)
            return math.log((stay0 + go0 * e) / (stay1 + go1 * e))

        ea, eb, ec, ed = map(math.exp, (a, b, c, d))
        up = [0.0] * len(nodes)
        belief = own[:]
        for k in range(len(nodes) - 1, 0, -1):  # children come after their parents
            up[k] = passed(belief[k], ec, ed, ea, eb)
            belief[nodes[k].parent] += up[k]
        for k in range(1, len(nodes)):
            belief[k] += passed(belief[nodes[k].parent] - up[k], eb, ed, ea, ec)
        return [1 / (1 + math.exp(-min(max(x, -30.0), 30.0))) for x in belief]


def train(pages: Iterable[str], steps: int = 3000) -> TextModel:
    """Fit both kinds of potential to pages whose elements carry ``data-label``.

    The pages are read on the driver; a few hundred are plenty. Edge potentials
    are the labels' log ratios over all edges, node weights a logistic regression.
    """
    rows, labels, edges = [], [], np.ones((2, 2))
    for source in pages:
        nodes = read_page(source).nodes
        known: list[int] = []
        for node in nodes:
            inherited = known[node.parent] if node.parent >= 0 else 0
            known.append({"text": 1, "other": 0}.get(node.label or "", inherited))
        for node, label in zip(nodes, known):
            rows.append(np.bincount(features(node), minlength=FEATURES))
            labels.append(label)
            if node.parent >= 0:
                edges[known[node.parent], label] += 1
    x, y = np.array(rows, float), np.array(labels, float)
    weights = np.zeros(FEATURES)
    for _ in range(steps):
        miss = y - 1 / (1 + np.exp(-x @ weights))
        weights += x.T @ miss / len(y) - 0.001 * weights
    pair = np.log(edges * edges.sum() / np.outer(edges.sum(1), edges.sum(0)))
    return TextModel(tuple(weights.tolist()), tuple(map(tuple, pair.tolist())))


def page_text(source: str | None, model: TextModel) -> str:
    page = read_page(source or "")
    chances = model.marginals(page.nodes)
    return "\n\n".join(text for at, text in page.blocks if chances[at] > 0.5)


def extract_text(pages: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``html`` by ``text``, the page's article.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per input row. Character references are decoded, white space
    within a block becomes one space and blocks are joined by an empty line. A
    null or empty page, or one without an article, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = pa.array([page_text(source, model) for source in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every stored page and its length."""
    return extract_text(read_table(spark, base_dir, "pages"), train(labelled_pages())).withColumn("n_chars", F.length("text").cast("long"))
