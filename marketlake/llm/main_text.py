"""Main text of web pages, by a graphical model on the tree of their blocks.

A page becomes a tree: block elements, and below them their runs of text. Each node is main text or
not. It has potentials for its tag, its class and id names, its length and its links; each edge has
potentials for the labels of parent and child. Sum-product message passing, first up, then down the
tree, gives every node's exact probability. The potentials are trained by gradient on labelled pages.

Runs of text with a probability of a half or more are the main text, in page order. Character
references are decoded and white space inside a run becomes one space. Unclosed and misplaced tags
are closed as browsers do for paragraphs, list items and table cells. A null page has an empty text.

Scripts, styles, titles, controls, drawings and what shows only in other browsers have no text. If
such an element has no end tag, only its start tag goes; just a script or style runs to the page's end.
A page without any block element is main text as a whole. The time a page takes grows with its length,
whatever its markup looks like.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import table
from marketlake.llm.labelled_pages import PAGES

#: Elements that are part of a line of text.
INLINE = frozenset("""a abbr acronym audio b bdi bdo big br button canvas cite code data datalist del dfn em embed font i img input ins kbd label
    map mark meter output picture progress q rp rt ruby s samp small source span strike strong sub sup time track tt u var video wbr
    iframe noscript object param script select style svg template textarea title
    annotation annotation-xml maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace
    msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics
    circle defs ellipse g line lineargradient path polygon polyline radialgradient rect stop symbol use""".split())
#: Elements without text of the page, besides those that hold no markup.
SKIPPED = frozenset("button noscript select svg template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends the open elements named beside it, up to the element after the bar.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
#: Parts of class and id names that tell page furniture from content.
FURNITURE = frozenset("""ad ads advert advertisement author banner breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright disclaimer
    disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion
    recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget""".split())
CONTENT = frozenset("article body content entry main post story text".split())

SIZES = ("short", "medium", "long")
COPIES = 6

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^>]*>(?<!/>).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>])[^>]*>[^<]*+(?:<(?!/?\2[\s/>])[^<]*+)*+</\2[^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<names>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>|<[!?/][^>]*>", re.S | re.I)
#: A comment, script or style without an end.
_OPEN = re.compile(r"<!--(?!.*-->)|<(script|style)(?=[\s/>])(?!.*</\1(?=[\s/>]))", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|hidden|data-main)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("features", "main", "parent", "tag", "text")

    def __init__(self, parent: int, tag: str, features: list[str], main: bool, text: str = "") -> None:
        self.parent, self.tag, self.features, self.main, self.text = parent, tag, features, main, text


class Potentials(NamedTuple):
    nodes: dict[str, float]  # log potential of a feature for main text
    edges: tuple[float, float, float, float]  # of (parent, child) labels 00, 01, 10, 11


def skipped(marks: list[re.Match]) -> dict[int, int]:
    """The start tags of ``SKIPPED`` elements that have an end tag, with its place."""
    opened, ends = defaultdict(list), {}
    for i, m in enumerate(marks):
        tag = (m["tag"] or "").lower()
        if tag not in SKIPPED:
            continue
        if not m["end"]:
            if tag != "svg" or not m["names"].endswith("/"):
                opened[tag].append(i)
        elif opened[tag]:
            ends[opened[tag].pop()] = i
    return ends


def parse(page: str) -> list[Node]:
    """The page's nodes, parents first; ``text`` is set for runs of text."""
    nodes, stack, run, opened = [Node(-1, "page", ["page"], False)], [0], [], Counter()
    linked, total, link = 0, 0, 0

    def flush() -> None:
        nonlocal linked, total
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            share = linked / max(total, 1)
            features = ["text", SIZES[(len(text) >= 40) + (len(text) >= 100)], f"links {'many' if share > 0.6 else 'some' if share > 0.2 else 'few'}"]
            nodes.append(Node(stack[-1], "#text", features, nodes[stack[-1]].main, text))
        run.clear()
        linked = total = 0

    def add(text: str) -> None:
        nonlocal linked, total
        run.append(text)
        total += len(text)
        linked += len(text) if link else 0

    def close(names: str | tuple, until: tuple = ()) -> None:
        """Closes the innermost open element of these names and all inside it."""
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[i]].tag
            if tag in names:
                flush()
                opened.subtract(nodes[x].tag for x in stack[i:])
                del stack[i:]
                return
            if tag in until:
                return

    last = page.rfind(">") + 1  # no tag ends after it, so none is looked for
    at, skip, marks = 0, -1, list(_MARKUP.finditer(page, 0, last))
    closed = skipped(marks)
    for i, m in enumerate(marks):
        if m.start() > at and i > skip:
            add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or i <= skip:
            continue
        skip = closed.get(i, -1)
        if tag in INLINE:
            if tag == "a":
                link = 0 if m["end"] else 1
            elif tag == "br":
                add(" ")
            continue
        link = 0
        if m["end"]:
            close((tag,))
            continue
        flush()
        close(("p",), ("td", "th", "table", "body", "article", "section", "div"))
        if tag in CLOSES:
            ends, until = CLOSES[tag]
            for _ in ends.split():
                close(tuple(ends.split()), tuple(until.split()))
        if tag in VOID:
            continue
        features, main = [tag], nodes[stack[-1]].main
        for name, value in _NAMES.findall(m["names"]):
            value = value.strip("\"'")
            if name.lower() == "data-main":
                main = value == "1"
            elif name.lower() == "hidden":
                features.append("hidden")
            else:
                parts = {x.lower() for x in _PART.findall(value)}
                features += ["furniture"] * bool(parts & FURNITURE) + ["content"] * (bool(parts & CONTENT) and not parts & FURNITURE)
        nodes.append(Node(stack[-1], tag, list(dict.fromkeys(features)), main))
        stack.append(len(nodes) - 1)
        opened[tag] += 1
    if not (marks and at == last and _OPEN.match(marks[-1][0])):
        add(page[at:].split("<!--", 1)[0])
    flush()
    return nodes


def marginals(nodes: list[Node], model: Potentials) -> tuple[list[float], list[float]]:
    """Each node's probability of being main text, and the expected number of each pair of labels on edges."""
    e00, e01, e10, e11 = map(math.exp, model.edges)
    weight = model.nodes.get
    own = [math.exp(max(-20.0, min(20.0, sum(weight(f, 0.0) for f in n.features)))) for n in nodes]
    up = own[:]  # odds of each node given all below it
    message = [1.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        message[i] = (e10 + e11 * up[i]) / (e00 + e01 * up[i])
        up[nodes[i].parent] = min(max(up[nodes[i].parent] * message[i], 1e-100), 1e100)
    odds, pairs = up[:], [0.0] * 4
    for i in range(1, len(nodes)):
        rest = odds[nodes[i].parent] / message[i]  # the parent's odds given all but this child
        joint = e00, e01 * up[i], e10 * rest, e11 * rest * up[i]
        total = sum(joint)
        for k in range(4):
            pairs[k] += joint[k] / total
        odds[i] = min(max((joint[1] + joint[3]) / (joint[0] + joint[2]), 1e-100), 1e100)
    return [x / (1 + x) for x in odds], pairs


def train(pages: list[str], rounds: int = 200, rate: float = 0.3, decay: float = 0.005) -> Potentials:
    """Maximum likelihood by adaptive gradient steps on the pages' own labels.

    Each page also comes in copies whose runs of text draw their lengths anew, since lengths differ
    more from site to site than structure does."""
    trees, rng = [parse(p) for p in pages for _ in range(COPIES)], random.Random(1)
    for i, tree in enumerate(trees):
        usual = rng.choice(SIZES)
        for n in tree if i % COPIES else ():
            if n.text:
                n.features[1] = rng.choice([usual, *SIZES])
    nodes, edges, past = defaultdict(float), [0.0] * 4, defaultdict(lambda: 1e-3)
    for _ in range(rounds):
        slope = defaultdict(float)
        for tree in trees:
            chance, pairs = marginals(tree, Potentials(nodes, tuple(edges)))
            for n, p in zip(tree, chance, strict=True):
                for f in n.features:
                    slope[f] += n.main - p
            for n in tree[1:]:
                slope[2 * tree[n.parent].main + n.main] += 1
            for k in range(4):
                slope[k] -= pairs[k]
        for f, g in slope.items():
            now = edges[f] if isinstance(f, int) else nodes[f]
            g -= decay * now
            past[f] += g * g
            now += rate * g / math.sqrt(past[f])
            if isinstance(f, int):
                edges[f] = now
            else:
                nodes[f] = now
    return Potentials(dict(nodes), tuple(edges))


def extract(page: str | None, model: Potentials) -> str:
    nodes = parse(page or "")
    if len(nodes) == 2 and nodes[1].text:
        return nodes[1].text
    return "\n\n".join(n.text for n, p in zip(nodes, marginals(nodes, model)[0], strict=True) if n.text and p >= 0.5)


def main_text(page: Column, model: Potentials) -> Column:
    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract(p.as_py(), model) for p in pages], pa.string())

    work.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(work, "string")(page.cast("string"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, root, "pages").select("page_id", "url", main_text(F.col("html"), train(PAGES)).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
