"""Main text of web pages by a graphical model over the element tree.

Every block element and every stretch of text is a node that is either content or not.
Evidence at a node (its tag, the words in its class and id, length and links of its text)
and potentials between parent and child decide together: sum-product messages upward and
downward give each node's exact marginal. Strong evidence at one element so reaches short
paragraphs deep inside it, and is overruled where an advert or a comment list begins.

Pages that mark their article are the labelled examples. The weights that make their labels
most likely are sought near built-in ones, so a table without such pages still works.
"""

from __future__ import annotations

import html
import math
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows

# Labelled pages used for fitting at most, and the length beyond which a page is not used.
TRAINING_PAGES = 100
TRAINING_CHARS = 200_000

BLOCKS = frozenset("""html body article main section div nav header footer aside form fieldset dialog menu
    h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption
    address details summary hr center select button label""".split())
VOID = frozenset("hr".split())
# Elements whose text is never shown, or shown outside the page's body.
HIDDEN = frozenset("script style title textarea template noscript iframe svg object annotation annotation-xml".split())
# An element on the left closes an open one of those on the right that it directly follows.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}}
INSIDE_P = frozenset("button label select".split())

BOILERPLATE_TAGS = frozenset("nav header footer aside form fieldset dialog menu select button label address".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    consent contact cookie cookies copyright disclaimer discussion footer form header login masthead menu modal nav navbar
    navigation newsletter notice notices pagination popup promo promoted promotion recommended related replies search
    share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget""".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story text".split())

# A quote opens a value only directly after an equals sign; elsewhere in a tag it means nothing.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*(?:>|\Z)"""
                 r"""|<(?=/?[a-zA-Z])[^>]*\Z""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Evidence a node can carry, with the weight it has before fitting; above 0 speaks for content.
EVIDENCE = {"boilerplate": -1.5, "article": 1.5, "content_name": 1.0, "heading": 0.0, "paragraph": 0.2,
            "short": -0.1, "medium": 0.0, "long": 0.3, "links": -0.5, "sentence": 0.1}
FEATURES = {name: i for i, name in enumerate(EVIDENCE)}
# Potential between the labels of parent and child before fitting. An element marked as
# boilerplate says nothing about the element around it, so that edge has none.
COUPLING = 1.0
# Strength of the pull towards the weights above, and number of gradient steps.
PENALTY = 0.001
STEPS = 40


@lru_cache(maxsize=4096)
def element_evidence(tag: str, names: str) -> tuple[int, ...]:
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    found = []
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        found.append("boilerplate")
    elif tag in ("article", "main"):
        found.append("article")
    elif words & CONTENT_WORDS:
        found.append("content_name")
    if re.fullmatch("h[1-6]", tag):
        found.append("heading")
    elif tag in ("p", "blockquote", "pre"):
        found.append("paragraph")
    return tuple(FEATURES[name] for name in found)


def text_evidence(text: str, linked: int) -> tuple[int, ...]:
    words = text.count(" ") + 1
    found = ["short" if words < 5 else "medium" if words < 20 else "long"]
    if 2 * linked > len(text):
        found.append("links")
    if text[-1] in ".!?":
        found.append("sentence")
    return tuple(FEATURES[name] for name in found)


class PageTree:
    """Nodes of a page in document order: parent, whether labels are linked, evidence, text."""

    def __init__(self, page: str):
        self.parents, self.linked_up, self.evidence, self.texts = [-1], [False], [()], [""]
        self.tags = [""]
        self.open = [0]
        self.run: list[str] = []
        self.linked, self.in_link = 0, False
        at, skip_to = 0, None
        for match in TAG.finditer(page):
            if skip_to is not None and match.start() < skip_to:
                continue
            if match.start() > at:
                self._text(page[at:match.start()])
            at = match.end()
            closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
            if tag in HIDDEN and not closing:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = skip_to = end.end() if end else len(page)
            elif tag in BLOCKS:
                self._flush()
                if closing:
                    self._close(tag)
                else:
                    self._open(tag, attributes)
            elif tag == "a":
                self.in_link = not closing
            elif tag == "br":
                self.run.append(" ")
        if at < len(page):
            self._text(page[at:])
        self._flush()

    def _text(self, text: str) -> None:
        self.run.append(text)
        if self.in_link:
            self.linked += len(text)

    def _add(self, tag: str, evidence: tuple[int, ...], text: str = "") -> None:
        parent = self.open[-1]
        self.parents.append(parent)
        self.linked_up.append(FEATURES["boilerplate"] not in evidence)
        self.evidence.append(evidence)
        self.texts.append(text)
        self.tags.append(tag)

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self.run)).split()) if self.run else ""
        if text:
            self._add("#text", text_evidence(text, self.linked), text)
        self.run, self.linked, self.in_link = [], 0, False

    def _open(self, tag: str, attributes: str) -> None:
        closed = SIBLINGS.get(tag, ())
        while len(self.open) > 1 and (self.tags[self.open[-1]] in closed
                                      or self.tags[self.open[-1]] == "p" and tag not in INSIDE_P):
            self.open.pop()
        names = " ".join(filter(None, (x for m in NAMES.finditer(attributes) for x in m.groups())))
        # The header of an article holds its headline, unlike that of the page.
        headline = tag == "header" and any(self.tags[node] in ("article", "main") for node in self.open)
        self._add(tag, () if headline else element_evidence(tag, names))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def _close(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return

    def labels(self) -> list[int]:
        """Content (1) or not (-1) as the page's own mark-up says: inside an article and in
        nothing that is known as boilerplate."""
        labels = [-1] * len(self.parents)
        for node in range(1, len(labels)):
            if self.linked_up[node]:
                marked = FEATURES["article"] in self.evidence[node]
                labels[node] = 1 if marked else labels[self.parents[node]]
        for node in range(len(labels) - 1, 0, -1):  # what holds an article counts as content
            if self.linked_up[node] and labels[node] == 1:
                labels[self.parents[node]] = 1
        return labels


def beliefs(tree: PageTree, weights: list[float], coupling: float) -> tuple[list[float], list[float]]:
    """Exact sum-product over the tree: for each node the mean of its label, which is 1 for
    content and -1 otherwise, and the mean product of its own and its parent's label."""
    pulls = (0.0, math.tanh(coupling))
    field = [sum(map(weights.__getitem__, evidence)) for evidence in tree.evidence]
    sent, below = [0.0] * len(field), [0.0] * len(field)
    for node in range(len(field) - 1, 0, -1):
        below[node] = math.tanh(field[node])
        sent[node] = math.atanh(pulls[tree.linked_up[node]] * below[node])
        field[tree.parents[node]] += sent[node]
    agree = [0.0] * len(field)
    for node in range(1, len(field)):
        above = math.tanh(field[tree.parents[node]] - sent[node])
        pull = pulls[tree.linked_up[node]]
        field[node] += math.atanh(pull * above)
        agree[node] = (pull + above * below[node]) / (1 + pull * above * below[node])
    return [math.tanh(x) for x in field], agree


def training_variants(page: str) -> list[str]:
    """The page itself, and a copy with boilerplate inside the article, so that the place of
    an element does not decide alone."""
    aside = re.search(r"<nav\b.*?</nav>|<div class=[\"']ad\b.*?</div>", page, re.DOTALL)
    inside = re.sub(r"(</h1>)", lambda m: m[0] + aside[0], page, count=1) if aside else page
    return [page, inside]


def fit_weights(pages: list[str]) -> tuple[list[float], float]:
    """Weights of the evidence, and the coupling, under which the labels of whole pages are
    most likely: labels and beliefs are made to agree on average for each kind of evidence."""
    start = np.array([*EVIDENCE.values(), COUPLING])
    trees = [PageTree(variant) for page in pages for variant in training_variants(page)]
    labels = [tree.labels() for tree in trees]
    weights, speed = start.copy(), np.full(len(start), 1e-4)
    for _ in range(STEPS if trees else 0):
        slope = PENALTY * (start - weights)
        for tree, label in zip(trees, labels, strict=True):
            means, agree = beliefs(tree, weights[:-1].tolist(), float(weights[-1]))
            share = 1 / (len(label) * len(trees))
            for node, evidence in enumerate(tree.evidence):
                for kind in evidence:
                    slope[kind] += share * (label[node] - means[node])
                if tree.linked_up[node]:
                    slope[-1] += share * (label[node] * label[tree.parents[node]] - agree[node])
        speed += slope ** 2
        weights += 0.3 * slope / np.sqrt(speed)
        weights[-1] = np.clip(weights[-1], 0, 3)
    return weights[:-1].tolist(), float(weights[-1])


def extract_text(page: str, weights: list[float], coupling: float) -> str:
    """Content blocks of a page in order, one per line, references decoded, spaces joined."""
    tree = PageTree(page)
    means, _ = beliefs(tree, weights, coupling)
    return "\n".join(text for text, mean in zip(tree.texts, means, strict=True) if text and mean > 0)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text, n_chars (code points of text).

    A null or empty page, and a page without content, gives an empty text; a very long page is
    read whole. Null ids and repeated rows are passed through; other columns are ignored. An
    empty table gives an empty result.
    """
    labelled = pages.where(F.col("html").contains("<article") & (F.length("html") < TRAINING_CHARS))
    weights, coupling = fit_weights([row.html for row in labelled.select("html").limit(TRAINING_PAGES).collect()])

    def convert(rows):
        for key, url, page in rows:
            text = extract_text(page or "", weights, coupling)
            yield key, url, text, len(text)

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.select("page_id", "url", "html"), convert,
                    f"page_id {kind}, url string, text string, n_chars long", chunk=256)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{root}/pages.parquet"))
