"""Extract the main text of web pages with gradient-boosted trees over their elements.

Each block element is scored from its own shape and names, its subtree and its
siblings.  One decision for the whole tree then follows from all scores: an element is
kept only inside kept ones, and leaving a kept element costs something, so that a
single odd paragraph does not fall out of an article, nor a comment's text out of the
comments.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log1p
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.page_layouts import MAIN_NAMES, REST_NAMES, Page, main_texts, other_layout, read_page
from tessera.workspace import cut_lineage

#: The trees learn from so many pages, each in its own and some other layouts.
SAMPLE_PAGES = 500
LAYOUTS = 5
#: Longer pages are not learnt from.
SAMPLE_CHARS = 100_000
TREES = 40
DEPTH = 5
#: Cost of leaving an element that is kept, and the strongest evidence of one element, as log odds.
LEAVING = 2.0
STRONGEST = 6.0
#: Elements are scored in groups of about so many.
NODES_AT_ONCE = 1 << 15

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p blockquote pre figcaption".split())
LISTS = frozenset("ul ol li dl dt dd menu".split())
SIDES = frozenset("nav header footer aside form dialog menu".split())
MAINS = frozenset("article main".split())


def node_features(page: Page) -> np.ndarray:
    """One row for each element of a page."""
    nodes = page.nodes
    count = len(nodes)
    text, linked, marks, controls = ([getattr(n, c) for n in nodes] for c in ("text", "linked", "marks", "controls"))
    inside = [1] * count
    children: list[list[int]] = [[] for _ in nodes]
    for i in range(count - 1, 0, -1):
        up = nodes[i].parent
        for sums in (text, linked, marks, controls, inside):
            sums[up] += sums[i]
        children[up].append(i)
    before, depth, above = [0] * count, [0] * count, [(0, 0, 0, 0)] * count
    place, alike = [0.0] * count, [1.0] * count
    rows = []
    for i, node in enumerate(nodes):
        up = node.parent
        own = (node.tag in SIDES, node.tag in MAINS, not node.names.isdisjoint(REST_NAMES), not node.names.isdisjoint(MAIN_NAMES))
        if up >= 0:
            depth[i] = depth[up] + 1
            above[i] = tuple(a or b for a, b in zip(own, above[up]))
        else:
            above[i] = own
        below = children[i][::-1]
        tags = Counter(nodes[c].tag for c in below)
        start = before[i] + node.text
        for k, c in enumerate(below):
            before[c] = start
            start += text[c]
            place[c], alike[c] = (k + 0.5) / len(below), tags[nodes[c].tag] / len(below)
        length = text[i]
        rows.append((
            depth[i], node.tag in HEADINGS, node.tag in PARAGRAPHS, node.tag in LISTS, *own, *above[i],
            log1p(length), log1p(length / inside[i]), linked[i] / (length or 1), marks[i] / (length or 1), controls[i], log1p(inside[i]),
            len(below), place[i], alike[i], length / (text[up] or 1), length / (text[0] or 1), before[i] / (text[0] or 1),
        ))
    return np.array(rows, np.float32)


def _labels(page: Page) -> list[bool]:
    """For each element of a page whose regions are marked, whether it holds main text."""
    main: list[bool] = []
    for node in page.nodes:
        inherited = node.parent >= 0 and main[node.parent]
        main.append(inherited if node.main is None else node.main)
    for i in range(len(main) - 1, 0, -1):
        main[page.nodes[i].parent] |= main[i]
    return main


def _examples(batches):
    """Labelled elements of each page, in its own layout and in others."""
    for batch in batches:
        for key, html in zip(batch["key"].to_pylist(), batch["html"].to_pylist(), strict=True):
            page = read_page(html)
            for node in page.nodes:
                node.main = True if node.tag == "article" else None
            random, texts = Random(key), main_texts(page)
            pages = [page, *(read_page(other_layout(texts, random)) for _ in range(LAYOUTS))]
            features = np.concatenate([node_features(p) for p in pages]).astype(float)
            labels = np.array([label for p in pages for label in _labels(p)], float)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(labels) + 1) * features.shape[1], pa.int32()), pa.array(features.ravel()))
            yield pa.RecordBatch.from_arrays([rows, pa.array(labels)], names=["values", "label"])


@dataclass(frozen=True)
class Trees:
    """Boosted trees as one table of nodes; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        row, total = np.arange(len(features)), np.zeros(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(DEPTH):
                at = np.where(features[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 2 * total


def _flatten(model) -> Trees:
    roots, nodes = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        roots.append(add(tree._call_java("rootNode"), weight))
    feature, threshold, left, right, value = (np.array(column) for column in zip(*nodes, strict=True))
    return Trees(np.array(roots), feature, threshold, left, right, value)


def fit_pages(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Trees | None:
    """Fit on at most ``sample_pages`` pages that mark their main text as an article; None if there are none."""
    html = F.col(html_col)
    marked = pages.select(F.xxhash64(html).alias("key"), html.alias("html")).where(html.contains("<article") & (F.length(html) <= SAMPLE_CHARS))
    chosen = marked.select("key").distinct().orderBy("key").limit(sample_pages)
    sample = marked.join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    examples = cut_lineage(sample.mapInArrow(_examples, "values array<double>, label double"), "elements")
    if examples.agg(F.count_distinct("label")).head()[0] < 2:
        return None
    rows = examples.select(array_to_vector("values").alias("features"), "label")
    return _flatten(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows))


def kept_elements(page: Page, log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which every kept one lies inside kept ones."""
    odds = np.clip(log_odds, -STRONGEST, STRONGEST)
    keep, drop = (-np.log1p(np.exp(-odds))).tolist(), (-np.log1p(np.exp(odds))).tolist()
    for i in range(len(keep) - 1, 0, -1):
        up = page.nodes[i].parent
        keep[up] += max(keep[i], drop[i] - LEAVING)
        drop[up] += drop[i]
    kept = [keep[0] >= drop[0]]
    for i in range(1, len(keep)):
        kept.append(kept[page.nodes[i].parent] and keep[i] >= drop[i] - LEAVING)
    return kept


def main_text(html: Column, trees: Trees | None) -> Column:
    """Main text of each page, one line for each block; empty for a null page.  Without trees all text is kept."""

    def texts_of(pages: list[Page]) -> list[str]:
        features = [node_features(page) for page in pages]
        odds = trees.log_odds(np.concatenate(features)) if trees else np.full(sum(map(len, features)), STRONGEST)
        texts, start = [], 0
        for page in pages:
            kept = kept_elements(page, odds[start : start + len(page.nodes)])
            start += len(page.nodes)
            texts.append("\n".join(text for at, text in page.blocks if kept[at]))
        return texts

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        texts, pages, held = [], [], 0
        for html in column:
            pages.append(read_page(html.as_py() or ""))
            held += len(pages[-1].nodes)
            if held >= NODES_AT_ONCE:
                texts += texts_of(pages)
                pages, held = [], 0
        return pa.array(texts + (texts_of(pages) if pages else []), pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length.

    The trees are fitted on a bounded sample of the same pages.  White space inside a
    block becomes one space, character references are decoded, and blocks are joined by a
    line feed.  Pages that are null or have no main text get an empty one.  Columns named
    ``text`` and ``n_chars`` are replaced.
    """
    extracted = pages.withColumn("text", main_text(F.col(html_col), fit_pages(pages, html_col)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
