"""Main text of web pages: boosted trees over block elements, decoded along the page's tree.

Each block element gets a probability of belonging to the main text or holding
some. The choice for a whole page is the most likely one in which nothing is
kept inside an element that is dropped.

The trees are fitted on pages made up for training from common layouts
(``training_page``), whose main text is known.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.html_tree import Node, features, parse
from tidewise.llm.words import slices
from tidewise.session import checkpoint_root

TRAINING_PAGES = 3000
KEEP, DROP = "data-keep", "data-drop"


def training_page(seed: int) -> str:
    """A made-up page; main text lies in elements marked ``data-keep``, other parts inside it are marked ``data-drop``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        n = rng.randint(low, high)
        text = " ".join("".join(rng.choices("aeionrstlmdu", k=rng.randint(1, 9))) + rng.choices(["", ",", "."], [12, 1, 1])[0]
                        for _ in range(n))
        return text.capitalize() + rng.choice([".", ".", ""])

    def links(n: int) -> str:
        return "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(n))

    def named(name: str, inner: str, tags=("div", "section"), mark: str = "") -> str:
        tag = rng.choice(tags)
        name = rng.choice([name, f"{name}-box", f"site-{name}", f"{name} wide"])
        attribute = "" if tag not in ("div", "section", "ul", "p") and rng.random() < 0.6 else f' {rng.choice(["class", "id"])}="{name}"'
        return f"<{tag}{attribute}{mark}>{inner}</{tag}>"

    def part(kind: str, mark: str = "") -> str:
        if kind == "menu":
            return named(rng.choice(["nav", "menu", "breadcrumb"]), f"<ul>{links(rng.randint(2, 9))}</ul>", ("nav", "nav", "div"), mark)
        if kind == "header":
            return named(rng.choice(["header", "masthead", "banner"]), f"<h1>{words(1, 5)}</h1><p>{words(2, 9)}</p>" + part("menu") * rng.randint(0, 1), ("header", "header", "div"), mark)
        if kind == "footer":
            return named(rng.choice(["footer", "copyright", "legal"]), rng.choice([f"&copy; {words(3, 20)}", f"<p>{words(5, 40)}</p><ul>{links(3)}</ul>"]), ("footer", "footer", "div"), mark)
        if kind == "sidebar":
            return named(rng.choice(["sidebar", "related", "widget", "recommended"]), f"<h3>{words(1, 4)}</h3>" + rng.choice([f"<ul>{links(5)}</ul>", f"<p>{words(8, 60)}</p>"]), ("aside", "aside", "div"), mark)
        if kind == "notice":
            return named(rng.choice(["cookie", "notice", "consent", "popup", "newsletter"]), f"<p>{words(5, 50)}</p><button>{words(1, 2)}</button>", ("div", "div", "aside", "p"), mark)
        if kind == "form":
            return f'<form action="/{words(1, 1)}"{mark}><label>{words(1, 5)}</label><input name="q"><p>{words(2, 15)}</p><button>{words(1, 2)}</button></form>'
        if kind == "comments":
            replies = "".join(rng.choice(["<li><p>{}</p></li>", '<div class="comment"><p>{}</p></div>', "<p>{}</p>"]).format(words(4, 70)) for _ in range(rng.randint(1, 7)))
            return named(rng.choice(["comments", "comment-list", "replies", "discussion"]), f"<h3>{words(1, 3)}</h3>{replies}", mark=mark)
        return named(rng.choice(["ad", "ads", "advert", "sponsored", "promo", "share", "social"]), words(2, 40), ("div", "div", "aside", "p"), mark)

    kinds = ["ad", "form", "notice", "comments", "sidebar", "menu"]
    blocks = []
    for _ in range(rng.choice([0, 1, 2, 5, 12])):
        blocks.append(rng.choices([f"<p>{words(3, 120)}</p>", f"<h2>{words(1, 8)}</h2>", f"<ul><li>{words(2, 25)}</li><li>{words(2, 25)}</li></ul>",
                                   f"<blockquote>{words(5, 50)}</blockquote>", f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>",
                                   f"<div>{words(5, 60)}</div>"], [12, 2, 1, 1, 1, 1])[0])
    blocks.insert(0, rng.choice([f"<h1>{words(2, 12)}</h1>", f"<header><h1>{words(2, 12)}</h1></header>", f"<p>{words(1, 30)}</p>", words(5, 80)]))
    for kind in rng.sample(kinds, rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(1, len(blocks)), part(kind, f' {DROP}=""'))
    mark = f' {KEEP}=""'
    main = rng.choice([f"<article{mark}>%s</article>", f"<main{mark}>%s</main>", f"<main><article{mark}>%s</article></main>",
                       f'<div class="{rng.choice(["content", "post", "entry-content", "story", "article-body", "text"])}"{mark}>%s</div>',
                       f'<div id="main"><div class="post"{mark}>%s</div></div>', f"<div{mark}>%s</div>"]) % "".join(blocks)
    before = [part(k) for k in ("notice", "header", "menu", "ad", "form") if rng.random() < 0.45]
    after = [part(k) for k in ("comments", "sidebar", "ad", "form", "notice", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    page = "".join([*before, main, *after])
    if rng.random() < 0.3:
        page = f'<div class="{rng.choice(["page", "wrapper", "container"])}">{page}</div>'
    return f"<!DOCTYPE html><html><head><title>{words(2, 9)}</title></head><body>{page}</body></html>"


def kept_nodes(nodes: list[Node]) -> list[bool]:
    """Of a training page: which nodes belong to the main text or hold some."""
    kept: list[bool] = []
    inside: list[bool] = []
    for i, n in enumerate(nodes):
        now = KEEP in n.attributes or bool(i) and inside[n.parent] and DROP not in n.attributes
        inside.append(now)
        kept.append(now)
    for i in range(len(nodes) - 1, 0, -1):
        kept[nodes[i].parent] |= kept[i]
    return kept


@dataclass
class Trees:
    """Boosted trees as arrays; a leaf has feature -1 and leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[tuple[int, float]]
    depth: int

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root, weight in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += weight * self.value[at]
        return 2 * total


def _export(model) -> Trees:
    table, roots = [], []

    def add(node) -> int:
        at = len(table)
        table.append([0, np.inf, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            table[at][:2] = split.featureIndex(), split.threshold()
            table[at][2], table[at][3] = add(node.leftChild()), add(node.rightChild())
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append((add(tree._call_java("rootNode")), weight))
    feature, threshold, left, right, value = map(np.array, zip(*table))
    return Trees(feature, threshold, left, right, value, roots, max(t.depth for t in model.trees))


def fit(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Fit the trees on ``pages`` training pages."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = [], []
            for seed in batch["id"].to_pylist():
                nodes, _ = parse(training_page(seed))
                x += features(nodes)
                y += map(float, kept_nodes(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.float64())], ["x", "label"])

    checkpoint_root(spark)
    data = spark.range(0, pages, 1, 8).mapInArrow(rows, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label").checkpoint()
    return _export(GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=1).fit(data))


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The most likely choice of nodes in which every kept node's parent is kept."""
    p_in, p_out = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    best, out = p_in.tolist(), p_out.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        best[up] += max(best[i], out[i])
        out[up] += out[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and best[i] >= out[i]
    return kept


def join_blocks(pieces: list[tuple[int, str]], kept: list[bool]) -> str:
    """Text of the kept nodes: white space becomes one space, blocks are joined by one space."""
    parts, last = [], None
    for node, text in pieces:
        if not kept[node] or not text:
            last = None
            continue
        if node != last:
            parts.append(" ")
        parts.append(text)
        last = node
    return " ".join("".join(parts).split())


def main_text(pages: DataFrame, trees: Trees | None = None, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of ``html``: the main text, empty if there is none or the page is null."""
    trees = trees or fit(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            parsed = [parse(page or "") for page in batch["html"].to_pylist()]
            odds = trees.log_odds(np.array([x for nodes, _ in parsed for x in features(nodes)]))
            cuts = np.cumsum([len(nodes) for nodes, _ in parsed])[:-1]
            texts = [join_blocks(pieces, decode(nodes, o)) for (nodes, pieces), o in zip(parsed, np.split(odds, cuts))]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*others).alias("row"), F.col(html).alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, text string").select("row.*", "text")
