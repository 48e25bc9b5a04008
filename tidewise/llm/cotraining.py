"""Document quality by co-training two views of a document.

One classifier sees the words of the text, the other only the page's metadata
(source, language, length). In each round both score every unlabelled document,
and each view's confident answers become training labels for the other. At the
end a small model on held-back labels calibrates and weighs the two views, and
every document is scored.

Each view is a set of features that a document has or has not, hashed to a
fixed number of places, under a logistic model. What the confident documents
teach is how often each place occurs in good and in bad ones. Spark counts that
over all of them; only the labelled documents that the driver fits on are a
bounded sample (``LABELLED`` documents, chosen by a hash of their keys).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.words import slices, split_words
from tidewise.session import checkpoint_root

LABELLED = 20_000
ROUNDS = 2
CONFIDENT = 0.97
#: Weight of all pseudo-labels together against the labels, however many there are.
PSEUDO_WEIGHT = 0.3
PLACES = 1 << 16
#: Counts travel in so many parts, which different tasks add up.
PARTS = 256


@dataclass
class Features:
    """Feature places of documents one after another; document i has those from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    places: np.ndarray

    def take(self, docs: np.ndarray) -> Features:
        parts = [self.places[self.starts[i]:self.starts[i + 1]] for i in docs]
        return Features(np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64),
                        np.concatenate([np.zeros(0, np.int64), *parts]))

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Log-odds under a model; the last weight is the constant."""
        sums = np.concatenate([[0.0], np.cumsum(weights[self.places])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]] + weights[-1]


def _hashed(names: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(n) % PLACES for n in names], np.int64)


def text_view(text: pa.Array) -> Features:
    """Distinct words and runs of symbols, and how varied the words are."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(text.fill_null("")), r"([^\pL\pN\s]+)", r" \1 ")
    words, rows = split_words(spaced)
    words = words.dictionary_encode()
    size = max(1, len(words.dictionary))
    pairs = np.unique(rows * size + words.indices.to_numpy(zero_copy_only=False))
    rows_, places = pairs // size, _hashed(words.dictionary.to_pylist())[pairs % size]
    n, distinct = np.bincount(rows, minlength=len(text)), np.bincount(rows_, minlength=len(text))
    variety = np.round(10 * distinct / np.maximum(n, 1)).astype(int)
    extra = _hashed([f"variety {v}" for v in range(11)])[variety]
    order = np.argsort(np.concatenate([rows_, np.arange(len(text))]), kind="stable")
    return Features(np.concatenate([[0], np.cumsum(distinct + 1)]), np.concatenate([places, extra])[order])


def page_view(batch: pa.RecordBatch) -> Features:
    """Source, language and length (in powers of two) of each document."""
    chars = pc.utf8_length(batch["text"]).to_pylist()
    names = [n for s, lang, c in zip(batch["source"].to_pylist(), batch["lang"].to_pylist(), chars)
             for n in (f"source {s}", f"lang {lang}", f"chars {(c or 0).bit_length()}")]
    return Features(np.arange(0, len(names) + 1, 3), _hashed(names))


def place_counts(x: Features, chosen: np.ndarray) -> np.ndarray:
    """In how many of the chosen documents each place occurs; the last number is that of the documents."""
    doc = np.repeat(np.arange(len(chosen)), np.diff(x.starts))
    return np.append(np.bincount(x.places[chosen[doc]], minlength=PLACES), chosen.sum())


def fit_view(x: Features, label: np.ndarray, confident: np.ndarray | None = None, steps: int = 100,
             penalty: float = 5e-4) -> np.ndarray:
    """Weights of a logistic model by full gradient steps (Adam).

    A place's weight is the log ratio of its shares in good and in bad documents,
    times a factor common to all places and a correction of its own. The shares
    also cover the documents with pseudo-labels (``confident``: their place
    counts by class), so a place that no labelled document has gets a weight too.
    """
    shares = []
    for c in (0, 1):
        n = place_counts(x, label == c).astype(float)
        if confident is not None and confident[c, -1]:
            n += PSEUDO_WEIGHT * n[-1] * confident[c] / confident[c, -1]
        shares.append((n[:-1] + 1) / (n[-1] + 2))
    ratio = np.log(shares[1] / shares[0])
    common = x.odds(np.append(ratio, 0.0))
    spread = common.std() or 1.0
    doc = np.repeat(np.arange(len(label)), np.diff(x.starts))
    w, mean, square = (np.zeros(PLACES + 2) for _ in range(3))  # own corrections, constant, common factor
    for step in range(1, steps + 1):
        odds = x.odds(np.append(w[:PLACES] * ratio, w[-2])) + w[-1] * common / spread
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label) / len(label)
        slope = np.concatenate([ratio * np.bincount(x.places, error[doc], PLACES), [error.sum(), error @ common / spread]])
        slope += penalty * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return np.append(ratio * (w[:PLACES] + w[-1] / spread), w[-2])


def calibrate(odds: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of the views' log-odds and a constant, by Newton steps with a small penalty."""
    x, w = np.column_stack([odds, np.ones(len(odds))]), np.zeros(odds.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (p - label) + w)
    return w


@dataclass
class CoTrained:
    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def score(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        odds = np.column_stack([text_view(batch["text"]).odds(self.text), page_view(batch).odds(self.page)])
        both = odds @ self.combined[:2] + self.combined[2]
        return tuple(1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in (*odds.T, both))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        views = [pa.ListArray.from_arrays(pa.array(v.starts, pa.int32()), pa.array(v.places, pa.int32()))
                 for v in (text_view(batch["text"]), page_view(batch))]
        yield pa.RecordBatch.from_arrays([batch["label"], *views], ["label", "text", "page"])


def confident_counts(pool: DataFrame, models: list[np.ndarray]) -> np.ndarray:
    """What each view learns from the other: place counts by view and class over all documents of ``pool``.

    A document counts for a view if the other view is sure of its class.
    """
    shared = pool.sparkSession.sparkContext.broadcast(models)
    sure = np.log(CONFIDENT / (1 - CONFIDENT))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, PLACES + 1), np.int64)
        for batch in slices(batches, "text"):
            views = text_view(batch["text"]), page_view(batch)
            odds = [v.odds(m) for v, m in zip(views, shared.value)]
            for i, other in enumerate(odds[::-1]):
                sums[i] += place_counts(views[i], other <= -sure), place_counts(views[i], other >= sure)
        if sums.any():
            parts = [p.tobytes() for p in np.array_split(sums.ravel(), PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([c.tobytes() for c in sums.values()],
                                                                                     pa.binary())], ["part", "counts"])

    kinds = "part int, counts binary"
    found = sorted(pool.mapInArrow(count, kinds).repartition("part").mapInArrow(add, kinds).collect())  # PARTS rows
    if not found:
        return np.zeros((2, 2, PLACES + 1), np.int64)
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in found]).reshape(2, 2, PLACES + 1)


def fit(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Fit on ``docs`` (key, text, source, lang) and ``labels`` (key, label 0 or 1).

    Every fifth label is held back for the calibration. None without labelled
    documents of both classes.
    """
    checkpoint_root(docs.sparkSession)
    chance = F.xxhash64(F.col("key").cast("string"), F.lit("sample"))
    labels = labels.groupBy("key").agg(F.min("label").alias("label"))
    chosen = (docs.select("key").distinct().join(labels, "key").orderBy(chance, "key").limit(LABELLED).checkpoint())
    # at most LABELLED keys
    rows = (docs.join(F.broadcast(chosen), "key").select("label", "text", "source", "lang", chance.alias("chance"))
            .orderBy("chance", F.xxhash64("text", "source", "lang")).drop("chance")
            .mapInArrow(_sample_features, "label double, text array<int>, page array<int>").toArrow())
    label = rows["label"].to_pandas().to_numpy(float)
    back = np.arange(len(label)) % 5 == 0
    if len(set(label[~back])) < 2:
        return None
    views = []
    for name in ("text", "page"):
        lists = rows[name].combine_chunks()
        views.append(Features(np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64),
                              lists.flatten().to_numpy().astype(np.int64)))
    train = [v.take(np.flatnonzero(~back)) for v in views]
    models = [fit_view(v, label[~back]) for v in train]
    pool = docs.join(F.broadcast(chosen.select("key")), "key", "left_anti").select("text", "source", "lang")
    for _ in range(ROUNDS):
        models = [fit_view(v, label[~back], c) for v, c in zip(train, confident_counts(pool, models))]
    odds = np.column_stack([v.take(np.flatnonzero(back)).odds(m) for v, m in zip(views, models)])
    return CoTrained(*models, calibrate(odds, label[back]))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  lang: str = "lang", label: str = "label") -> DataFrame:
    """Probability that a document is good, for every row.

    ``key``, ``text_score`` and ``page_score`` of the two views, ``score`` of
    both together, and ``kept`` (score of 0.5 or more). ``labels`` has ``key``
    and ``label``: 1 good, 0 not, null ignored. Without labels of both classes
    all scores are null and every document is kept.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"),
                       F.col(lang).cast("string").alias("lang"))
    model = fit(rows, labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna())
    if model is None:
        none = F.lit(None).cast("double")
        return rows.select(F.col("key").alias(key), none.alias("text_score"), none.alias("page_score"),
                           none.alias("score"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, shared.value.score(batch))],
                                             ["key", "text_score", "page_score", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, text_score double, page_score double, score double").select(
        F.col("key").alias(key), "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("kept"))
