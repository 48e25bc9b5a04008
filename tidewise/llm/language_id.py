"""Language identification by words first, character n-grams for the rest.

Each language has log frequencies of its words. A word that no language knows
is scored by its character n-grams instead: four characters long, and where
none of those is known, three, two and one.

A word or n-gram is known when it makes up at least a fixed share of a
language's text, so the model's size is bounded (at most ``1 / share`` entries
a language and length) and does not grow with the corpus, while the counts
behind it cover every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.words import slices, split_words
from tidewise.session import checkpoint_root

WORD_SHARE = 2e-6
GRAM_SHARE = 1e-5
GRAM_LENGTHS = (4, 3, 2, 1)
UNDETERMINED = "und"


def letter_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of letters (with their combining marks), and each word's row."""
    lower = pc.utf8_lower(text.fill_null(""))
    return split_words(pc.replace_substring_regex(lower, r"[^\pL\pM]+", " "))


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its start and end marked; single letters without marks."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies; row i of a matrix belongs to entry i, column j to language j."""

    languages: list[str]
    word_rows: dict[str, int]
    word_logs: np.ndarray
    gram_rows: dict[int, dict[str, int]]
    gram_logs: dict[int, np.ndarray]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of log frequencies for each word; zeros where not even a letter is known."""
        out = np.zeros((len(words), len(self.languages)))
        rows = np.fromiter((self.word_rows.get(w, -1) for w in words), np.int64, len(words))
        out[rows >= 0] = self.word_logs[rows[rows >= 0]]
        left = np.flatnonzero(rows < 0)
        for length in GRAM_LENGTHS:
            get = self.gram_rows[length].get
            found = [[r for g in grams(words[i], length) if (r := get(g)) is not None] for i in left]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            hit = sizes > 0
            if hit.any():
                flat = np.fromiter((r for rs in found for r in rs), np.int64, int(sizes.sum()))
                starts = np.concatenate([[0], np.cumsum(sizes[hit])[:-1]])
                sums = np.add.reduceat(self.gram_logs[length][flat], starts, axis=0)
                out[left[hit]] = sums / sizes[hit][:, None]
            left = left[~hit]
            if not len(left):
                break
        return out

    def classify(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability of each text."""
        words, rows = letter_words(text)
        encoded = words.dictionary_encode()
        scores = self.word_scores(encoded.dictionary.to_pylist())
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        total = np.column_stack([np.bincount(rows, scores[codes, j], len(text))
                                 for j in range(len(self.languages))]
                                or [np.zeros((len(text), 0))])
        known = pc.match_substring_regex(text.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(text), np.zeros(len(text))
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        score = np.where(known, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], score


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, rows = letter_words(batch["text"])
        words = words.dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        size = max(1, len(words.dictionary))
        key = (langs.indices.to_numpy(zero_copy_only=False)[rows].astype(np.int64) * size
               + words.indices.to_numpy(zero_copy_only=False))
        n = np.bincount(key, minlength=1)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(used // size)).cast(pa.string()),
             words.dictionary.take(pa.array(used % size)).cast(pa.string()), pa.array(n[used])],
            ["lang", "word", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
            for length in GRAM_LENGTHS:
                for gram in grams(word, length):
                    counts[lang, gram] = counts.get((lang, gram), 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["lang", "gram", "n"])


def _frequent(counts: DataFrame, entry: str, share: float) -> dict[int, tuple[list, list, list]]:
    """By length (0 for words): languages, entries and shares of what reaches ``share``."""
    sized = counts.withColumn("size", F.lit(0) if entry == "word" else F.length(entry))
    totals = sized.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    rows = (sized.join(F.broadcast(totals), ["lang", "size"])
            .withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= share)
            .select("size", "lang", entry, "share").toPandas())
    return {size: (part["lang"].tolist(), part[entry].tolist(), part["share"].tolist())
            for size, part in rows.groupby("size")}


def _matrix(part: tuple[list, list, list], languages: list[str], share: float):
    rows = {e: i for i, e in enumerate(sorted(set(part[1])))}
    logs = np.full((len(rows), len(languages)), np.log(share / 2))
    column = {lang: j for j, lang in enumerate(languages)}
    for lang, entry, s in zip(*part):
        logs[rows[entry], column[lang]] = np.log(s)
    return rows, logs


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages in ``lang`` from all documents that have one and a text.

    Without such documents the model knows no language and answers ``und``.
    """
    checkpoint_root(docs.sparkSession)
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    words = (labelled.mapInArrow(_count_words, "lang string, word string, n bigint")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    parts = _frequent(words, "word", WORD_SHARE)
    by_length = _frequent(words.mapInArrow(_count_grams, "lang string, gram string, n bigint")
                          .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram", GRAM_SHARE)
    empty = ([], [], [])
    languages = sorted({x for part in (*parts.values(), *by_length.values()) for x in part[0]})
    word_rows, word_logs = _matrix(parts.get(0, empty), languages, WORD_SHARE)
    tables = {n: _matrix(by_length.get(n, empty), languages, GRAM_SHARE) for n in GRAM_LENGTHS}
    return LanguageModel(languages, word_rows, word_logs, {n: t[0] for n, t in tables.items()},
                         {n: t[1] for n, t in tables.items()})


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (posterior probability) of every document.

    A text that is null or has no letter gets ``und`` and score 0; equal
    scores go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs, score = shared.value.classify(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(langs, pa.string()), pa.array(score)],
                                             [key, "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, "
                                "lang_pred string, score double")


def drop_undetermined(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language the model can tell, with all their columns.

    Texts that are null or have no letter go, and every text if the model
    knows no language. Rows are judged where they lie, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            langs, _ = shared.value.classify(batch[text])
            yield batch.filter(pa.array([lang != UNDETERMINED for lang in langs], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
