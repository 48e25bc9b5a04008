"""Find benchmark passages in training documents with FM-indexes.

Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in
lower case. Every window of 13 consecutive words of a benchmark item is a
phrase (a shorter item is one phrase). Each task indexes its own documents,
shard by shard, searches all phrases in the index and marks the words they
cover. A word that no benchmark item uses only separates stretches of text,
and stretches shorter than the shortest phrase are left out, as no phrase can
occur there.

The benchmark is the query set. It is sent to the tasks in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.fm_index import FMIndex
from tidewise.llm.row_ids import row_id
from tidewise.llm.words import LETTERS_AND_DIGITS, slices, split_words, translated
from tidewise.session import work_dir

WINDOW_WORDS = 13
SHARD_WORDS = 1 << 21
BLOCK_WORDS = 1 << 22
#: A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20


@dataclass
class Phrases:
    """Benchmark windows as rows of word numbers (from 1, padded left with 0) and the items they are in."""

    words: pa.Array
    windows: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    item_ids: list[str]

    @property
    def shortest(self) -> int:
        return int((self.windows > 0).sum(axis=1).min()) if len(self.windows) else 0


def phrases(item_ids: list, texts: list[str | None], window: int = WINDOW_WORDS) -> Phrases:
    """All distinct windows of the items; items without words have none."""
    words, rows = split_words(translated(pa.array(texts, pa.string()), LETTERS_AND_DIGITS))
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    counts = np.bincount(rows, minlength=len(texts))
    found, owners = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
    for item, end in enumerate(np.cumsum(counts)):
        own = codes[end - counts[item]:end]
        if len(own) >= window:
            found.append(np.lib.stride_tricks.sliding_window_view(own, window))
        elif len(own):
            found.append(np.concatenate([np.zeros(window - len(own), np.int64), own])[None])
        else:
            continue
        owners.append(np.full(len(found[-1]), item))
    windows, number = np.unique(np.concatenate(found), axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([number.ravel(), np.concatenate(owners)]), axis=0)
    return Phrases(encoded.dictionary, windows, np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)),
                   pairs[:, 1], [str(x) for x in item_ids])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


class Shard:
    """Documents gathered by a task until they are worth an index of their own."""

    def __init__(self, query: Phrases):
        self.query, self.keys, self.n_words = query, [], []
        self.text, self.doc, self.word = [], [], []
        self.docs = self.size = 0

    def add(self, keys: pa.Array, text: pa.Array) -> None:
        words, rows = split_words(translated(text, LETTERS_AND_DIGITS))
        counts = np.bincount(rows, minlength=len(text))
        codes = pc.index_in(words, self.query.words).fill_null(-1).to_numpy(zero_copy_only=False) + 1
        place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        known = codes > 0
        first, last = np.ones(len(codes), bool), np.ones(len(codes), bool)
        first[1:] = ~known[:-1] | (place[1:] == 0)
        last[:-1] = first[1:] | ~known[1:]
        starts, ends = np.flatnonzero(known & first), np.flatnonzero(known & last) + 1
        long = ends - starts >= max(1, self.query.shortest)
        at, owner = _ranges(starts[long], ends[long])
        new = np.arange(len(at)) + owner  # one separator after each stretch
        size = len(at) + int(long.sum())
        out, doc, word = (np.zeros(size, np.int64) for _ in range(3))
        out[new], doc[new], word[new] = codes[at], rows[at] + self.docs, place[at]
        self.text.append(out), self.doc.append(doc), self.word.append(word)
        self.keys.append(keys), self.n_words.append(counts)
        self.docs += len(text)
        self.size += size + len(text) // 8

    def search(self) -> pa.RecordBatch:
        text, doc, word = (np.concatenate(x) for x in (self.text, self.doc, self.word))
        n_hit, spans = np.zeros(self.docs, np.int64), [[] for _ in range(self.docs)]
        items: list[list[str]] = [[] for _ in range(self.docs)]
        if len(text) and len(self.query.windows):
            index = FMIndex(text)
            low, high = index.search(self.query.windows)
            rows, phrase = _ranges(low, high)
            at = index.locate(rows)
            size = (self.query.windows > 0).sum(axis=1)[phrase]
            edges = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + size, minlength=len(text) + 1)
            covered = np.cumsum(edges)[:-1] > 0
            n_hit = np.bincount(doc[covered], minlength=self.docs)
            change = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
            for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
                spans[doc[a]].append({"start": int(word[a]), "end": int(word[b - 1]) + 1})
            pair = np.unique(np.column_stack([doc[at], phrase]), axis=0)
            number, owner = _ranges(self.query.item_starts[pair[:, 1]], self.query.item_starts[pair[:, 1] + 1])
            for d, i in np.unique(np.column_stack([pair[owner, 0], self.query.items[number]]), axis=0):
                items[d].append(self.query.item_ids[i])
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(self.keys), pa.array(np.concatenate(self.n_words)),
             pa.array(n_hit), pa.array(spans, SPANS), pa.array([sorted(set(x)) for x in items], ITEMS)],
            ["key", "n_words", "n_hit", "spans", "items"])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
ITEMS = pa.list_(pa.string())


def _search(query: Phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(query)
        for batch in slices(batches, "text"):
            shard.add(batch["key"], batch["text"])
            if shard.size >= SHARD_WORDS:
                yield shard.search()
                shard = Shard(query)
        if shard.docs:
            yield shard.search()

    return run


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list]]:
    """The benchmark's items in blocks of about ``BLOCK_WORDS`` words."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).toLocalIterator():
        ids.append(row["item"]), texts.append(row["text"])
        size += len(row["text"] or "") // 6 + 1
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """For each document the words that benchmark windows cover.

    ``key``, ``n_words``, ``n_hit`` (words inside any occurrence), ``spans``
    (merged stretches of hit words, by word number), ``items`` (ids of items
    with an occurring window, as sorted strings) and ``contaminated``: at
    least one word in 20 is hit. A null text has no words; an item with a
    null id counts under ``None``. With an empty benchmark nothing is hit.
    """
    blocks = _blocks(benchmark, item, item_text)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        found = _find(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), *block, window)
    else:
        found = _find_in_blocks(docs, chain([block, following], blocks), key, text, window)
    return found.select(F.col("key").alias(key), "n_words", "n_hit", "spans", "items",
                        ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
                        .alias("contaminated"))


def _find(rows: DataFrame, ids: list, texts: list, window: int) -> DataFrame:
    """What one block of items hits in ``rows`` of ``key`` and ``text``."""
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, n_words bigint, n_hit bigint, "
              "spans array<struct<start: bigint, end: bigint>>, items array<string>")
    return rows.mapInArrow(_search(phrases(ids, texts, window)), schema)


def _find_in_blocks(docs: DataFrame, blocks: Iterator[tuple[list, list]], key: str, text: str,
                    window: int) -> DataFrame:
    """Search one block of items after the other and merge what they hit in each row.

    Each block's finds are written before the next block is read, so one block
    at a time is held. Rows are told apart by key and text; rows that repeat
    both are merged as one and returned as often as they occur.
    """
    spark = docs.sparkSession
    path, n = work_dir(spark, "benchmark-blocks"), 0
    rows = docs.select(row_id(key, text).alias("key"), F.col(text).alias("text"))
    for n, block in enumerate(blocks, 1):
        _find(rows, *block, window).write.parquet(f"{path}/block={n}")
    numbers = "flatten(transform(flatten(collect_list(spans)), s -> sequence(s.start, s.end - 1)))"
    return (spark.read.parquet(path).groupBy("key", "n_words").agg(
        (F.count("*") / n).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.expr(numbers))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .withColumn("starts", F.array_except("hit", F.transform("hit", lambda x: x + 1)))
        .withColumn("ends", F.array_except(F.transform("hit", lambda x: x + 1), "hit"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("key.id", "n_words", F.size("hit").cast("bigint").alias("n_hit"),
                F.expr("zip_with(starts, ends, (a, b) -> named_struct('start', a, 'end', b))").alias("spans"), "items")
        .withColumnRenamed("id", "key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` without contaminated documents; rows that share a key are judged each by its text."""
    rows = docs.withColumn("_row", row_id(key, text))
    found = find_passages(rows, benchmark, "_row", text).where("contaminated").select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(docs.columns)
