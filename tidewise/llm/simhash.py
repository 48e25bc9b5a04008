"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints within ``max_distance`` bits agree on at least two of
``max_distance + 2`` blocks of their bits. Distinct fingerprints are grouped
by every pair of blocks, so each group fits one task and no linked pair is
missed, and each group is joined with itself as a binary trie
(``bit_trie``). Groups hand on one link for each connected value, not all
pairs; documents with equal fingerprints take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.bit_trie import connected
from tidewise.llm.components import connected_components
from tidewise.llm.row_ids import row_id
from tidewise.llm.words import LOWER_ASCII, raw_text, slices
from tidewise.session import checkpoint_root

SEED = 42
MAX_DISTANCE = 4
SHINGLE_WORDS = 4
CHUNK = 1 << 16


def fingerprint(words: list[bytes], shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' XXH64 values; 0 without words."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), (ends[shingle_words - 1:] if len(words) >= shingle_words
                                         else ends[-1:]).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        h = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + CHUNK], ends[i:i + CHUNK])],
                     "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and its fingerprint as a bigint, for every row; null and blank texts get 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = raw_text(batch["text"], LOWER_ASCII)
            prints = [fingerprint(data[a:b].split(), shingle_words) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["key", "fp"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fp bigint")


def _masks(max_distance: int) -> list[int]:
    blocks = np.array_split(np.arange(64), max_distance + 2)
    return [sum(1 << int(b) for block in pair for b in block) for pair in combinations(blocks, 2)]


def _link_groups(max_distance: int):
    def joined(keys: np.ndarray, masks: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        cut = np.flatnonzero((keys[1:] != keys[:-1]) | (masks[1:] != masks[:-1])) + 1
        starts, ends = np.concatenate([[0], cut]), np.concatenate([cut, [len(keys)]])
        several = ends - starts > 1
        # Spark sorts signed values; with the sign bit flipped they ascend as unsigned ones
        label = connected(values.view(np.uint64) ^ np.uint64(1 << 63), starts[several], ends[several],
                          max_distance)
        found = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(values[found]), pa.array(values[label[found]])],
                                          ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            new = [np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("key", "mask", "fp"))]
            if not len(new[0]):
                continue
            last = (new[0] != new[0][-1]) | (new[1] != new[1][-1])
            done = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            if done:
                yield joined(*(x[:done] for x in new))
            held = [x[done:].copy() for x in new]
        if len(held[0]):
            yield joined(*held)

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component``: the smallest key reachable over links.

    Every row comes back. Texts without words share fingerprint 0 and are
    linked like others; a null key gets its component from the keys it is
    linked with, or null.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("key").alias("first"))
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in _masks(max_distance)))
    links = (distinct.select("fp", F.explode(masks).alias("mask"))
             .withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
             .repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
             .select("key", "mask", "fp").mapInArrow(_link_groups(max_distance), "a bigint, b bigint"))
    member = connected_components(links)
    joined = distinct.join(member.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("first").alias("component"))
    component = joined.join(lowest, "root").select("fp", "component")
    return prints.join(component, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"),
                                               "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest key.

    A null key comes before all others. Where a key repeats with other texts,
    each of them is judged by itself; a row repeated whole stays once.
    """
    rows = docs.withColumn("_row", row_id(key, text))
    found = near_duplicates(rows, "_row", text, shingle_words, max_distance)
    first = F.col("_row") == F.col("component")
    marked = (found.groupBy("_row", "component").agg(F.count("*").alias("_n"))
              .where(~first | (F.col("_n") > 1)).select("_row", first.alias("_first")).checkpoint())
    single = rows.join(marked.select("_row"), "_row", "left_anti")
    repeated = rows.join(marked.where("_first").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).select(docs.columns)
