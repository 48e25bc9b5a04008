"""Token ids of a corpus in binary blocks.

A store is a Parquet folder, so it can lie wherever Spark reads and writes, and
a task that is run again leaves no second copy. Each row is a block of
consecutive documents:

* ``part``, ``block``: place in the corpus; documents ascend by key over all of them
* ``first_id``: ids of the part before this block
* ``n_ids``, ``id_bytes``: number of ids, and bytes of each (2 where the vocabulary allows it, else 4)
* ``keys``: the documents' keys
* ``ids``: all their ids, one little-endian array
* ``bounds``: where each document starts in ``ids``, and the end, Elias-Fano encoded
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewise.llm.elias_fano import EliasFano, encode
from tidewise.llm.words import raw_text, slices

BLOCK_IDS = 1 << 18
MAX_CACHED = 400_000


def _byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """Which bytes lie in one of the spans, ends included."""
    found = np.zeros(256, bool)
    for first, last in spans:
        found[first:last + 1] = True
    return found


LETTER = _byte_set((0x41, 0x5A), (0x61, 0x7A))
SPACE, BREAK = _byte_set((0x20, 0x20)), _byte_set((0x09, 0x0A), (0x0D, 0x0D))
#: ASCII characters that are seen, and first bytes that no white space has (C2, E1, E2 and E3 are left out).
VISIBLE = _byte_set((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Stretches that a byte-level tokenizer never joins, and how many each text has.

    Cuts lie before the last white space ahead of a word, after that white
    space if it is no plain space, and between an ASCII letter and an ASCII
    character that is none.
    """
    data, offsets = raw_text(texts)
    codes = np.frombuffer(data, np.uint8)
    starts = np.zeros(len(codes) + 1, bool)
    starts[offsets] = True
    visible, line_break = VISIBLE[codes], BREAK[codes]
    letter = LETTER[codes]
    cut = starts.copy()
    cut[:-2] |= (line_break | SPACE[codes])[:-1] & visible[1:] & ~starts[1:-1]
    cut[1:-1] |= (line_break[:-1] & visible[1:]) | (letter[:-1] & ~letter[1:] & (codes[1:] < 0x80) & visible[1:])
    at = np.flatnonzero(cut)
    found = pa.Array.from_buffers(pa.large_string(), max(0, len(at) - 1), [None, pa.py_buffer(at), pa.py_buffer(data)])
    return found, np.diff(np.searchsorted(at, offsets))


def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.fromiter(chain.from_iterable(found), np.uint32),
            np.fromiter(map(len, found), np.int64, len(found)))


class Encoder:
    """Encodes texts as the tokenizer does, keeping the ids of pieces it has seen.

    Pieces are used where the tokenizer splits texts by the byte-level pattern
    and changes nothing before; other tokenizers, and texts with an added
    token in them, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.in_pieces = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not spec.get("normalizer")
                          and not spec.get("truncation") and not spec.get("padding"))
        self.added = [t["content"] for t in spec.get("added_tokens") or []]
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids after one another, and the number of each text; null counts as empty."""
        if not self.in_pieces or any(pc.any(pc.match_substring(texts, a)).as_py() for a in self.added):
            return _joined(self._whole(texts.fill_null("").to_pylist()))
        flat, sizes = pieces(texts)
        flat = flat.dictionary_encode()
        distinct = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.number) > MAX_CACHED:
            self._clear()
        number = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        unseen = np.flatnonzero(number < 0)
        if len(unseen):
            number[unseen] = range(len(self.number), len(self.number) + len(unseen))
            new = [distinct[i] for i in unseen]
            self.number.update(zip(new, number[unseen].tolist()))
            ids, lengths = _joined(self._whole(new))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        number = number[flat.indices.to_numpy()]
        starts, lengths = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return self.ids[at], np.diff(ends[np.concatenate([[0], np.cumsum(sizes)])])


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that each starts with the pieces seen before."""
    return Encoder(tokenizer_json)


def _blocks(tokenizer_json, end_id: int, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _worker_encoder(tokenizer_json.value), TaskContext.get().partitionId()
        keys, ids, counts, first, block = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            sizes = np.concatenate(counts)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            every = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([block]), pa.array([first]), pa.array([int(bounds[-1])]),
                 pa.array([np.dtype(id_type).itemsize]),
                 pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every),
                 pa.array([np.concatenate(ids).tobytes()]), pa.array([encode(bounds)])],
                ["part", "block", "first_id", "n_ids", "id_bytes", "keys", "ids", "bounds"])

        for batch in slices(batches, "text"):
            found, sizes = encoder.encode(batch["text"])
            ends = np.cumsum(sizes)
            start = 0
            while start < len(sizes):
                held = sum(map(len, ids))
                done = int(ends[start - 1]) if start else 0
                stop = min(len(sizes), max(start + 1, int(np.searchsorted(ends, done + BLOCK_IDS - held))))
                own = np.insert(found[done:int(ends[stop - 1])], ends[start:stop] - done, end_id)
                keys.append(batch["key"].slice(start, stop - start))
                ids.append(own.astype(id_type)), counts.append(sizes[start:stop] + 1)
                start = stop
                if held + len(own) >= BLOCK_IDS:
                    yield flush()
                    first, block = first + held + len(own), block + 1
                    keys, ids, counts = [], [], []
        if keys:
            yield flush()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each document, and write a store to the new folder ``path``.

    ``tokenizer`` is a file of the tokenizers library; its content travels to
    the tasks. A null text counts as empty; documents with a null key come
    first, those with equal keys in the order of their texts.
    """
    spec = Path(tokenizer).read_text(encoding="utf-8")
    largest = max(Tokenizer.from_str(spec).get_vocab_size() - 1, end_id)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = ("part bigint, block bigint, first_id bigint, n_ids bigint, id_bytes bigint, "
              f"keys array<{rows.schema['key'].dataType.simpleString()}>, ids binary, bounds binary")
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(_blocks(sent, end_id, "<u2" if largest < 1 << 16 else "<u4"), schema)
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            bounds = EliasFano(batch["bounds"][i].as_py()).all()
            ids = np.frombuffer(batch["ids"][i].as_py(), f"<u{batch['id_bytes'][i].as_py()}").astype("<u4")
            data = pa.py_buffer(ids.tobytes())
            offsets = pa.py_buffer((4 * bounds).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["keys"][i].values, pa.array(bounds[:-1] + batch["start"][i].as_py()),
                 pa.array(np.diff(bounds)),
                 pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])],
                ["key", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """A row for each document of a store.

    ``key``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids`` as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))  # one row for each writing task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return (blocks.join(F.broadcast(parts), "part")
            .select("keys", "id_bytes", "ids", "bounds", (F.col("before") + F.col("first_id")).alias("start"))
            .mapInArrow(_documents, f"key {kind}, start bigint, n_tokens bigint, ids binary")
            .withColumnRenamed("key", key))
