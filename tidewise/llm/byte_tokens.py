"""Byte-level BPE ids of whole texts, and the bytes behind ids, with the tiktoken library.

The vocabulary is a local rank file: a line for each token, its bytes in
base64 and its id. A split pattern cuts texts into pieces, and each piece is
encoded by itself.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidewise.llm.words import slices

#: Contractions, words, numbers and signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 1 << 16

#: Places where the split pattern always ends a piece: before white space, and before its last character.
SAFE_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})"
                         r"|(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})")
LONG_SPACE = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{%d,}+" % PART_CHARS)


class ByteTokenizer:
    """Encodes and decodes by the ranks of one file.

    The library's pattern matcher fails on a run of a million white space
    characters, so long texts are cut where the split pattern ends a piece in
    any case, and a long run of white space is handed over as one piece.
    """

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, rank_file.splitlines())}
        self.by_pattern = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def _parts(self, text: str, start: int, end: int) -> Iterator[np.ndarray]:
        while start < end:
            cut = SAFE_CUT.search(text, start + PART_CHARS, end) if end - start > PART_CHARS else None
            stop = cut.start() if cut else end
            yield self.by_pattern.encode_to_numpy(text[start:stop])
            start = stop

    def _long(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        for run in LONG_SPACE.finditer(text):
            yield from self._parts(text, start, run.start())
            start = run.end() - (run.end() < len(text))
            yield self.one_piece.encode_to_numpy(text[run.start():start])
        yield from self._parts(text, start, len(text))

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= PART_CHARS:
            return self.by_pattern.encode_to_numpy(text)
        return np.concatenate([*self._long(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.by_pattern.decode_bytes(ids.tolist())


@lru_cache(maxsize=1)
def _worker_tokenizer(rank_file: bytes) -> ByteTokenizer:
    return ByteTokenizer(rank_file)


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (an array) of every row's whole text; null counts as empty.

    Strings that name special tokens are plain text. Rows that repeat a key
    each get their own result; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(ranks.value)
        for batch in slices(batches, "text"):
            ids = [tokenizer.encode(t.as_py() or "") for t in batch["text"]]
            offsets = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>"
                           ).withColumnRenamed("key", key)


def decode(tokens: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """The rows of ``tokens`` with one more column, ``decoded``: the bytes that the ids stand for.

    They need not be valid text, as a character may be cut in two. Null ids
    have no bytes. A column of ``tokens`` named ``decoded`` is replaced.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    rows = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(ranks.value)
        for batch in batches:
            found = (tokenizer.decode(row.values.to_numpy()) if row.is_valid else b"" for row in batch[ids])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", BinaryType())]))
