"""How the tokens of two tokenizers cover the same text.

Tokenizer A is a byte-level BPE file of the tokenizers library, B a
sentencepiece model. Both cut a text into consecutive byte ranges. Where a
token of A and one of B end at the same byte, the text can be cut without
splitting a token of either: the tokens between two such ends are a group, and
the two that end together are linked.

Both always end a token between a visible character and a space, so texts are
aligned in segments that begin with a space, and each distinct segment is
encoded and aligned once per worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.token_store import VISIBLE, Encoder
from tidewise.llm.words import raw_text, slices

MAX_CACHED, MAX_CACHED_BYTES = 200_000, 16 << 20
COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def gallop(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first place of each value in the ascending ``ends`` that holds it or more, from ``starts`` on.

    All values are looked for together: in steps that double until they reach
    the value, then by binary search within the last step. No value may exceed
    the last end.
    """
    low, high = starts.copy(), starts.copy()
    left = np.flatnonzero(ends[starts] < values)
    step = 1
    while len(left):
        high[left] = np.minimum(low[left] + step, len(ends) - 1)
        left = left[ends[high[left]] < values[left]]
        low[left] = high[left]
        step *= 2
    left = np.flatnonzero(high - low > 1)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = ends[middle] < values[left]
        low[left[below]], high[left[~below]] = middle[below], middle[~below]
        left = left[high[left] - low[left] > 1]
    return high


def common_ends(left: np.ndarray, left_starts: np.ndarray, right: np.ndarray, right_starts: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal values in two ascending lists of token ends, both cut into the same segments.

    ``left_starts`` and ``right_starts`` are the first places of each segment,
    and the lists' lengths. The values of the shorter list are looked for in
    the longer one, each from the start of its segment.
    """
    if len(left) > len(right):
        there, here = common_ends(right, right_starts, left, left_starts)
        return here, there
    place = gallop(left, np.repeat(right_starts[:-1], np.diff(left_starts)), right)
    here = np.flatnonzero(right[place] == left)
    return here, place[here]


def _after_space(texts: pa.Array) -> pa.Array:
    """A space and each text; null counts as empty."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()).fill_null(""), space)


def segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A space and each text, cut before every plain space after a visible character; segments of each text.

    White space beyond ASCII begins with the bytes C2, E1, E2 or E3, so after
    a character with such a first byte there is no cut.
    """
    data, offsets = raw_text(_after_space(texts))
    codes = np.frombuffer(data, np.uint8)
    first = VISIBLE & (np.arange(256) >= 0x80)
    seen = VISIBLE[codes] & (codes < 0x80)
    later = (codes >= 0x80) & (codes < 0xC0)
    seen[1:] |= later[1:] & first[codes[:-1]] & (codes[:-1] < 0xE0)
    seen[2:] |= later[2:] & later[1:-1] & first[codes[:-2]] & (codes[:-2] < 0xF0)
    seen[3:] |= later[3:] & later[2:-1] & later[1:-2] & (codes[:-3] >= 0xF0)
    cut = np.zeros(len(codes) + 1, bool)
    cut[1:-1] = seen[:-1] & (codes[1:] == 0x20)
    cut[offsets] = True
    at = np.flatnonzero(cut)
    found = pa.Array.from_buffers(pa.large_string(), max(0, len(at) - 1), [None, pa.py_buffer(at), pa.py_buffer(data)])
    return found, np.diff(np.searchsorted(at, offsets))


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where stretches of these sizes start after one another, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _cut(parts: pa.Array, starts: np.ndarray) -> pa.Array:
    """The parts (large strings or binaries) joined within each stretch."""
    offsets = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1)
    return pa.Array.from_buffers(parts.type, len(starts) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets[starts])), parts.buffers()[2]])


class Aligner:
    """Aligns segments, keeping what it found for those it has seen."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a = Encoder(json.dumps(json.loads(tokenizer_json) | {"added_tokens": []}))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = _byte_alphabet()
        a_bytes = [b""] * self.a.tokenizer.get_vocab_size()
        for entry, i in self.a.tokenizer.get_vocab().items():
            a_bytes[i] = bytes(alphabet.get(c, 0) for c in entry)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in enumerate(names)]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        #: Each id as text before a token of its group, before those of B, before the next group, and at the end.
        self.digits = pa.array([f"{i}{after}" for i in range(max(len(a_bytes), len(b_bytes)))
                                for after in (",", "|", ";", "")], pa.large_string())
        self.space = self.b.piece_to_id("▁")
        #: False where a token may reach over the start of a segment; texts are then aligned whole.
        self.in_segments = self.a.in_pieces and not any("▁" in n.lstrip("▁") for n in names)
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.held = 0
        self.valid = np.zeros(0, bool)
        self.counts = np.zeros((0, len(COLUMNS)), np.int64)
        self.groups = pa.array([], pa.string())
        self.links, self.link_starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        texts = pa.array(new, pa.large_string())
        b_ids = self.b.encode([s[1:] for s in new], num_threads=1)  # the model adds the first space itself
        b_ids = [ids if len(s) > 1 else [self.space] for s, ids in zip(new, b_ids)]
        a, a_sizes = self.a.encode(texts)
        b, b_sizes = (np.fromiter(chain.from_iterable(b_ids), np.int64),
                      np.fromiter(map(len, b_ids), np.int64, len(b_ids)))
        valid = np.ones(len(new), bool)
        for table, ids, sizes in ((self.a_bytes, a, a_sizes), (self.b_bytes, b, b_sizes)):
            same = pc.equal(_cut(table.take(pa.array(ids)), _starts(sizes)), texts.cast(pa.large_binary()))
            valid &= same.to_numpy(zero_copy_only=False)
        a, b = a[np.repeat(valid, a_sizes)].astype(np.int64), b[np.repeat(valid, b_sizes)]
        a_starts, b_starts = _starts(a_sizes * valid), _starts(b_sizes * valid)
        ends = [np.cumsum(pc.binary_length(table).to_numpy()[ids])
                for table, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        a_last, b_last = common_ends(ends[0], a_starts, ends[1], b_starts)
        link_starts = np.searchsorted(a_last, a_starts)
        n_links = np.diff(link_starts)
        self.valid = np.concatenate([self.valid, valid])
        self.counts = np.concatenate([self.counts, np.column_stack(
            [np.diff(a_starts), np.diff(b_starts), n_links, n_links])])
        self.groups = pa.concat_arrays([self.groups, self._group_texts(a, a_starts, a_last, b, b_starts, b_last)])
        self.links = np.concatenate([self.links, a[a_last] << 32 | b[b_last]])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + link_starts[1:]])
        self.held += sum(map(len, new))

    def _group_texts(self, a, a_starts, a_last, b, b_starts, b_last) -> pa.Array:
        """The groups of each segment as text: every id goes to its place, followed by its separator."""
        a_after, b_after = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_after[a_last], b_after[b_last] = 1, 2
        b_after[b_starts[1:][np.diff(b_starts) > 0] - 1] = 3
        parts = np.zeros(len(a) + len(b), np.int64)
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        parts[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = 4 * a + a_after
        parts[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = 4 * b + b_after
        return _cut(self.digits.take(pa.array(parts)), a_starts + b_starts).cast(pa.string())

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of each segment of the texts that can be aligned, and where each text starts among them.

        A text that is null or empty, or that a tokenizer does not give back
        byte by byte, has no segment.
        """
        if self.in_segments:
            flat, sizes = segments(texts)
        else:
            flat, sizes = _after_space(texts), np.ones(len(texts), np.int64)
        flat = flat.dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if len(self.number) > MAX_CACHED or self.held > MAX_CACHED_BYTES:
            self._clear()
        number = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        unseen = np.flatnonzero(number < 0)
        if len(unseen):
            number[unseen] = range(len(self.number), len(self.number) + len(unseen))
            new = [distinct[i] for i in unseen]
            self._learn(new)
            self.number.update(zip(new, number[unseen].tolist()))
        number = number[flat.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), sizes)
        filled = pc.greater(pc.binary_length(texts), 0).fill_null(False).to_numpy(zero_copy_only=False)
        filled &= np.bincount(text[~self.valid[number]], minlength=len(texts)) == 0
        return number[filled[text]], _starts(sizes * filled)


@lru_cache(maxsize=1)
def _worker_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(tokenizer_json, piece_model)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each stretch of ``values``, exact in 64 bits."""
    return np.diff(_starts(values)[starts])


def _count_links(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*models.value)
        for batch in slices(batches, "text"):
            number, _ = aligner.numbers(batch["text"])
            times = np.repeat(np.bincount(number, minlength=len(aligner.valid)), np.diff(aligner.link_starts))
            links, place = np.unique(aligner.links[times > 0], return_inverse=True)
            n = np.zeros(len(links), np.int64)
            np.add.at(n, place, times[times > 0])
            yield pa.RecordBatch.from_arrays([pa.array(links >> 32), pa.array(links & 0xFFFFFFFF), pa.array(n)],
                                             ["a", "b", "n"])

    return run


def _describe(models, counted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*models.value)
        pairs, n, best = counted.value
        for batch in slices(batches, "text"):
            number, starts = aligner.numbers(batch["text"])
            used = np.unique(number)
            of_segment = np.zeros((len(aligner.valid), 2), np.int64)
            sizes = np.diff(aligner.link_starts)[used]
            at = np.arange(sizes.sum()) + np.repeat(aligner.link_starts[used] - np.cumsum(sizes) + sizes, sizes)
            place = np.searchsorted(pairs, aligner.links[at])
            bounds = _starts(sizes)
            of_segment[used, 0], of_segment[used, 1] = _sums(best[place], bounds), _sums(n[place], bounds)
            groups = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), aligner.groups.take(pa.array(number)))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *(pa.array(_sums(aligner.counts[number, c], starts)) for c in range(len(COLUMNS))),
                 *(pa.array(_sums(of_segment[number, c], starts)) for c in range(2)), pc.binary_join(groups, ";")],
                ["key", *COLUMNS, "n_best", "count_sum", "groups"])

    return run


def _models(docs: DataFrame, tokenizer: str, piece_model: str):
    return docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()))


def count_links(docs: DataFrame, tokenizer: str, piece_model: str, text: str = "text") -> DataFrame:
    """How often each token ``a`` ends together with each token ``b`` in all texts: ``a``, ``b``, ``n``.

    Of two tokens that end together one is the end of the other, so there are
    no more pairs than the two vocabularies have characters, whatever the corpus.
    """
    return (docs.select(F.col(text).alias("text"))
            .mapInArrow(_count_links(_models(docs, tokenizer, piece_model)), "a bigint, b bigint, n bigint")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def align(docs: DataFrame, tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of every row's text, weighed by the links of all texts.

    * ``n_a``, ``n_b``: tokens of each tokenizer
    * ``n_groups``, ``n_links``: groups of tokens, and pairs that end together
    * ``n_best``: links whose pair is among the most frequent ones of its token of B
    * ``count_sum``: how often the pairs of all links are linked in the corpus
    * ``groups``: ids of each group as ``a1,a2|b1``, groups separated by ``;``

    Texts are encoded with a space before them and without special tokens. A
    text that is null or empty, or that the tokens of A or B do not give back
    byte by byte, has zeros and empty ``groups``. Rows that repeat a key each
    get their own result; other columns are ignored.
    """
    counts = count_links(docs, tokenizer, piece_model, text).toPandas()
    pairs = counts["a"].to_numpy(np.int64) << 32 | counts["b"].to_numpy(np.int64)
    order = np.argsort(pairs)
    best = counts["n"] == counts.groupby("b")["n"].transform("max")
    counted = docs.sparkSession.sparkContext.broadcast(
        (pairs[order], counts["n"].to_numpy(np.int64)[order], best.to_numpy(np.int64)[order]))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    numbers = ", ".join(f"{c} bigint" for c in (*COLUMNS, "n_best", "count_sum"))
    return rows.mapInArrow(_describe(_models(docs, tokenizer, piece_model), counted),
                           f"key {rows.schema['key'].dataType.simpleString()}, {numbers}, groups string"
                           ).withColumnRenamed("key", key)
