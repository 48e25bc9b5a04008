"""Words of whole text columns, cut in bulk inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: A-Z in lower case, every other byte as it is.
LOWER_ASCII = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))

#: A-Z in lower case; ASCII bytes that are neither letter nor digit become spaces.
LETTERS_AND_DIGITS = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that ``column`` holds about 4 MB at most (a longer text stands alone).

    Splitting a slice takes many times its size. Arrow would hold on to that memory for the
    life of a Python worker, beside what the other workers hold; it is given back after each slice.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def raw_text(text: pa.Array, table: bytes | None = None) -> tuple[bytes, np.ndarray]:
    """All texts as one byte string with len + 1 offsets; null is empty; ``table`` translates bytes."""
    text = text.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(text) else (0, 0)
    data = text.buffers()[2].slice(first, last - first).to_pybytes() if last > first else b""
    return (data.translate(table) if table else data), offsets - first


def translated(text: pa.Array, table: bytes) -> pa.Array:
    """The texts with their ASCII bytes replaced by ``table``; null becomes empty."""
    data, offsets = raw_text(text, table)
    return pa.Array.from_buffers(pa.large_string(), len(text),
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and the row each word belongs to (ascending)."""
    lists = pc.ascii_split_whitespace(text)
    words = lists.flatten()
    rows = np.repeat(np.arange(len(text)), pc.list_value_length(lists).fill_null(0).to_numpy(
        zero_copy_only=False))
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]
