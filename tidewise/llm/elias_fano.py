"""Elias-Fano code of an ascending sequence of offsets.

The low bits of each value are packed side by side; the high bits are a bit
vector in which the i-th one stands at ``high + i``. That takes about
``2 + log2(last / count)`` bits a value. The places of every 256th one are kept,
so any value is found without reading the others.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Ascending non-negative integers as bytes."""
    values = np.asarray(values, np.int64)
    n, last = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (last // max(1, n)).bit_length() - 1)
    low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8)
    ones = (values >> width) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    return b"".join([np.array([n, width, len(high)], "<u4").tobytes(), ones[::SAMPLE].astype("<u4").tobytes(),
                     np.packbits(low.ravel(), bitorder="little").tobytes(),
                     np.packbits(high, bitorder="little").tobytes()])


class EliasFano:
    """Reads the values of an encoded sequence."""

    def __init__(self, data: bytes):
        self.size, self.width, self.high_bits = map(int, np.frombuffer(data, "<u4", 3))
        samples = -(-self.size // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", samples, 12)
        rest = np.frombuffer(data, np.uint8, offset=12 + 4 * samples)
        low_bytes = -(-self.size * self.width // 8)
        self.low, self.high = rest[:low_bytes], rest[low_bytes:]

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """The i-th value: the place of the i-th one, found from the nearest sample, and its low bits."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        bits = int(self.high[byte]) >> at % 8 << at % 8
        while (ones := bits.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.width
        part = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return (place - i) << self.width | part >> first % 8 & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.high_bits, bitorder="little"))
        low = np.unpackbits(self.low, count=self.size * self.width, bitorder="little").reshape(
            self.size, self.width)
        return (ones - np.arange(self.size) << self.width) + low @ (1 << np.arange(self.width))
