"""FM-index over a sequence of small integers.

Holds the Burrows-Wheeler transform of the sequence as a wavelet matrix (a bit
vector with rank counts for each bit of a symbol) and the text positions of
sampled suffixes. Phrases are found by backward search, many at a time.

Symbol 0 separates stretches of text. Phrases never contain it, and suffixes
are compared only up to the next separator, so repeated stretches cost little.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; separators sort by position, before any symbol.

    Doubles the compared length each round and sorts again only suffixes that
    are still tied.
    """
    n = len(text)
    separators = text == 0
    key = np.where(separators, np.arange(n), n + text.astype(np.int64))
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)

    def first_equal(keys: np.ndarray) -> np.ndarray:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))

    rank[order] = first_equal(key[order])
    tied = order
    length = 1
    while True:
        r = rank[tied]
        group = first_equal(r)
        sizes = np.bincount(group, minlength=len(tied))
        keep = sizes[group] > 1
        tied, r = tied[keep], r[keep]
        if not len(tied):
            return np.argsort(rank, kind="stable")
        group = first_equal(r)
        key = r * (n + 1) + rank[np.minimum(tied + length, n - 1)]
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        rank[tied] = r + first_equal(key) - group
        length *= 2


class BitVector:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        part = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """A sequence of symbols with access and rank in one step for each bit."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length()) if len(symbols) else 1
        self.levels: list[tuple[BitVector, int]] = []
        for shift in range(self.bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((BitVector(ones), int((~ones).sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before place ``at``."""
        start = np.zeros_like(at)
        for level, (bits, zeros) in enumerate(self.levels):
            one = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            a, b = bits.ones(at), bits.ones(start)
            at, start = np.where(one, zeros + a, at - a), np.where(one, zeros + b, start - b)
        return at - start

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at ``at`` and how often each occurs before its place."""
        symbol, start = np.zeros_like(at), np.zeros_like(at)
        for bits, zeros in self.levels:
            one = bits.get(at)
            a, b = bits.ones(at), bits.ones(start)
            at, start = np.where(one, zeros + a, at - a), np.where(one, zeros + b, start - b)
            symbol = symbol << 1 | one
        return symbol, at - start


class FMIndex:
    """Index of ``text`` (integers from 0; the last one must be 0)."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = text[order - 1]  # of position 0: the separator that ends the text
        self.transform = WaveletMatrix(last.astype(np.int64))
        counts = np.bincount(text)
        self.first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.symbols = len(counts)
        sampled = (order % SAMPLE == 0) | (last == 0)
        self.sampled, self.positions = BitVector(sampled), order[sampled]
        self.size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) that start with each row of ``phrases``, padded left with zeros."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            known = (symbol > 0) & (symbol < self.symbols) & (high > low)
            high[(symbol >= self.symbols)] = 0
            s = symbol[known]
            low[known] = self.first[s] + self.transform.rank(s, low[known])
            high[known] = self.first[s] + self.transform.rank(s, high[known])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to a sampled suffix and add the steps."""
        out, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            known = self.sampled.get(rows)
            out[left[known]] = self.positions[self.sampled.ones(rows[known])] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            symbol, before = self.transform.access(rows)
            rows = self.first[symbol] + before
        return out
