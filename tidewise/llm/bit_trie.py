"""Self-join of 64-bit values within a number of differing bits.

The sorted values of a group are a binary trie: a node is a range of values
that agree on their leading bits. Pairs of nodes are walked down together with
the bits they already differ in, and a pair is dropped as soon as that number
exceeds the budget, or when all of its values are known to be connected.
"""

from __future__ import annotations

import numpy as np

LEAF_PAIRS = 16
MOST_PAIRS = 1 << 17


def _connect(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the classes of linked positions; label holds each class's smallest position."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up


def connected(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> np.ndarray:
    """For each position the smallest position it is connected to inside its group.

    ``values`` (uint64) are distinct and sorted inside the groups
    ``[starts[i], ends[i])``; two are linked at ``budget`` or fewer differing bits.
    """
    label = np.arange(len(values))
    stack = [(63, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    while stack:
        bit, a0, a1, b0, b1, spent = stack.pop()
        change = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        open_ = ((label[a0] != label[b0]) | (change[a1 - 1] != change[a0]) | (change[b1 - 1] != change[b0]))
        a0, a1, b0, b1, spent = (x[open_] for x in (a0, a1, b0, b1, spent))
        if len(a0) > MOST_PAIRS:
            half = len(a0) // 2
            stack += [(bit, *(x[half:] for x in (a0, a1, b0, b1, spent))),
                      (bit, *(x[:half] for x in (a0, a1, b0, b1, spent)))]
            continue
        width = b1 - b0
        pairs = (a1 - a0) * width
        leaf = pairs <= LEAF_PAIRS
        if leaf.any():
            node = np.repeat(np.flatnonzero(leaf), pairs[leaf])
            at = np.arange(len(node)) - np.repeat(np.cumsum(pairs[leaf]) - pairs[leaf], pairs[leaf])
            left, right = a0[node] + at // width[node], b0[node] + at % width[node]
            near = np.bitwise_count(values[left] ^ values[right]) <= budget
            _connect(label, left[near], right[near])
        a0, a1, b0, b1, spent = (x[~leaf] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                    tuple(x[~same] for x in (am, a1, b0, bm, spent + 1))]
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*children))
        live = (a1 > a0) & (b1 > b0) & (spent <= budget)
        if live.any():
            stack.append((bit - 1, *(x[live] for x in (a0, a1, b0, b1, spent))))
    return label
