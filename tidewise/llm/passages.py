"""Find passages that documents share, also with words changed, by collinear chaining.

Seeds are hashes of every four words in a row: fifty words of which ten are
changed still have four equal ones in a row. Each seed is matched with its first
occurrence in the corpus and with the previous document that also has the seed
after it, so that a run of common phrases still leads to the document that holds
them together. This keeps the matches in proportion to the text however often a
passage occurs. The matches of two documents are chained in
order, at a cost for the words skipped, and each chain is aligned word by word
and extended past changed words.

Seeds and matches travel packed, by ranges of their hashes and by later document:
there is one for almost every word, and a row for each would take several times
the size of the texts. The words around chains are sent in rounds of later
documents, as chance matches and their chains become more with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewise.llm.words import LOWER_ASCII, slices, split_words, translated
from tidewise.session import work_dir

SEED_WORDS = 4
#: Chained matches are at most so many words apart; gaps cost this much for each skipped word,
#: and every match makes up for ``WINDOW`` words skipped in both documents.
MAX_GAP = 40
GAP_COST = 0.1
WINDOW = 12
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
#: Words beside a chain that its alignment can reach: any shortest passage around a seed.
MARGIN = MIN_WORDS
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes kept of a seed's hash, of the hash of the seed after it, and of a position in a list of keys.
SEED_BYTES = 6
AFTER_BYTES = 3
KEY_BYTES = 4
#: A passage may have one unknown word for every four known ones.
SPARE_GAIN, SPARE_LOSS = 1, 4
#: Bytes of the words around a chain, and how many times the size of all texts one round sends of them.
CHAIN_BYTES = 600
ROUND_SIZE = 2
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPANS_KIND = "array<struct<b0:int,b1:int,a0:int,a1:int>>"


def seeds(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and hash of every seed."""
    words, rows = split_words(translated(text, LOWER_ASCII))
    if len(words) < SEED_WORDS:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    words = words.dictionary_encode()
    distinct = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    code = distinct[words.indices.to_numpy(zero_copy_only=False)]
    n = len(code) - SEED_WORDS + 1
    grams = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        grams = grams * np.uint64(MULTIPLIER) + code[i:i + n]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    whole = rows[:n] == rows[SEED_WORDS - 1:]
    at = np.flatnonzero(whole)
    first = np.searchsorted(rows, rows[at])
    return rows[at], at - first, grams[at].view(np.int64)


def _planes(numbers: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of every number; first bytes come first, so that equal ones compress."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _numbers(planes: list[bytes], size: int) -> np.ndarray:
    out = np.zeros((sum(map(len, planes)) // size, 8), np.uint8)
    at = 0
    for own in planes:
        own = np.frombuffer(own, np.uint8).reshape(size, -1).T
        out[at:at + len(own), :size] = own
        at += len(own)
    return out.view("<i8")[:, 0]


def _blocks(part: np.ndarray, keys: pa.Array, of: list[np.ndarray], numbers: list[tuple[np.ndarray, int]],
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each part, with all its entries packed.

    ``of`` holds positions in ``keys``, of which a row has only those it needs.
    Each array of ``numbers`` is kept in so many bytes a number.
    """
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for own in np.split(order, starts[1:]) if len(order) else []:
        used, codes = np.unique(np.concatenate([o[own] for o in of]), return_inverse=True)
        packed = [*((c, KEY_BYTES) for c in np.split(codes, len(of))), *((n[own], size) for n, size in numbers)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([part[own[0]]], pa.int32()),
             pa.ListArray.from_arrays([0, len(used)], keys.take(pa.array(used)).cast(schema.field("keys").type.value_type)),
             *(pa.array([_planes(n, size)], pa.binary()) for n, size in packed)], schema=schema)


def _unpack(batches: Iterator[pa.RecordBatch], of: int, sizes: list[int]) -> tuple[pa.Array, list[np.ndarray]]:
    """The keys of all rows in ascending order, and the entries of all rows with positions in these keys."""
    table = pa.Table.from_batches(batches)
    lists = table["keys"].combine_chunks()
    known = lists.flatten().dictionary_encode()
    order = pc.sort_indices(known.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    codes = rank[known.indices.to_numpy()]
    starts = np.cumsum(pc.list_value_length(lists).to_numpy()) - pc.list_value_length(lists).to_numpy()
    columns = [_numbers(c.to_pylist(), size) for c, size in zip(table.columns[2:], [KEY_BYTES] * of + sizes)]
    first = np.repeat(starts, [len(b) // KEY_BYTES for b in table.columns[2].to_pylist()])
    return known.dictionary.take(order), [codes[c + first] for c in columns[:of]] + columns[of:]


def _part(keys: pa.Array, parts: int) -> np.ndarray:
    """The part that has all links of a later document."""
    if pa.types.is_integer(keys.type):
        own = keys.to_numpy().astype(np.int64).view(np.uint64) * np.uint64(MULTIPLIER)
    else:
        own = np.array([xxhash.xxh64_intdigest(str(k)) for k in keys.to_pylist()], np.uint64)
    return ((own >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _find_seeds(parts: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, place, seed = seeds(batch["text"])
            after = np.append(np.where(rows[1:] == rows[:-1], seed[1:], 0), 0)[:len(seed)]
            part = ((seed.view(np.uint64) >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)).astype(np.int64)
            yield from _blocks(part, batch["key"], [rows], [(place, 4), (seed, SEED_BYTES), (after, AFTER_BYTES)], schema)

    return run


def links(key: np.ndarray, place: np.ndarray, seed: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """Later and earlier document and the places in both, for every seed's first and previous occurrence."""
    order = np.argsort(seed, kind="stable")
    new = np.diff(seed[order], prepend=-1) != 0
    order = order[~(new & np.append(new[1:], True))]  # seeds that occur once have no links
    order = order[np.lexsort((place[order], key[order], seed[order]))]
    key, place, seed, after = key[order], place[order], seed[order], after[order]
    n = np.arange(len(seed))
    first = np.maximum.accumulate(np.where(np.diff(seed, prepend=-1) != 0, n, 0))
    # among the occurrences with the same seed after them: the last one in an earlier document
    order = np.lexsort((n, after, first))
    new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(after[order], prepend=-1) != 0)
    start = np.maximum.accumulate(np.where(new, n, 0))
    own = np.maximum.accumulate(np.where(new | (np.diff(key[order], prepend=-1) != 0), n, 0))
    previous = first.copy()
    previous[order] = np.where(own > start, order[own - 1], first[order])
    later = np.concatenate([n, n[previous != first]])
    earlier = np.concatenate([first, previous[previous != first]])
    apart = key[earlier] < key[later]
    later, earlier = later[apart], earlier[apart]
    return key[later], key[earlier], place[later], place[earlier]


def _link(parts: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            keys, found = _unpack(batches, 1, [4, SEED_BYTES, AFTER_BYTES])
            b, a, y, x = links(*found)
            order = np.lexsort((y, a, b))
            b, a, y, x = b[order], a[order], y[order], x[order]
            yield from _blocks(_part(keys, parts)[b], keys, [b, a], [(y, 4), (x, 4)], schema)

    return run


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches that ascend in both documents, best first, apart from each other in the first.

    They may overlap in the second, where one place can be the origin of several copies.

    A match scores 1, less ``GAP_COST`` for each word skipped since the one
    before it. That cost is a difference of sums of places, so a Fenwick tree
    of prefix maxima over the second document finds the best predecessor.
    """
    matches = sorted(set(matches))
    found = []
    while matches:
        ranks = {y: r for r, y in enumerate(sorted({y for _, y in matches}), 1)}
        tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
        score, back, waiting, x_now = [], [], [], None
        for n, (x, y) in enumerate(matches):
            if x != x_now:  # matches at one place do not follow each other
                for m in waiting:
                    value, r = (score[m] + GAP_COST * sum(matches[m]), m), ranks[matches[m][1]]
                    while r < len(tree):
                        tree[r] = max(tree[r], value)
                        r += r & -r
                waiting, x_now = [], x
            best, r = (float("-inf"), -1), ranks[y] - 1
            while r:
                best = max(best, tree[r])
                r -= r & -r
            gain, m = best[0] - GAP_COST * (x + y), best[1]
            linked = gain > 0 and max(x - matches[m][0], y - matches[m][1]) <= MAX_GAP
            score.append(1 + 2 * GAP_COST * WINDOW + (gain if linked else 0))
            back.append(m if linked else -1)
            waiting.append(n)
        # take every chain that is whole beside better ones; what they leave is chained again
        taken = bytearray(len(matches))
        for at in sorted(range(len(matches)), key=score.__getitem__, reverse=True):
            chain = []
            while at >= 0 and not taken[at]:
                chain.append(at)
                at = back[at]
            if at >= 0 or not chain:
                continue
            first, last = chain[-1], chain[0]
            while first and matches[first - 1][0] == matches[first][0]:
                first -= 1
            while last + 1 < len(matches) and matches[last + 1][0] == matches[last][0]:
                last += 1
            if any(taken[first:last + 1]):
                continue
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            found.append([matches[n] for n in reversed(chain)])
        matches = [m for n, m in enumerate(matches) if not taken[n]]
    return found


SPANS = pa.list_(pa.struct([(c, pa.int32()) for c in ("b0", "b1", "a0", "a1")]))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    keys, (b, a, y, x) = _unpack(batches, 2, [4, 4])
    order = np.lexsort((x, y, a, b))
    b, a, y, x = b[order], a[order], y[order], x[order]
    new = (np.diff(b, prepend=-1) != 0) | (np.diff(a, prepend=-1) != 0)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(b))
    breaks = np.cumsum(~new & ((np.diff(y, prepend=0) != 1) | (np.diff(x, prepend=0) != 1)))
    for some in range(0, len(starts), 10_000):
        spans = []
        for i, j in zip(starts[some:some + 10_000].tolist(), ends[some:some + 10_000].tolist()):
            # equal words in a row are one chain
            own = ([((y[i], x[i]), (y[j - 1], x[j - 1]))] if breaks[i] == breaks[j - 1] else
                   chains(list(zip(y[i:j].tolist(), x[i:j].tolist()))))
            spans.append([{"b0": c[0][0], "b1": c[-1][0] + SEED_WORDS, "a0": c[0][1], "a1": c[-1][1] + SEED_WORDS}
                          for c in own])
        at = starts[some:some + 10_000]
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(b[at])), keys.take(pa.array(a[at])), pa.array(spans, SPANS)],
                                         ["b", "a", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around the chains of two documents, in the earlier one; chains that are close share them."""
    for batch in batches:
        for n in range(batch.num_rows):
            words = batch["text"][n].as_py().encode().translate(LOWER_ASCII).split()
            pairs = batch["pairs"][n].values
            for at in range(0, len(pairs), 1000):
                some, of, starts, cuts, groups = pairs[at:at + 1000], [], [], [], []
                for i, spans in enumerate(some.field("spans").to_pylist()):
                    end = -1
                    for span in sorted(spans, key=lambda s: s["a0"]):
                        start = max(0, span["a0"] - MARGIN)
                        if start > end:
                            of.append(i)
                            starts.append(start)
                            groups.append([])
                            cuts.append(0)
                        groups[-1].append(span)
                        end = cuts[-1] = max(cuts[-1], span["a1"] + MARGIN)
                yield pa.RecordBatch.from_arrays(
                    [some.field("b").take(pa.array(of, pa.int64())), batch["key"].take(pa.array([n] * len(of), pa.int64())),
                     pa.array(starts, pa.int32()), pa.array([b" ".join(words[i:j]) for i, j in zip(starts, cuts)], pa.binary()),
                     pa.array(groups, SPANS)], ["b", "a", "at", "words", "spans"])


def reach(x: list, y: list) -> list[tuple[int, int, int]]:
    """How far two word lists agree from their start on, past 0, 1, 2, ... changed words.

    Each entry has the words taken from both lists and the equal ones among
    them, and ends with an equal word. A word can be replaced, added or left
    out. It ends when a shortest passage's worth of changes more than the equal
    words allow has been met, or no way has enough words left to find more equal ones.
    """
    found, front, changes, most = [(0, 0, 0)], {0: (0, 0)}, 0, 0
    spare = MIN_WORDS * (1 - MIN_SIMILARITY)
    while front and changes <= spare + most * (1 - MIN_SIMILARITY) / MIN_SIMILARITY:
        for k, (i, same) in front.items():  # k: words taken from x more than from y
            start, end = i, min(len(x), len(y) + k)
            while i < end and x[i] == y[i - k]:
                i += 1
            if i > start:
                same += i - start
                front[k] = i, same
                if same > most:
                    most = same
                    found.append((i, i - k, same))
        if all(same + min(len(x) - i, len(y) - i + k) <= most for k, (i, same) in front.items()):
            break
        steps: dict[int, tuple[int, int]] = {}
        for k, (i, same) in front.items():
            for to, at in ((k, i + 1), (k + 1, i + 1), (k - 1, i)):
                if at <= len(x) and at - to <= len(y) and (at, same) > steps.get(to, (-1, 0)):
                    steps[to] = at, same
        front, changes = steps, changes + 1
    return found


def align(later: list, earlier: list, b0: int, b1: int, a0: int, a1: int) -> list[tuple]:
    """Passages around a chain: start and end in both word lists, and the share of aligned words.

    The longest equal stretch of the chain is extended at both ends, also past
    changed words. Of the extensions that make a passage, the one with the most
    aligned words beyond the others is taken; what it leaves of the chain is
    aligned in the same way.
    """
    found, todo = [], [(b0, b1, a0, a1)]
    while todo:
        b0, b1, a0, a1 = todo.pop()
        if min(b1 - b0, a1 - a0) < SEED_WORDS:
            continue
        if later[b0:b1] == earlier[a0:a1]:
            b, a, n = b0, a0, b1 - b0
        else:
            b, a, n = SequenceMatcher(None, later, earlier, autojunk=False).find_longest_match(b0, b1, a0, a1)
        if n < SEED_WORDS:
            continue
        left = np.array(reach(later[:b][::-1], earlier[:a][::-1]))[:, None]
        right = np.array(reach(later[b + n:], earlier[a + n:]))[None]
        sizes = left + right + n
        longer = sizes[..., :2].max(axis=2)
        passage = (sizes[..., 0] >= MIN_WORDS) & (sizes[..., 2] >= MIN_SIMILARITY * longer)
        start, end = (b, a), (b + n, a + n)
        if passage.any():
            i, j = np.unravel_index(np.where(passage, 2 * sizes[..., 2] - longer, -1).argmax(), passage.shape)
            start = b - int(left[i, 0, 0]), a - int(left[i, 0, 1])
            end = b + n + int(right[0, j, 0]), a + n + int(right[0, j, 1])
            found.append((start[0], end[0], start[1], end[1], float(sizes[i, j, 2] / longer[i, j])))
        todo += [(b0, start[0], a0, start[1]), (end[0], b1, end[1], a1)]
    return found


def may_share(later: list, earlier: list, b0: int, b1: int) -> bool:
    """Whether a passage that meets the chain can have enough words of the other document, in whatever order."""
    known = set(earlier)
    # a stretch has enough where this sum does not fall from its start to its end
    sums = [0, *accumulate([SPARE_GAIN if w in known else -SPARE_LOSS for w in later])]
    highest = list(accumulate(reversed(sums), max))[::-1]
    last = len(later) - MIN_WORDS
    return any(sums[i] <= highest[max(i + MIN_WORDS, b0 + SEED_WORDS)] for i in range(min(b1 - SEED_WORDS, last) + 1))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in range(batch.num_rows):
            words = batch["text"][n].as_py().encode().translate(LOWER_ASCII).split()
            near = batch["near"][n].values
            others = [(w.split(), at) for w, at in zip(near.field("words").to_pylist(), near.field("at").to_pylist())]
            chained = [(r["b0"], r["b1"], r["a0"], r["a1"], i)
                       for i, spans in enumerate(near.field("spans").to_pylist()) for r in spans]
            out, covered = [], []
            for b0, b1, a0, a1, i in sorted(chained, key=lambda r: (r[0] - r[1], r)):
                b, a = max(0, b0 - MARGIN), max(0, a0 - MARGIN)
                later = words[b:b1 + MARGIN]
                # all that could be found here lies within a longer passage
                if any(start <= b and b + len(later) <= end and len(later) < end - start for start, end in covered):
                    continue
                other, at = others[i]
                earlier = other[a - at:a1 + MARGIN - at]
                if not may_share(later, earlier, b0 - b, b1 - b):
                    continue
                for s0, s1, t0, t1, share in align(later, earlier, b0 - b, b1 - b, a0 - a, a1 - a):
                    out.append((i, s0 + b, s1 + b, t0 + a, t1 + a, share))
                    if not any(start <= s0 + b and s1 + b <= end for start, end in covered):
                        covered.append((s0 + b, s1 + b))
            of, *columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array([n] * len(of), pa.int64())), near.field("a").take(pa.array(of, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, [*[pa.int32()] * 4, pa.float64()])]],
                ["b", "a", "b0", "b1", "a0", "a1", "similarity"])


FOUND = ["b0", "b1", "a", "a0", "a1", "similarity"]


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out passages that lie within a longer one of the same document."""
    for batch in batches:
        kept = []
        for found in batch["found"].to_pylist():
            own, end = [], -1
            for r in sorted(found, key=lambda r: (r["b0"], -r["b1"], -r["similarity"], r["a"], r["a0"])):
                if r["b1"] > end:
                    own.append(r)
                    end = r["b1"]
            kept.append(own)
        yield pa.RecordBatch.from_arrays([batch["b"], pa.array(kept, batch.schema.field("found").type)], ["b", "found"])


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows, written to a work folder; the shuffles that led to them are freed at once."""
    spark, path = frame.sparkSession, work_dir(frame.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def _rounds(spans: DataFrame, rows: DataFrame) -> list[DataFrame]:
    """The chains, dealt by later document so that the words around each share are in proportion to the texts."""
    chained = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n = max(1, -(-chained * CHAIN_BYTES // (ROUND_SIZE * size)))
    return [spans.where(F.pmod(F.xxhash64("b"), F.lit(n)) == i) for i in range(n)]


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 or more words that a document shares with an earlier one.

    One row a passage: ``key``, ``start`` and ``end`` (word numbers, end
    excluded), ``other``, ``other_start`` and ``other_end`` where it stands in
    the earlier document, and ``similarity``: aligned words over the longer
    stretch, 0.8 or more. Earlier means a smaller key. Null texts, null keys
    and short texts have no passages; rows with equal keys are not compared.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(
        "key IS NOT NULL AND text IS NOT NULL")
    kind = rows.schema["key"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def packed(*names: str) -> tuple[str, pa.Schema]:
        return (f"part int, keys array<{kind}>, " + ", ".join(f"{c} binary" for c in names),
                pa.schema([("part", pa.int32()), ("keys", pa.list_(to_arrow_type(rows.schema["key"].dataType))),
                           *((c, pa.binary()) for c in names)]))

    seed_kind, seed_schema = packed("key", "place", "seed", "after")
    link_kind, link_schema = packed("b", "a", "y", "x")
    spans = (rows.mapInArrow(_find_seeds(parts, seed_schema), seed_kind).repartitionById(parts, "part")
             .mapInArrow(_link(parts, link_schema), link_kind).repartitionById(parts, "part")
             .mapInArrow(_chain, f"b {kind}, a {kind}, spans {SPANS_KIND}"))
    spans = stored(spans, "passages")

    def passages(share: DataFrame) -> DataFrame:
        near = (share.groupBy(F.col("a").alias("key")).agg(F.collect_list(F.struct("b", "spans")).alias("pairs"))
                .join(rows, "key").select("key", "text", "pairs")
                .mapInArrow(_cut, f"b {kind}, a {kind}, at int, words binary, spans {SPANS_KIND}")
                .groupBy(F.col("b").alias("key")).agg(F.collect_list(F.struct("a", "at", "words", "spans")).alias("near")))
        aligned = near.join(rows, "key").select("key", "text", "near").mapInArrow(
            _align, f"b {kind}, a {kind}, b0 int, b1 int, a0 int, a1 int, similarity double")
        found = aligned.groupBy("b").agg(F.collect_list(F.struct(*FOUND)).alias("found"))
        return found.mapInArrow(_longest, found.schema)

    found = reduce(DataFrame.union, [stored(passages(share), "passages") for share in _rounds(spans, rows)])
    return found.select("b", F.inline("found")).select(
        F.col("b").alias(key), F.col("b0").alias("start"), F.col("b1").alias("end"), F.col("a").alias("other"),
        F.col("a0").alias("other_start"), F.col("a1").alias("other_end"), "similarity")
