"""Remove lines that a document shares with an earlier one, by pairwise alignment.

Documents are compared only where they share a line of some length: every
earlier holder of a rare line is a partner, and for any line the first holder,
so the number of pairs follows the number of lines and no shared line is
missed. Each pair is aligned with patience diff (lines that occur once in both
are matched in order, then the stretches between them), and the aligned blocks
that hold such a line are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.row_ids import row_id
from tidewise.session import checkpoint_root

LINE_CHARS = 25
RARE = 5


def patience_matches(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned positions of equal items, ascending in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        once = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place]
        anchors = _longest_ascending(once)
        edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        out += anchors
        if anchors:
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


def _longest_ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs (ascending in the first) that also ascends in the second."""
    tops, ends, back = [], [], []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(ends[pile - 1] if pile else None)
        if pile == len(tops):
            tops.append(j), ends.append(n)
        else:
            tops[pile], ends[pile] = j, n
    out, at = [], ends[-1] if ends else None
    while at is not None:
        out.append(pairs[at])
        at = back[at]
    return out[::-1]


def common_lines(later: list[int], earlier: list[int]) -> list[int]:
    """Lines of ``later`` to delete; odd numbers stand for long lines.

    These are the aligned blocks with a long line in them. A long line left
    over, because it is repeated or stands in another order, is aligned by
    itself with its equal in ``earlier``.
    """
    there = set(earlier)
    out, block, last = {i for i, x in enumerate(later) if x & 1 and x in there}, [], (-2, -2)
    for i, j in [*patience_matches(later, earlier), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if any(later[k] & 1 for k in block):
                out.update(block)
            block = []
        block.append(i)
        last = (i, j)
    return sorted(out)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [common_lines(*pair) for pair in zip(batch["later"].to_pylist(), batch["earlier"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["b"], pa.array(cut, pa.list_(pa.int32()))], ["b", "cut"])


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the lines it shares with earlier ones.

    ``key``, ``text`` (empty if every line went; null stays null), ``n_lines``
    and ``removed``: the numbers of the deleted lines, from 0. No line of
    ``LINE_CHARS`` characters or more stays that an earlier document has;
    shorter lines go only together with such a line.

    Earlier means a smaller key. Rows with equal keys are not compared with
    each other, but each with the rows before them. Rows with a null key are
    left as they are.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row_id(key, text).alias("row"))
    # a line's number is its hash, with the lowest bit set for a long line
    number = F.transform(F.split("text", "\n", -1), lambda line: F.shiftleft(F.xxhash64(line), 1).bitwiseOR(
        (F.length(F.trim(line)) >= LINE_CHARS).cast("bigint")))
    lines = (rows.where("key IS NOT NULL AND text IS NOT NULL").select("row", number.alias("lines"))
             .groupBy("row").agg(F.min("lines").alias("lines")).checkpoint())
    held = lines.select("row", F.explode(F.array_distinct("lines")).alias("line")).where("line & 1 = 1")
    holders = held.groupBy("line").agg(F.count("*").alias("n"), F.min("row").alias("a")).where("n > 1")
    shared = held.join(holders, "line").select("line", "n", "a", F.col("row").alias("b"))
    rare = shared.where(F.col("n") <= RARE).select("line", "b")
    pairs = shared.where("a.id < b.id").select("a", "b").unionByName(
        rare.withColumnRenamed("b", "a").join(rare, "line").where("a.id < b.id").select("a", "b")).distinct()
    cut = (pairs.join(lines.select(F.col("row").alias("b"), F.col("lines").alias("later")), "b")
           .join(lines.select(F.col("row").alias("a"), F.col("lines").alias("earlier")), "a")
           .select("b", "later", "earlier")
           .mapInArrow(_align, f"b {rows.schema['row'].dataType.simpleString()}, cut array<int>")
           .where(F.size("cut") > 0).groupBy("b")
           .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("cut")))).alias("cut")))
    line = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), "cut")
    return rows.join(cut, F.col("row") == F.col("b"), "left").select(
        F.col("key").alias(key),
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get(line, i)), "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(line)).alias("n_lines"),
        F.coalesce("cut", F.array().cast("array<int>")).alias("removed"))
