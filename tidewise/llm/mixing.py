"""Mix sources to target shares by weighted fair queueing.

Each source queues its documents in shuffled order, the whole queue again for
each repeat. A document's finish time is the number of words its source has
sent by then, divided by the source's target. Reading all sources by finish
time keeps them in proportion at every moment; the mix ends where the next
document would exceed the total.

Running totals are taken in two steps (sums of ranges, then inside a range), so
neither a large source nor the whole mix passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.llm.row_ids import row_id
from tidewise.session import checkpoint_root

SHARE = 1.5
WEIGHTS = (5, 2, 1)
REPEATS = 2
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
                   repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources by code point, null last,
    get the weights in turn and share ``share`` times all words; a target
    stops at ``repeats`` times its source's size and the excess goes to the
    others by weight. All targets are one level times the weight, or that
    limit, so the level follows from the sources in the order in which they
    reach their limits. One row a source: small beside the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.array(*map(F.lit, weights))
    level = (F.lit(share) * F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("at", "level")))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(turn, (F.col("source_no") - 1) % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * repeats)
            .withColumn("at", F.row_number().over(by_limit)).withColumn("level", level)
            .withColumn("open", open_level.over(Window.partitionBy()))
            .select("source", "source_no", "source_size",
                    F.when(F.col("open").isNull() | (F.col("at") < F.col("open.at")), F.col("limit"))
                    .otherwise(F.col("open.level") * F.col("weight")).cast("double").alias("target")))


def _running_total(rows: DataFrame, queue: str, place: str, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``size`` in its queue up to each row, itself included.

    ``place`` numbers ranges of the order, few for each queue.
    """
    ranges = rows.groupBy(queue, place).agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(queue).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(queue, place, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(queue, place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(ranges, [queue, place])
            .withColumn("total", F.col("_before") + F.sum(size).over(inside)).drop("_before"))


def schedule(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target``, and ``finish``: the finish times of the
    copies that the mix takes, in order, none if it takes none. Equal finish
    times go by source and shuffled place. Documents without words are never
    taken.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).withColumn("shuffled", F.xxhash64(F.col("key").cast("string"), F.lit("mix"))).checkpoint()
    targets = source_targets(sized, share, weights, repeats)
    queued = _running_total(
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("place", F.shiftright("shuffled", 64 - RANGE_BITS)),
        "source_no", "place", ["shuffled", "key", "size"], "size")
    finish = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: (
        i * F.col("source_size") + F.col("total")) / F.col("target"))
    queued = (queued.withColumn("finish", F.when((F.col("size") > 0) & (F.col("target") > 0), finish))
              .drop("place", "total").checkpoint())
    last = _last_taken(queued, share)
    if last is None:
        taken: Column = F.coalesce("finish", F.array().cast("array<double>"))
    else:
        here = F.struct("source_no", "shuffled")
        end = F.struct(F.lit(last["source_no"]).alias("source_no"), F.lit(last["shuffled"]).alias("shuffled"))
        taken = F.coalesce(F.filter("finish", lambda f: (f < last["finish"])
                                    | ((f == last["finish"]) & (here <= end))),
                           F.array().cast("array<double>"))
    return queued.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size",
                         "target", taken.alias("finish"))


def _last_taken(queued: DataFrame, share: float):
    """The copy after which the next one would exceed the total; None if all copies fit.

    By then every source has sent its target but for one document, so finish
    times beyond 2 need no finer ranges.
    """
    copies = queued.select("source_no", "shuffled", "size", F.explode("finish").alias("finish")).select(
        "*", F.lit(0).alias("mix"), F.floor(F.least("finish", F.lit(2.0)) * (1 << RANGE_BITS)).alias("place"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    sums = copies.groupBy("place").agg(F.sum("size").alias("sum"))
    total = F.sum("sum").over(Window.orderBy("place"))
    edge = sums.select("place", "sum", total.alias("total")).where(F.col("total") > share * budget).orderBy(
        "place").first()
    if edge is None:
        return None
    room = share * budget - (edge["total"] - edge["sum"])
    order = Window.orderBy("finish", "source_no", "shuffled")
    inside = copies.where(F.col("place") == edge["place"]).withColumn("total", F.sum("size").over(order))
    last = inside.where(F.col("total") <= room).orderBy(F.desc("total")).first()
    return last or {"finish": edge["place"] / (1 << RANGE_BITS), "source_no": 0, "shuffled": 0}


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The mixed documents in the order of their finish times, with the columns of ``docs``.

    A document taken twice is there twice.
    """
    rows = docs.withColumn("_row", row_id(key, text))
    plan = schedule(rows, "_row", text, source, share, weights, repeats)
    times = plan.groupBy("_row").agg(F.first("finish").alias("_finish")).select(
        "_row", F.explode("_finish").alias("_finish"))
    return rows.join(times, "_row").orderBy("_finish").select(docs.columns)
