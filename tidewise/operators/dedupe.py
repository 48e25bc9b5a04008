"""Repeated rows and versioned keys.

Whole-row grouping treats null as equal to null and NaN as equal to NaN, and
compares text exactly, so an exact repeat is a group of identical rows.
Every aggregate here is algebraic (count, min, max, struct max) and is
combined map-side before the shuffle; a key with many rows costs one partial
row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def distinct_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row over all columns, with how often it occurred."""
    return df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys with more than one row: ``rows``, ``distinct_versions`` and ``differing``.

    ``differing`` lists, in table column order, the columns that take more than
    one value among the key's rows, null counting as a value.  Keys are counted
    first, so only the rows of repeated keys are shuffled whole.
    """
    repeated = df.groupBy(_c(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    versions = distinct_rows(df.join(repeated, _c(key).eqNullSafe(F.col("__key")), "left_semi"), "__copies")
    others = [c for c in df.columns if c != key]
    aggs = [F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_versions")]
    for i, c in enumerate(others):
        aggs += [F.min(_c(c)).alias(f"__lo{i}"), F.max(_c(c)).alias(f"__hi{i}"),
                 F.count(_c(c)).alias(f"__nn{i}")]
    per_key = versions.groupBy(_c(key)).agg(*aggs).where(F.col("rows") > 1)
    differs = []
    for i, c in enumerate(others):
        some_null = F.col(f"__nn{i}") < F.col("distinct_versions")
        mixed = (F.col(f"__nn{i}") > 0) & some_null
        spread = ~F.col(f"__lo{i}").eqNullSafe(F.col(f"__hi{i}"))
        differs.append(F.when(mixed | spread, F.lit(c)))
    return per_key.select(_c(key), "rows", "distinct_versions",
                          F.array_compact(F.array(*differs)).alias("differing"))


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None,
                   orders_col: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` value per key.

    Rows equal in key and ``order`` must be identical; the pick then does not
    depend on arrival order.  The latest row is a max over a struct led by
    ``order``, which aggregates map-side like any max.

    ``orders_col`` names one more column with the key's distinct ``order``
    values, ascending.  Copies of a version are dropped map-side; a key should
    have no more versions than a row can list.
    """
    columns = [c for c in (columns or df.columns) if c not in (key, order)]
    packed = F.struct(_c(order).alias("__order"), *[_c(c).alias(c) for c in columns])
    aggs = [F.max(packed).alias("__latest")]
    if orders_col:
        aggs.append(F.sort_array(F.collect_set(_c(order))).alias(orders_col))
    out = df.groupBy(_c(key)).agg(*aggs)
    cols = [_c(key), F.col("__latest.__order").alias(order)] + \
        [F.col(f"__latest.`{c}`").alias(c) for c in columns]
    if orders_col:
        cols.append(F.col(orders_col))
    return out.select(*cols)
