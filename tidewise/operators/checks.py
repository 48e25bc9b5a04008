"""Data checks over whole tables.

A check is a list of rules, each a (rule, column, violation) triple where the
violation is a boolean column expression.  Any set of rules runs as one
aggregate over the table (combined map-side), and the one-row result is
unpivoted into ``rule, column_name, violations, passed``.  The same
expressions flag single rows for quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    violation: Column
    always_passes: bool = False


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def allowed_rules(values: Mapping[str, Sequence]) -> list[Rule]:
    """Value must be one of the listed ones, compared exactly; null and NaN violate."""
    return [Rule("allowed", c, ~F.coalesce(_c(c).isin(list(v)), F.lit(False)))
            for c, v in values.items()]


def text_rules(column: str, all_of: Sequence[str], any_of: Sequence[str]) -> list[Rule]:
    """'punctuation': contains every ``all_of``; 'known_title': contains one ``any_of``.

    Substring tests are case-sensitive; null violates both.
    """
    c = _c(column)
    every = F.lit(True)
    for s in all_of:
        every = every & c.contains(s)
    some = F.lit(False)
    for s in any_of:
        some = some | c.contains(s)
    return [Rule("punctuation", column, ~F.coalesce(every, F.lit(False))),
            Rule("known_title", column, ~F.coalesce(some, F.lit(False)))]


def range_rules(bounds: Mapping[str, tuple[float | None, float | None, bool]]) -> list[Rule]:
    """Inclusive bounds per column as (low, high, null allowed); NaN always violates."""
    rules = []
    for c, (lo, hi, nullable) in bounds.items():
        x = _c(c).cast("double")
        bad = F.isnan(x)
        if not nullable:
            bad = bad | x.isNull()
        if lo is not None:
            bad = bad | F.coalesce(x < F.lit(float(lo)), F.lit(False))
        if hi is not None:
            bad = bad | F.coalesce(x > F.lit(float(hi)), F.lit(False))
        rules.append(Rule("range", c, bad))
    return rules


def null_rules(columns: Sequence[str]) -> list[Rule]:
    """'nulls': counts nulls only (NaN and blank text are values); reported, never failed."""
    return [Rule("nulls", c, _c(c).isNull(), always_passes=True) for c in columns]


def run_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rule, column_name, violations, passed`` for every rule, from one pass over ``df``."""
    counts = df.agg(*[F.count(F.when(r.violation, 1)).alias(f"__v{i}") for i, r in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
                 F.col(f"__v{i}").alias("violations"),
                 (F.lit(True) if r.always_passes else F.col(f"__v{i}") == 0).alias("passed"))
        for i, r in enumerate(rules)
    ])))


def failures(rules: Sequence[Rule], names: Sequence[str]) -> Column:
    """The names of the rules a row breaks, in the given order; empty when none."""
    return F.array_compact(F.array(*[F.when(r.violation, F.lit(n)) for r, n in zip(rules, names)]))


def check_shape(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per position: expected and actual column name, whether they match, and the row count.

    Positions run to the longer of the two name lists; a missing name is null.
    """
    actual = list(df.columns)
    width = max(len(expected), len(actual))
    rows = []
    for i in range(width):
        e = expected[i] if i < len(expected) else None
        a = actual[i] if i < len(actual) else None
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(e).cast("string").alias("expected_name"),
            F.lit(a).cast("string").alias("actual_name"),
            F.lit(e is not None and e == a).alias("matches"),
            F.col("__rows").alias("table_rows")))
    return df.agg(F.count(F.lit(1)).alias("__rows")).select(F.inline(F.array(*rows)))


def key_sequence_stats(df: DataFrame, key: str) -> DataFrame:
    """Whether keys run 1..n without gaps or repeats, whatever the row order.

    ``missing_keys`` counts integers in 1..max_key that never occur.  Tasks
    mark the keys they see in bitmaps of 32,768 neighbouring keys, so a
    shuffled row stands for that many keys and repeats cost nothing.
    """
    k = _c(key).cast("bigint")
    per_bitmap = df.groupBy(F.bitmap_bucket_number(k).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(k)).alias("__bits"), F.count(F.lit(1)).alias("__n"),
        F.min(k).alias("__min"), F.max(k).alias("__max"))
    seen = F.bitmap_count("__bits")
    stats = per_bitmap.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(seen), F.lit(0)).alias("distinct_keys"),
        F.min("__min").alias("min_key"),
        F.max("__max").alias("max_key"),
        F.coalesce(F.sum(F.when(F.col("__bucket") >= 1, seen)), F.lit(0)).alias("__in_range"),  # positive keys
    )
    repeated = F.col("rows") - F.col("distinct_keys")
    missing = F.when(F.col("max_key") >= 1, F.col("max_key") - F.col("__in_range")).otherwise(0)
    passed = (F.col("rows") == 0) | (
        (F.col("min_key") == 1) & (F.col("max_key") == F.col("rows"))
        & (repeated == 0) & (missing == 0))
    return stats.select("rows", "distinct_keys", "min_key", "max_key",
                        repeated.alias("repeated_rows"), missing.cast("bigint").alias("missing_keys"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, nulls, has_nulls`` for every column, from one pass."""
    cols = list(df.columns) if cols is None else list(cols)
    counts = df.agg(*[F.count(F.when(_c(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(cols)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"),
                 (F.col(f"__n{i}") > 0).alias("has_nulls"))
        for i, c in enumerate(cols)
    ])))


def require_columns(df: DataFrame, required: Sequence[str]) -> list[tuple[str, bool]]:
    """Each required name with whether ``df`` has a column of exactly that name."""
    present = set(df.columns)
    return [(c, c in present) for c in required]
