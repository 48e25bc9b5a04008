"""Missing-value handling: whole-table means and constant fills."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(name: str) -> Column:
    """The column as a double with NaN turned into null, so aggregates skip both."""
    c = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(c), c)


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean of each column over values that are neither null nor NaN, in one pass.

    Returns ``column_name, mean, values_used, values_skipped``; an all-missing
    column has mean null and ``values_used`` 0.  The single aggregate is combined
    map-side, so only one partial row per task crosses the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.avg(_usable(c)).alias(f"__m{i}"), F.count(_usable(c)).alias(f"__n{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("mean"),
                 F.col(f"__n{i}").alias("values_used"),
                 (F.col("__rows") - F.col(f"__n{i}")).alias("values_skipped"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """The fill value of each column; a column without a usable value is an error naming it."""
    if not cols:
        return {}
    row = df.agg(*[F.avg(_usable(c)).alias(c) for c in cols]).first()
    means = {c: row[c] for c in cols}
    empty = [c for c, m in means.items() if m is None]
    if empty:
        raise ValueError(f"cannot compute a mean fill: no non-null, non-NaN value in {empty}")
    return means


def fill_values(means: Mapping[str, float]) -> dict[str, Column]:
    """Column expressions that replace null and NaN with the given fills, as doubles."""
    return {c: F.coalesce(_usable(c), F.lit(float(m))) for c, m in means.items()}


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null and NaN in ``cols`` with each column's whole-table mean."""
    return df.withColumns(fill_values(fit_means(df, cols)))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with fixed literals; every non-null value, '' included, is kept."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(v)) for c, v in values.items()})
