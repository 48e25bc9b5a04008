"""Feature tables: the packed vector, the readable table and the training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_double(name: str, source: Column | None = None) -> Column:
    """A model input as a double; null or NaN fails the job with an error naming the column."""
    c = (F.col(f"`{name}`") if source is None else source).cast("double")
    return F.when(c.isNull() | F.isnan(c),
                  F.raise_error(F.lit(f"feature column {name!r} has a null or NaN value"))
                  ).otherwise(c)


def feature_array(cols: Sequence[str]) -> Column:
    """The inputs packed in the given order as ``array<double>``, unscaled, never sparse."""
    return F.array(*[checked_double(c) for c in cols])


def assemble_features(df: DataFrame, cols: Sequence[str], key: str,
                      out: str = "features") -> DataFrame:
    """``key, features``: one dense double array per row, in the fixed model order."""
    return df.select(F.col(f"`{key}`"), feature_array(cols).alias(out))


def readable_table(df: DataFrame, key: str, target: str | None,
                   features: Sequence[str]) -> DataFrame:
    """Key, uncast target and the model inputs as plain columns in model order."""
    cols = [key] + ([target] if target else []) + list(features)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def training_table(df: DataFrame, key: str, features: str = "features",
                   label: str = "label") -> DataFrame:
    """Key, packed features and the double label."""
    return df.select(F.col(f"`{key}`"), F.col(features), F.col(label))


def reject_missing(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every column present and those with a null in one."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(f"`{c}`").isNotNull()
    return df.where(present), df.where(~present)
