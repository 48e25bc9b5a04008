"""Train and held-out splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.split import key_fraction


def with_keyed_split(df: DataFrame, key: str, seed: int = 42, test_size: float = 0.2,
                     fraction: str = "u", flag: str = "held_out") -> DataFrame:
    """Add the key's hash fraction ``u`` and ``held_out = u >= 1 - test_size``.

    Rows sharing a key always land on the same side, whatever the partitioning.
    """
    return (df.withColumn(fraction, key_fraction(key, seed))
            .withColumn(flag, F.col(fraction) >= F.lit(1.0 - test_size)))


def keyed_split(df: DataFrame, key: str, seed: int = 42,
                test_size: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(train, held_out): disjoint, together every row, reproducible under any partitioning."""
    u = key_fraction(key, seed)
    return df.where(u < 1.0 - test_size), df.where(u >= 1.0 - test_size)


def with_random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, flag: str = "held_out") -> DataFrame:
    """Add ``held_out``, drawn for each row in the same pass; it depends on partitioning."""
    return df.withColumn(flag, F.rand(seed) >= 1.0 - test_size)


def random_split(df: DataFrame, test_size: float = 0.2,
                 seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded unstratified split without a key; membership depends on partitioning."""
    train, test = df.randomSplit([1.0 - test_size, test_size], seed=seed)
    return train, test
