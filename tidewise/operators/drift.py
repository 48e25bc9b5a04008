"""How far the values of a column differ between two tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def value_counts(first: DataFrame, second: DataFrame, numbers: Mapping[str, Column],
                 texts: Mapping[str, Column]) -> DataFrame:
    """``feature, number, text, first, second``: rows of each table with each value; NaN counts as null."""
    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = [F.struct(F.lit(name).alias("feature"), F.nanvl(c.cast("double"), F.lit(None)).alias("number"),
                          F.lit(None).cast("string").alias("text")) for name, c in numbers.items()]
        pairs += [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"), c.alias("text"))
                  for name, c in texts.items()]
        return rows.select(F.inline(F.array(*pairs)), F.lit(side).alias("side"))

    return (values(first, "first").unionByName(values(second, "second")).groupBy("feature", "number", "text")
            .agg(F.count_if(F.col("side") == "first").alias("first"),
                 F.count_if(F.col("side") == "second").alias("second")))


def drift(first: DataFrame, second: DataFrame, numbers: Mapping[str, Column],
          texts: Mapping[str, Column]) -> DataFrame:
    """``feature, first_missing, second_missing, distance`` of named columns of two tables.

    The missing shares count null and NaN. ``distance`` compares the other
    values and lies in 0 to 1: for ``numbers`` the greatest difference between
    the two cumulative distributions, for ``texts`` half the summed differences
    of the values' shares. It is null when a table has no value.

    Distinct values are sorted over all tasks; a window over the partitions'
    totals says how many rows lie before each.
    """
    checkpoint_root(first.sparkSession)
    counts = (value_counts(first, second, numbers, texts).repartitionByRange("feature", "number", "text")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    sides = ("first", "second")
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.sum(F.when(filled, F.col(s)).otherwise(0)).alias(f"{s}_filled") for s in sides])
    values = counts.where(filled)
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = values.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "feature", "part", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides])
    so_far = Window.partitionBy("feature", "part").orderBy("number").rangeBetween(Window.unboundedPreceding, 0)
    up_to = values.select("*", *[F.sum(s).over(so_far).alias(f"{s}_within") for s in sides])

    def share(rows: Column, side: str) -> Column:
        return F.try_divide(rows, F.col(f"{side}_filled"))

    reached = [share(F.col(f"{s}_before") + F.col(f"{s}_within"), s) for s in sides]
    own = [share(F.col(s), s) for s in sides]
    distances = (up_to.join(before, ["feature", "part"]).join(F.broadcast(totals), "feature").groupBy("feature")
                 .agg(F.when(F.first("feature").isin(*numbers), F.max(F.abs(reached[0] - reached[1])))
                      .otherwise(F.sum(F.abs(own[0] - own[1])) / 2).alias("distance")))
    return totals.join(distances, "feature", "left").select(
        "feature", *[(1 - F.try_divide(F.col(f"{s}_filled"), F.col(f"{s}_rows"))).alias(f"{s}_missing") for s in sides],
        "distance")
