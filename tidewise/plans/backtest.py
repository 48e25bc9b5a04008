"""How the survival model would have done on new sailings, month by month.

Fills, dictionaries and model of a month come from all earlier months. Instead
of preparing and fitting once for each month, counts and sums are taken per
month and added up, and all models are fitted together.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.labels import cast_label
from ..operators.categories import ranked_values
from ..operators.evaluate import tie_aware_auc
from ..operators.shared_fit import Fit, fit_together
from ..session import checkpoint_root
from ..sources.tables import read_table
from ..spec import PASSENGER

SPEC = PASSENGER


def _people(manifest: DataFrame, voyages: DataFrame) -> DataFrame:
    """Model inputs before fills that depend on other rows, with the month (counted from year 0) of the sailing."""
    day = utc_day("departs_at")
    sailings = voyages.select("VoyageId", (F.year(day) * 12 + F.month(day) - 1).alias("m"))
    filled = {c: F.coalesce(c, F.lit(value)) for c, value in SPEC.constant_fills}
    filled |= {out: F.regexp_extract(source, pattern, 1) for out, source, pattern in SPEC.extracts}
    present = F.lit(True)
    for c in SPEC.required_present:
        present = present & F.col(c).isNotNull()
    return manifest.join(sailings, "VoyageId").select(
        "m", present.alias("accepted"), cast_label(SPEC.target).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in SPEC.required_present],
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in SPEC.mean_fills],
        *[filled.get(c, F.col(c)).alias(c) for c in SPEC.categoricals])


def _features(people: DataFrame, stats: dict, months: list[int]) -> DataFrame:
    """``m, fit, label, features``: each row as the models of its own and of all later months see it."""
    spark = people.sparkSession
    later = lambda test: F.explode(F.filter(F.array(*map(F.lit, months[1:])), test)).alias("fit")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SPEC.categoricals])
    counts = people.select("m", F.inline(pairs)).where("value IS NOT NULL").groupBy("m", "column_name", "value").count()
    known = counts.select("column_name", "value", "count", later(lambda x: x > F.col("m"))).groupBy(
        "fit", "column_name", "value").agg(F.sum("count").alias("n"))
    dictionary = ranked_values(known, ["fit", "column_name"]).checkpoint()
    sizes = {(r["fit"], r["column_name"]): float(r["count"])
             for r in dictionary.groupBy("fit", "column_name").count().collect()}  # a few rows a month
    given = []
    for fit in months[1:]:
        before = [stats[m] for m in months if m < fit]
        means = [sum(s[f"sum_{c}"] or 0.0 for s in before) / max(1, sum(s[f"n_{c}"] for s in before)) for c in SPEC.mean_fills]
        given.append((fit, *means, *[sizes.get((fit, c), 0.0) for c in SPEC.categoricals]))
    columns = ["fit int", *[f"mean_{c} double" for c in SPEC.mean_fills], *[f"size_{c} double" for c in SPEC.categoricals]]
    rows = people.where("accepted").select("*", later(lambda x: x >= F.col("m"))).join(
        F.broadcast(spark.createDataFrame(given, ", ".join(columns))), "fit")  # one row a month
    inputs = {c: F.col(c) for c in SPEC.required_present}
    inputs |= {c: F.coalesce(c, f"mean_{c}") for c in SPEC.mean_fills}
    for c in SPEC.categoricals:
        index = dictionary.where(F.col("column_name") == c).select(
            F.col("fit").alias("__fit"), F.col("value").alias("__value"), F.col("idx").alias(f"idx_{c}"))
        rows = rows.join(index, (F.col("fit") == F.col("__fit")) & (F.col(c) == F.col("__value")), "left").drop(
            "__fit", "__value")
        inputs[SPEC.index_col(c)] = F.coalesce(f"idx_{c}", f"size_{c}")
    return rows.select("m", "fit", "label", F.array(*[inputs[f] for f in SPEC.features]).alias("features"))


def backtest(manifest: DataFrame, voyages: DataFrame) -> DataFrame:
    """``month, train_rows, test_rows, positives, auc`` for every month with passengers.

    The AUC is null where the month or all months before lack a class.
    """
    spark = manifest.sparkSession
    checkpoint_root(spark)
    people = _people(manifest, voyages).persist(StorageLevel.MEMORY_AND_DISK)
    rows = None
    try:
        stats = {r["m"]: r for r in people.groupBy("m").agg(
            F.count_if("accepted").alias("rows"), F.count_if(F.col("accepted") & (F.col("label") == 1)).alias("positives"),
            *[F.sum(c).alias(f"sum_{c}") for c in SPEC.mean_fills],
            *[F.count(c).alias(f"n_{c}") for c in SPEC.mean_fills]).collect()}  # one row a month
        months, aucs = sorted(stats), {}
        if len(months) > 1:
            own = F.col("fit") == F.col("m")
            rows = _features(people, stats, months).withColumn("part", F.when(~own, F.col("fit"))).persist(
                StorageLevel.MEMORY_AND_DISK)
            width = len(SPEC.features)
            models = fit_together(rows, [Fit(frozenset({m}), tuple(range(width))) for m in months[1:]], width)
            weights = [(m, w.tolist()) for m, w in zip(months[1:], models) if w is not None]
            margin = F.col("weights")[0]
            for i in range(width):
                margin = margin + F.col("features")[i] * F.col("weights")[i + 1]
            scored = rows.where("part IS NULL").join(
                F.broadcast(spark.createDataFrame(weights, "fit int, weights array<double>")), "fit")  # one row a month
            aucs = {r["fit"]: r["auc"] for r in tie_aware_auc(
                scored.withColumn("margin", margin), "margin", "label", ["fit"]).collect()}
    finally:
        people.unpersist()
        if rows is not None:
            rows.unpersist()
    return spark.createDataFrame(
        [(datetime.date(m // 12, m % 12 + 1, 1), sum(stats[x]["rows"] for x in months if x < m), stats[m]["rows"],
          stats[m]["positives"], aucs.get(m)) for m in months],
        "month date, train_rows bigint, test_rows bigint, positives bigint, auc double")


def voyage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year replayed: each month's sailings scored by a model of the months before."""
    return backtest(read_table(spark, data_dir, "manifest"), read_table(spark, data_dir, "voyages"))
