"""Evaluation of scored rows: ROC AUC, confusion counts, log loss and calibration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

# Size of the quantile sketch: ranks are off by about a thousandth.
SKETCH_SIZE = 4096


def score_ranges(scores: DataFrame, column: str, ranges: int) -> list[float]:
    """Ends of about ``ranges`` value ranges with about equally many rows each.

    The quantiles come from a sketch that tasks fill and merge; only the ends
    reach the driver. Scores that crowd together get narrow ranges.
    """
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    finite = scores.where(F.col(column).isNotNull() & ~F.isnan(column))
    row = finite.agg(F.count("*").alias("n"), F.kll_sketch_agg_double(column, SKETCH_SIZE).alias("sketch")).select(
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", shares)).alias("ends")).first()
    return sorted(x for x in set(row["ends"] or []) if math.isfinite(x))


def in_ranges(scores: DataFrame, column: str, ends: list[float], out: str) -> DataFrame:
    """Add the number of the range that each score lies in; null comes first, NaN last."""
    cut = Bucketizer(splits=[-math.inf, *(ends or [0.0]), math.inf], inputCol=column, outputCol=out,
                     handleInvalid="keep")
    return cut.transform(scores).withColumn(out, F.when(F.col(column).isNull(), -1.0).otherwise(F.col(out)))


def tie_aware_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (),
                  ranges: int = 512) -> DataFrame:
    """Exact ROC AUC per group: the share of positive-negative pairs ranked right, ties half.

    Returns ``*group_cols, rows, positives, negatives, auc`` (auc null when a
    class is absent; rows counts every scored row, whatever its label).  No step sorts all rows in one task:

    1. rows collapse to one row per (group, distinct score) with class counts,
       combined map-side and kept in the checkpoint folder, so the scores are
       worked out once;
    2. these are cut into ``ranges`` of about equal size (:func:`score_ranges`);
       a window partitioned by (group, range) counts the pairs within each
       range, so a hot group spreads over many tasks however its scores lie;
    3. a window over the small (group, range) totals adds the pairs whose
       negative lies in a lower range.
    """
    g = list(group_cols)
    checkpoint_root(df.sparkSession)
    per_score = (
        df.select(*[F.col(c) for c in g], F.col(score).cast("double").alias("__s"),
                  F.col(label).cast("double").alias("__y"))
        .groupBy(*g, "__s")
        .agg(F.count(F.when(F.col("__y") == 1.0, 1)).alias("__pos"),
             F.count(F.when(F.col("__y") == 0.0, 1)).alias("__neg"),
             F.count(F.lit(1)).alias("__rows"))
        .checkpoint()
    )
    per_score = in_ranges(per_score, "__s", score_ranges(per_score, "__s", ranges), "__b")
    before_score = (Window.partitionBy(*g, "__b").orderBy("__s")
                    .rowsBetween(Window.unboundedPreceding, -1))
    below = F.coalesce(F.sum("__neg").over(before_score), F.lit(0))
    within = per_score.withColumn("__pairs", (F.col("__pos") * (below + F.lit(0.5) * F.col("__neg"))).cast("double"))
    per_bucket = within.groupBy(*g, "__b").agg(*[F.sum(c).alias(c) for c in ("__pos", "__neg", "__rows", "__pairs")])
    before_bucket = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("__pairs") + F.col("__pos") * F.coalesce(F.sum("__neg").over(before_bucket), F.lit(0))
    out = per_bucket.withColumn("__pairs", pairs).groupBy(*g).agg(
        *[F.coalesce(F.sum(f"__{c}"), F.lit(0)).alias(name)
          for c, name in (("rows", "rows"), ("pos", "positives"), ("neg", "negatives"))],
        F.sum("__pairs").alias("__pairs"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*g, "rows", "positives", "negatives", auc.alias("auc"))


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(F.count(F.when(F.col(label) == 1.0, 1)).alias("pos"),
                 F.count(F.when(F.col(label) == 0.0, 1)).alias("neg")).first()
    return int(row["pos"]), int(row["neg"])


def binned_auc(spark: SparkSession, df: DataFrame, score: str, label: str,
               num_bins: int = 1000) -> DataFrame:
    """ROC AUC from a curve reduced to about ``num_bins`` score thresholds.

    MLlib's evaluator sorts the distinct scores with a range partitioning and
    merges neighbours into equal-count bins; auc is null when a class is absent.
    """
    pos, neg = class_counts(df, label)
    auc = None
    if pos and neg:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                                  metricName="areaUnderROC", numBins=num_bins)
        auc = float(evaluator.evaluate(df.select(F.col(score).cast("double").alias(score),
                                                 F.col(label).cast("double").alias(label))))
    schema = T.StructType([T.StructField("auc", T.DoubleType()),
                           T.StructField("positives", T.LongType()),
                           T.StructField("negatives", T.LongType())])
    return spark.createDataFrame([(auc, pos, neg)], schema)


def confusion_metrics(df: DataFrame, p: str, label: str, threshold: float = 0.5) -> DataFrame:
    """``tp, fp, fn, tn, accuracy, precision, recall`` at ``p > threshold``, in one aggregate."""
    predicted = F.col(p) > threshold
    y = F.col(label) == 1.0
    counts = df.agg(
        F.count(F.when(predicted & y, 1)).alias("tp"),
        F.count(F.when(predicted & ~y, 1)).alias("fp"),
        F.count(F.when(~predicted & y, 1)).alias("fn"),
        F.count(F.when(~predicted & ~y, 1)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    return counts.select(
        "tp", "fp", "fn", "tn",
        F.when(rows > 0, (tp + tn) / rows).alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def log_loss(df: DataFrame, p: str, label: str, eps: float = 1e-15, group_cols: Sequence[str] = ()) -> DataFrame:
    """``rows, log_loss`` per group: mean negative log-likelihood in natural log, p clipped to [eps, 1-eps]."""
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label)
    nll = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), F.avg(nll).alias("log_loss"))


def cutoff_table(df: DataFrame, p: str, label: str, ranges: int = 512) -> DataFrame:
    """What every cut-off would predict: ``cutoff, predicted, tp, precision, recall, chosen``.

    Cut-offs are 0 and every distinct ``p``; rows with a greater ``p`` are
    predicted positive. ``chosen`` marks the cut-off with the greatest F1
    score, the smallest on a tie. Rows are first counted per distinct ``p``;
    these are cut into ranges of about equal size, and each range adds its own
    counts to the totals of the ranges above it, so no task sorts them all.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    counted = df.where(F.col(p).isNotNull()).select(
        F.col(p).cast("double").alias("cutoff"), F.lit(1).alias("n"), F.when(F.col(label) == 1.0, 1).otherwise(0).alias("pos"))
    zero = spark.range(1).select(F.lit(0.0).alias("cutoff"), F.lit(0).alias("n"), F.lit(0).alias("pos"))
    per_score = counted.unionByName(zero).groupBy("cutoff").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("pos")).checkpoint()
    per_score = in_ranges(per_score, "cutoff", score_ranges(per_score, "cutoff", ranges), "__range")
    higher = Window.orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    totals = per_score.groupBy("__range").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).select(
        "__range", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("__n"),
        F.coalesce(F.sum("pos").over(higher), F.lit(0)).alias("__pos"))
    above = Window.partitionBy("__range").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, -1)
    positives = per_score.agg(F.sum("pos")).first()[0]
    out = per_score.join(F.broadcast(totals), "__range").select(
        "cutoff", (F.coalesce(F.sum("n").over(above), F.lit(0)) + F.col("__n")).alias("predicted"),
        (F.coalesce(F.sum("pos").over(above), F.lit(0)) + F.col("__pos")).alias("tp"))
    f1 = 2 * F.col("tp") / (F.col("predicted") + positives)
    best = out.agg(F.max(F.struct(f1, -F.col("cutoff"), "cutoff"))["cutoff"]).first()[0] if positives else None
    return out.select("cutoff", "predicted", "tp", F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
                      (F.col("tp") / F.lit(positives) if positives else F.lit(None).cast("double")).alias("recall"),
                      F.coalesce(F.col("cutoff") == F.lit(best), F.lit(False)).alias("chosen"))


def calibration_bands(df: DataFrame, p: str, label: str, bands: int = 10) -> DataFrame:
    """``band, rows, mean_p, observed``: band = floor(bands * p), p = 1 in the top band."""
    band = F.least(F.floor(F.col(p) * bands), F.lit(bands - 1)).cast("int")
    return (
        df.groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_p"),
             F.avg(F.when(F.col(label) == 1.0, 1.0).otherwise(0.0)).alias("observed"))
    )
