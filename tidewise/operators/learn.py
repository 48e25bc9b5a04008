"""Logistic regression: fitting with MLlib, scoring with fixed or fitted weights."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import discard, work_dir


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label",
                 max_iter: int = 10, **params) -> LogisticRegressionModel:
    """Binary logistic regression with intercept, standardized internally, no penalty.

    Each L-BFGS iteration is one distributed tree aggregation of the gradient, so
    the training rows are persisted (memory, spilling to disk) for the fit only.
    The model is handed out after a save and load in the shared work folder,
    which drops the training summary: the summary holds the training
    DataFrame, and with it the session, which tasks cannot serialize.
    """
    settings = dict(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
                    elasticNetParam=0.0, standardization=True, tol=1e-6, fitIntercept=True,
                    family="binomial")
    settings.update(params)
    rows = train.select(features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = LogisticRegression(**settings).fit(rows)
    finally:
        rows.unpersist()
    path = work_dir(train.sparkSession, "classifier")
    fitted.write().overwrite().save(path)
    model = LogisticRegressionModel.load(path)
    discard(train.sparkSession, path)
    return model


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel,
                      names: Sequence[str]) -> DataFrame:
    """``term, weight``: the intercept, then one row per feature, on the original scale."""
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = [("intercept", float(model.intercept))] + list(zip(names, weights))
    schema = T.StructType([T.StructField("term", T.StringType(), False),
                           T.StructField("weight", T.DoubleType(), True)])
    return spark.createDataFrame(rows, schema)


def positive_probability(probability: Column | str = "probability") -> Column:
    """P(label = 1) from a fitted model's probability vector."""
    c = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(c)[1]


def margin(features: Column | str, intercept: float, weights: Sequence[float]) -> Column:
    """``intercept + weights . features`` over an array of doubles, summed left to right."""
    x = F.col(features) if isinstance(features, str) else features
    m = F.lit(float(intercept))
    for i, w in enumerate(weights):
        m = m + x[i] * F.lit(float(w))
    return m


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def score_fixed(df: DataFrame, intercept: float, weights: Sequence[float],
                features: str = "features") -> DataFrame:
    """Add ``margin``, ``raw = [-m, m]``, ``probability = [1-p, p]``, ``p`` and ``prediction``.

    ``prediction`` is 1.0 when p > 0.5, so p = 0.5 predicts 0.0.  Plain column
    arithmetic: it stays in generated code and needs no model object.
    """
    m = margin(features, intercept, weights)
    return (
        df.withColumn("margin", m)
        .withColumn("p", sigmoid(F.col("margin")))
        .withColumn("raw", F.array(-F.col("margin"), F.col("margin")))
        .withColumn("probability", F.array(F.lit(1.0) - F.col("p"), F.col("p")))
        .withColumn("prediction", F.when(F.col("p") > 0.5, 1.0).otherwise(0.0))
    )


def log_odds(rate: float) -> float | None:
    """ln(r / (1 - r)), or None when r is 0 or 1."""
    if rate is None or rate <= 0.0 or rate >= 1.0:
        return None
    return math.log(rate / (1.0 - rate))
