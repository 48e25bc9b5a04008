"""One logistic regression per group, fitted by distributed Newton steps.

Each Newton step is one grouped aggregate: every row adds its gradient
``(y - p) x`` and Hessian ``p (1 - p) x x'`` to its group's sums, which Spark
combines map-side, so a group holding a third of all rows is summed by every
task that holds some of it rather than by one task.  The per-group 9x9 (for
eight inputs) systems are then solved by a vectorized pandas function over
the small table of sums, one row per group.  No group's rows are ever collected
in one place.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

LONGEST_STEP = 2.0


def _design(features: str, width: int) -> list:
    x = F.col(features)
    return [F.lit(1.0)] + [x[i] for i in range(width)]


def _probability(design: list, beta: str) -> F.Column:
    m = F.lit(0.0)
    for j, xj in enumerate(design):
        m = m + F.col(beta)[j] * xj
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def _newton_sums(rows: DataFrame, coefficients: DataFrame, group: str, features: str,
                 label: str, width: int) -> DataFrame:
    """One row per group: current ``beta``, gradient ``__g``, upper-triangle Hessian ``__h``."""
    design = _design(features, width)
    joined = rows.join(coefficients, group)
    with_p = joined.withColumn("__p", _probability(design, "beta"))
    p = F.col("__p")
    y = F.col(label)
    sums = [F.sum((y - p) * xj).alias(f"__g{j}") for j, xj in enumerate(design)]
    for j in range(width + 1):
        for k in range(j, width + 1):
            sums.append(F.sum(p * (F.lit(1.0) - p) * design[j] * design[k]).alias(f"__h{j}_{k}"))
    sums.append(F.first("beta").alias("beta"))
    totals = with_p.groupBy(group).agg(*sums)
    return totals.select(
        group, "beta",
        F.array(*[F.col(f"__g{j}") for j in range(width + 1)]).alias("__g"),
        F.array(*[F.col(f"__h{j}_{k}") for j in range(width + 1)
                  for k in range(j, width + 1)]).alias("__h"))


def _newton_step(prior: Sequence[float], ridge: float):
    size, center = len(prior), np.asarray(prior, dtype=float)
    upper = np.triu_indices(size)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def step(beta: pd.Series, g: pd.Series, h: pd.Series) -> pd.Series:
        b = np.stack(beta.to_list())
        hess = np.zeros((len(b), size, size))
        hess[:, upper[0], upper[1]] = hess[:, upper[1], upper[0]] = np.stack(h.to_list())
        slope = np.stack(g.to_list()) - ridge * (b - center)
        move = (np.linalg.pinv(hess + ridge * np.eye(size), hermitian=True) @ slope[..., None])[..., 0]
        longest = np.abs(move).max(axis=1, keepdims=True)
        return pd.Series(list(b + move * np.minimum(1, LONGEST_STEP / np.maximum(longest, LONGEST_STEP))))

    return step


def fit_per_group(rows: DataFrame, group: str, features: str = "features", label: str = "label",
                  width: int = 8, iterations: int = 50, ridge: float = 1.0,
                  tolerance: float = 1e-6, prior: Sequence[float] | None = None) -> DataFrame:
    """``group, beta``: intercept then weights of each group's logistic model.

    ``features`` is an ``array<double>`` of ``width`` values of about the same
    scale. ``ridge`` draws every coefficient to ``prior`` (zeros by default), so
    a group with few rows, or of one class, stays near it.  Each step's small
    systems are solved by a vectorized pandas function over the
    one-row-per-group sums; no coefficient moves by more than ``LONGEST_STEP``
    in a step. Steps stop once none moves by more than ``tolerance``; groups
    that still move after ``iterations`` are logged.  The coefficient table is
    checkpointed after each step so lineage stays one step long; the training
    rows are persisted for the steps.
    """
    prior = [0.0] * (width + 1) if prior is None else [float(b) for b in prior]
    step = _newton_step(prior, ridge)
    rows = rows.select(group, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coefficients = rows.select(group).distinct().withColumn(
            "beta", F.array(*map(F.lit, prior))).checkpoint(eager=True)
        for _ in range(iterations):
            sums = _newton_sums(rows, coefficients, group, features, label, width)
            updated = sums.select(group, F.col("beta").alias("__old"),
                                  step("beta", "__g", "__h").alias("beta")).checkpoint(eager=True)
            moved = F.array_max(F.zip_with("beta", "__old", lambda a, b: F.abs(a - b)))
            moving = updated.where(moved > tolerance).count()
            coefficients = updated.drop("__old")
            if not moving:
                break
        else:
            log.warning("%s of the models by %s still move after %s steps", moving, group, iterations)
    finally:
        rows.unpersist()
    return coefficients


def score_per_group(rows: DataFrame, coefficients: DataFrame, group: str, features: str = "features",
                    width: int = 8, default: Sequence[float] | None = None) -> DataFrame:
    """Add ``p`` from each row's own group model; groups without one use ``default`` coefficients."""
    scored = rows.join(coefficients, group, "left")
    if default is not None:
        scored = scored.withColumn("beta", F.coalesce("beta", F.array(*[F.lit(float(b)) for b in default])))
    return scored.withColumn("p", _probability(_design(features, width), "beta")).drop("beta")
