import math
import os
import random

import duckdb
import numpy as np
from pyspark.ml.linalg import Vectors

from tidewise.operators.shared_fit import Fit, fit_together
from tidewise.plans import retraining
from tidewise.spec import PASSENGER_FEATURES


def _auc(rows):
    pairs = [(a > b) + 0.5 * (a == b) for a, y in rows if y for b, z in rows if not z]
    return sum(pairs) / len(pairs)


def test_cross_validation_scores_each_fold_with_the_other_folds_model(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        x = rng.gauss(0, 1), rng.gauss(0, 30)
        rows.append((Vectors.dense(x), float(rng.random() < 1 / (1 + math.exp(-x[0] - x[1] / 40))), i % 3))
    found = {r["penalty"]: r["mean_auc"] for r in retraining.cross_validated_auc(
        spark.createDataFrame(rows, ["features", "label", "fold"]), (0.0, 0.5), 3).collect()}
    for penalty, mean_auc in found.items():
        aucs = []
        for fold in range(3):
            weights = _fit([(v.toArray(), y) for v, y, f in rows if f != fold], penalty)
            aucs.append(_auc([(float(v.toArray() @ weights), y) for v, y, f in rows if f == fold]))
        assert abs(mean_auc - sum(aucs) / 3) < 1e-3
    assert len(found) == 2


def _fit(rows, penalty):
    """Newton's method on the penalized mean log loss, weights on the scale of the features."""
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    scale = x.std(axis=0, ddof=1)
    z = np.column_stack([x / scale, np.ones(len(x))])
    shrink, w = np.diag([penalty] * x.shape[1] + [0.0]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(x) + shrink, z.T @ (p - y) / len(x) + shrink @ w)
    return w[:-1] / scale


def test_one_penalty_is_chosen(spark, sf001):
    rows = retraining.penalty_cross_validation(spark, sf001).collect()
    assert [r["penalty"] for r in rows] == list(retraining.PENALTIES)
    best = max(r["mean_auc"] for r in rows)
    assert [r["penalty"] for r in rows if r["chosen"]] == [min(r["penalty"] for r in rows if r["mean_auc"] == best)]


def test_models_fitted_together_equal_their_own_fits(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        x = [rng.gauss(5, 1), rng.gauss(0, 30), 7.0]  # the last one is constant
        rows.append((x, float(rng.random() < 1 / (1 + math.exp(5 - x[0] - x[1] / 40))), i % 3))
    rows.append(([1.0, 1.0, 7.0], None, 0))
    fits = [Fit(frozenset({0, 1}), (0, 1, 2)), Fit(frozenset({0, 2}), (1,)), Fit(frozenset({1, 2}), (0, 1), 0.3),
            Fit(frozenset({9}), (0, 1))]
    table = spark.createDataFrame(rows, "features array<double>, label double, part int").repartition(5)
    found = fit_together(table, fits, 3)
    assert found[3] is None
    for fit, got in zip(fits, found[:3]):
        used = [i for i in fit.features if i != 2]
        want = _fit([(np.array(x)[used], y) for x, y, part in rows if part in fit.parts and y is not None], fit.penalty)
        assert np.allclose(got[1:][used], want, rtol=1e-6)
        assert all(got[1 + i] == 0 for i in range(3) if i not in used)


def test_a_model_without_sex_ranks_worse(spark, sf001):
    rows = {r["left_out"]: r for r in retraining.feature_ablation(spark, sf001).collect()}
    assert list(rows) == ["none", *PASSENGER_FEATURES]
    assert rows["Sex_Index"]["auc"] < rows["none"]["auc"] and rows["Sex_Index"]["log_loss"] > rows["none"]["log_loss"]
