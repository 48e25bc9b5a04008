import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidewise.operators import evaluate, learn
from tidewise.operators.grouped_logistic import fit_per_group, score_per_group
from tidewise.plans import evaluation, survival
from tidewise.sources.tables import read_table


def newton_logistic(x, y, iterations=50):
    """Unpenalized maximum-likelihood logistic regression with intercept, by Newton steps."""
    a = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(a.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-a @ beta))
        h = a.T @ (a * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(h, a.T @ (y - p))
    return beta


def mean_log_likelihood(beta, x, y):
    a = np.column_stack([np.ones(len(x)), x])
    p = np.clip(1 / (1 + np.exp(-a @ beta)), 1e-15, 1 - 1e-15)
    return float(np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_given_model_probabilities(spark):
    # Feature rows with known survival probabilities under the given model.
    cases = [([3, 1, 26, 0, 0, 7.925, 0, 1], 0.6599260860),
             ([1, 0, 54, 0, 0, 51.8625, 0, 0], 0.2205852693),
             ([3, 1, 29.69911765, 0, 0, 7.225, 1, 2], 0.7113154978),
             ([2, 1, 28, 0, 0, 13, 0, 15], 0.9905516723)]
    df = spark.createDataFrame([([float(v) for v in f],) for f, _ in cases], "features array<double>")
    got = learn.score_fixed(df, evaluation.GIVEN_INTERCEPT, evaluation.GIVEN_WEIGHTS).collect()
    for row, (_, p) in zip(got, cases):
        assert abs(row["p"] - p) < 1e-9
        assert row["probability"] == [1 - row["p"], row["p"]]
        assert row["raw"] == [-row["margin"], row["margin"]]
        assert row["prediction"] == (1.0 if row["p"] > 0.5 else 0.0)


def test_half_probability_predicts_zero(spark):
    df = spark.createDataFrame([([0.0] * 8,)], "features array<double>")
    row = learn.score_fixed(df, 0.0, [0.0] * 8).first()
    assert row["p"] == 0.5 and row["prediction"] == 0.0


def test_ten_iteration_fit_is_close_to_the_optimum(spark, sf001):
    t = survival.train(survival.preprocess(read_table(spark, sf001, "manifest")))
    rows = t.train.select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["label"] for r in rows])
    best = newton_logistic(x, y)
    fitted = np.r_[t.classifier.intercept, t.classifier.coefficients.toArray()]
    assert mean_log_likelihood(fitted, x, y) >= mean_log_likelihood(best, x, y) - 0.002


def test_one_feature_fit_is_closed_form(spark, sf001):
    got = {r["term"]: r for r in evaluation.one_feature_logistic(spark, sf001).collect()}
    m = read_table(spark, sf001, "manifest")
    from tidewise.functions.split import key_fraction
    rows = m.where(F.col("Sex").isin("male", "female") & (key_fraction("PassengerId") < 0.8))
    stats = {r["Sex"]: (r["n"], r["r"]) for r in rows.groupBy("Sex").agg(
        F.count("*").alias("n"), F.avg("Survived").alias("r")).collect()}
    (base, (n0, r0)), (_, (n1, r1)) = sorted(stats.items(), key=lambda kv: (-kv[1][0], kv[0]))
    assert got["intercept"]["group_rows"] == n0 and got["sex"]["group_rows"] == n1
    assert abs(got["intercept"]["weight"] - math.log(r0 / (1 - r0))) < 1e-6
    assert abs(got["sex"]["weight"] - (math.log(r1 / (1 - r1)) - math.log(r0 / (1 - r0)))) < 1e-6
    from pyspark.ml.feature import VectorAssembler
    other = sorted(stats.items(), key=lambda kv: (-kv[1][0], kv[0]))[1][0]
    x = rows.select(F.when(F.col("Sex") == other, 1.0).otherwise(0.0).alias("x"),
                    F.col("Survived").cast("double").alias("label"))
    fit = learn.fit_logistic(VectorAssembler(inputCols=["x"], outputCol="features").transform(x),
                             max_iter=100, tol=1e-12, standardization=False)
    assert abs(fit.intercept - got["intercept"]["weight"]) < 1e-6
    assert abs(fit.coefficients[0] - got["sex"]["weight"]) < 1e-6


def test_per_group_newton_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, (b0, b1) in {1: (0.5, -1.0), 2: (-0.3, 2.0)}.items():
        n = 400 if g == 1 else 150   # one group much larger than the other
        x = rng.normal(size=n)
        y = (rng.random(n) < 1 / (1 + np.exp(-(b0 + b1 * x)))).astype(float)
        rows += [(g, [float(v)], float(t)) for v, t in zip(x, y)]
    df = spark.createDataFrame(rows, "g int, features array<double>, label double")
    models = {r["g"]: r["beta"] for r in fit_per_group(df, "g", width=1, iterations=30, ridge=0.0, tolerance=1e-12).collect()}
    for g in (1, 2):
        sub = [(r[1][0], r[2]) for r in rows if r[0] == g]
        best = newton_logistic(np.array([[a] for a, _ in sub]), np.array([b for _, b in sub]))
        assert np.allclose(models[g], best, atol=1e-6)
    scored = score_per_group(df, fit_per_group(df, "g", width=1, iterations=30, ridge=0.0, tolerance=1e-12), "g", width=1)
    assert scored.where(F.col("p").isNull()).count() == 0


def test_models_of_small_sailings_stay_useful(spark, sf001):
    scored = evaluation.per_voyage_models(spark, sf001)
    found = evaluate.log_loss(scored.where("label IS NOT NULL"), "p", "label").first()
    assert scored.where("p IS NULL").isEmpty() and found["rows"] > 50
    assert found["log_loss"] < 0.69   # a coin flip


def test_coefficient_table_order(spark, sf001):
    got = survival.fit_logistic_terms(spark, sf001).collect()
    assert [r["term"] for r in got] == ["intercept", *survival.PASSENGER.features]
    assert all(r["weight"] is not None and not math.isnan(r["weight"]) for r in got)


@pytest.mark.parametrize("bad", ["Pclass", "SibSp"])
def test_missing_required_inputs_are_rejected(spark, bad):
    m = spark.createDataFrame(
        [(1, 1, 3, "A, Mr. B", "male", 20.0, 0, 0, "T", 7.0, None, "S"),
         (2, 0, 1, "C, Mrs. D", "female", None, 1, 0, "T", 70.0, None, None)],
        "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
        "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string")
    m = m.withColumn(bad, F.when(F.col("PassengerId") == 2, None).otherwise(F.col(bad)))
    p = survival.preprocess(m)
    assert p.rows.count() == 1 and p.rejected.count() == 1
