import itertools
import random

from pyspark.sql import functions as F

from tidewise.operators import evaluate


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1.0]
    neg = [p for p, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count_with_ties(spark):
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 2), float(rnd.random() < 0.4)) for _ in range(600)]
    rows += [(0.5, 1.0)] * 30 + [(0.5, 0.0)] * 40 + [(1.0, 0.0), (0.0, 1.0)]
    df = spark.createDataFrame(rows, "p double, label double")
    got = evaluate.tie_aware_auc(df, "p", "label", ranges=16).first()
    assert abs(got["auc"] - brute_auc(rows)) < 1e-12
    assert got["positives"] == sum(1 for _, y in rows if y == 1.0)


def test_grouped_auc_and_single_class(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.random(), float(rnd.random() < 0.5)) for g in (1, 2) for _ in range(200)]
    rows += [(3, 0.2, 1.0), (3, 0.9, 1.0)]
    df = spark.createDataFrame(rows, "g int, p double, label double")
    got = {r["g"]: r for r in evaluate.tie_aware_auc(df, "p", "label", ["g"]).collect()}
    for g in (1, 2):
        assert abs(got[g]["auc"] - brute_auc([(p, y) for gg, p, y in rows if gg == g])) < 1e-12
    assert got[3]["auc"] is None and got[3]["negatives"] == 0


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(9)
    rows = [(rnd.random(), float(rnd.random() < 0.3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "p double, label double")
    binned = evaluate.binned_auc(spark, df, "p", "label").first()["auc"]
    exact = evaluate.tie_aware_auc(df, "p", "label").first()["auc"]
    assert abs(binned - exact) < 0.005
    one = spark.createDataFrame([(0.3, 1.0)], "p double, label double")
    assert evaluate.binned_auc(spark, one, "p", "label").first()["auc"] is None


def test_confusion_log_loss_and_bands(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.2, 1.0), (0.1, 0.0), (0.5, 1.0), (1.0, 1.0)]
    df = spark.createDataFrame(rows, "p double, label double")
    m = evaluate.confusion_metrics(df, "p", "label").first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 1, 2, 1)
    assert m["precision"] == 2 / 3 and m["recall"] == 0.5
    ll = evaluate.log_loss(df, "p", "label").first()["log_loss"]
    import math
    want = -sum(y * math.log(min(max(p, 1e-15), 1 - 1e-15)) + (1 - y) * math.log(1 - min(max(p, 1e-15), 1 - 1e-15))
                for p, y in rows) / len(rows)
    assert abs(ll - want) < 1e-12
    bands = {r["band"]: r["rows"] for r in evaluate.calibration_bands(df, "p", "label").collect()}
    assert bands[9] == 2 and bands[5] == 1
    empty = evaluate.confusion_metrics(df.where(F.lit(False)), "p", "label").first()
    assert empty["precision"] is None and empty["accuracy"] is None


def test_auc_on_raw_margins(spark):
    rnd = random.Random(11)
    rows = [(rnd.gauss(0, 30), float(rnd.random() < 0.5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "m double, label double")
    got = evaluate.tie_aware_auc(df, "m", "label", ranges=64).first()["auc"]
    assert abs(got - brute_auc(rows)) < 1e-12


def test_crowded_scores_are_spread_over_the_ranges(spark):
    """Nine in ten scores within a thousandth of each other still fill all ranges alike."""
    rnd = random.Random(13)
    rows = [(0.5 + rnd.random() / 1000 if i % 10 else rnd.random(), float(rnd.random() < 0.5)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "p double, label double")
    ranges = 100
    cut = evaluate.in_ranges(df, "p", evaluate.score_ranges(df, "p", ranges), "r")
    assert max(r["count"] for r in cut.groupBy("r").count().collect()) <= 2 * len(rows) / ranges
    few = rows[:2000]
    got = evaluate.tie_aware_auc(spark.createDataFrame(few, "p double, label double"), "p", "label").first()["auc"]
    assert abs(got - brute_auc(few)) < 1e-12


def test_auc_of_odd_scores(spark):
    rows = [(None, 0.0), (float("nan"), 1.0), (float("inf"), 1.0), (float("-inf"), 0.0), (0.0, 1.0), (0.0, None)]
    got = evaluate.tie_aware_auc(spark.createDataFrame(rows, "p double, label double"), "p", "label").first()
    assert (got["rows"], got["positives"], got["negatives"], got["auc"]) == (6, 3, 2, 1.0)
    nothing = evaluate.tie_aware_auc(spark.createDataFrame([], "p double, label double"), "p", "label").first()
    assert nothing["rows"] == 0 and nothing["auc"] is None
