"""Backtest by month, release of better models only, and survival of companions."""

import datetime

import duckdb
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidewise.operators.evaluate import tie_aware_auc
from tidewise.operators.learn import fit_logistic
from tidewise.operators.pipeline import fit_preprocessing, weighted_inputs
from tidewise.plans import backtest, companions, release, survival
from tidewise.plans.retraining import CONVERGED
from tidewise.sources import releases
from tidewise.sources.tables import read_table
from tidewise.spec import PASSENGER


def test_each_month_is_scored_by_a_model_of_the_months_before(spark, sf001):
    manifest, voyages = read_table(spark, sf001, "manifest"), read_table(spark, sf001, "voyages")
    found = {r["month"]: r for r in backtest.backtest(manifest, voyages).collect()}
    months = sorted(found)
    assert found[months[0]]["train_rows"] == 0 and found[months[0]]["auc"] is None
    last = months[-1]
    people = manifest.join(voyages.select("VoyageId", "departs_at"), "VoyageId")
    test = F.col("departs_at") >= F.lit(datetime.datetime(last.year, last.month, 1))
    prep = survival.preprocess(people, fit_rows=people.where(~test)).rows
    model = fit_logistic(prep.where(~test), **CONVERGED)
    scored = model.transform(prep.where(test)).withColumn("margin", vector_to_array("rawPrediction")[1])
    want = tie_aware_auc(scored, "margin", "label").first()
    assert (found[last]["test_rows"], found[last]["positives"]) == (want["rows"], want["positives"])
    assert found[last]["train_rows"] == prep.where(~test).count()
    assert abs(found[last]["auc"] - want["auc"]) < 0.005 * want["auc"]
    fewer = backtest.backtest(manifest, voyages.where(~test)).collect()
    assert {r["month"]: r for r in fewer} == {m: r for m, r in found.items() if m != last}
    assert backtest.backtest(manifest.limit(0), voyages).isEmpty()


def test_only_a_better_model_is_released(spark, sf001, scratch):
    manifest = read_table(spark, sf001, "manifest")
    stages = fit_preprocessing(manifest, PASSENGER).stages
    by_sex = lambda w: PipelineModel(stages=[*stages, weighted_inputs(PASSENGER, 0.0, [0.0, w] + [0.0] * 6)])
    good, bad = (release.add_model(scratch, by_sex(w)) for w in (1.0, -1.0))
    releases.publish(spark, scratch, bad)
    rows = {r["model"]: r for r in release.release_if_better(scratch, good, manifest).collect()}
    assert rows["candidate"]["released"] and not rows["current"]["released"]
    assert releases.published_run(spark, scratch) == good
    rows = {r["model"]: r for r in release.release_if_better(scratch, bad, manifest).collect()}
    assert rows["current"]["released"] and not rows["candidate"]["released"]
    assert releases.published_run(spark, scratch) == good
    assert abs(rows["current"]["auc"] + rows["candidate"]["auc"] - 1) < 1e-9


def test_a_retrained_model_competes_with_the_given_one(spark, sf001):
    rows = release.model_release(spark, sf001).collect()
    assert [r["model"] for r in rows] == ["current", "candidate"] and rows[0]["rows"] == rows[1]["rows"] > 0
    assert [r["released"] for r in rows] == [rows[1]["auc"] <= rows[0]["auc"], rows[1]["auc"] > rows[0]["auc"]]


def test_companions_are_other_training_passengers_of_the_ticket(spark, odd):
    found = companions.companion_survival_model(spark, odd).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW manifest AS SELECT * FROM read_parquet('{odd}/manifest.parquet')")
    key = lambda r: (r[0], r[1], r[2], None if r[3] is None else round(r[3], 9))
    assert sorted(map(str, map(key, found))) == sorted(map(str, map(key, con.execute(companions.COMPANIONS_SQL).fetchall())))
    assert all(0 <= r["p"] <= 1 for r in found)
