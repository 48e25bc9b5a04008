"""Whole jobs on the small tables: laws the results must satisfy."""

import logging

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidewise.plans import bookings, documents, evaluation, quality, survival
from tidewise.sources.tables import read_table

from test_evaluate import brute_auc
from test_learn import newton_logistic


def test_model_reload_scores_identically(spark, sf001):
    out = survival.model_save_reload(spark, sf001)
    assert out.count() > 0
    assert out.where(~(F.col("p_before") == F.col("p_after"))).count() == 0


def test_document_classifier_close_to_optimum(spark, sf001):
    p = survival.preprocess(documents.labelled_documents(spark, sf001), documents.DOCUMENT)
    t = survival.train(p)
    tr = t.train.select(vector_to_array("features").alias("x"), "label").collect()
    best = newton_logistic(np.array([r.x for r in tr]), np.array([r.label for r in tr]))
    held = t.held_out.select(vector_to_array("features").alias("x"), "label", "p").collect()
    x = np.column_stack([np.ones(len(held)), np.array([r.x for r in held])])
    best_p = 1 / (1 + np.exp(-x @ best))
    got = brute_auc([(r.p, r.label) for r in held])
    want = brute_auc(list(zip(best_p, [r.label for r in held])))
    assert got >= want - 0.005
    rows = documents.document_quality_classifier(spark, sf001)
    assert rows.columns == ["doc_id", "label", "p"] and rows.count() == len(held)


def test_expected_survivors_sum_to_scored_bookings(spark, odd):
    out = bookings.bookings_expected_survivors(spark, odd).collect()
    feed = read_table(spark, odd, "bookings")
    assert sum(r["bookings"] for r in out) == feed.select("BookingId").distinct().count()
    assert all(0.0 <= r["expected_survivors"] <= r["bookings"] - r["unscored"] for r in out)


def test_calibration_rows_cover_held_out(spark, odd):
    bands = evaluation.calibration_by_decile(spark, odd).collect()
    auc = evaluation.roc_auc_exact(spark, odd).first()
    assert sum(r["rows"] for r in bands) >= auc["positives"] + auc["negatives"]
    assert all(0 <= r["band"] <= 9 for r in bands)


def test_every_sailing_is_summarised(spark, scratch):
    # made up for the test: one sailing with passengers, one without
    spark.createDataFrame([(1, 5, 1, 20.0), (2, 5, 0, float("nan")), (3, 5, 1, None)],
                          "PassengerId bigint, VoyageId bigint, Survived int, Age double").write.parquet(f"{scratch}/manifest.parquet")
    spark.createDataFrame([(5, "A", " s"), (6, "B", "X")], "VoyageId bigint, ship_name string, departure_port string").write.parquet(
        f"{scratch}/voyages.parquet")
    spark.createDataFrame([("S", "South")], "port_code string, port_name string").write.parquet(f"{scratch}/ports.parquet")
    found = quality.voyage_manifest_summary(spark, scratch)
    assert found.columns == ["VoyageId", "ship_name", "port_name", "rows", "survivors", "mean_age"]
    assert sorted(map(tuple, found.collect())) == [(5, "A", "South", 3, 2, 20.0), (6, "B", None, 0, 0, None)]


def test_vector_texts(spark, scratch):
    # made up for the test
    spark.createDataFrame([(1, 3, 0.17, None, 2), (2, None, 30.0, 1, 0), (3, 1, None, 0, 0)],
                          "PassengerId bigint, Pclass int, Age double, SibSp int, Parch int").write.parquet(f"{scratch}/manifest.parquet")
    found = survival.vector_texts(spark, scratch).orderBy("PassengerId").collect()
    assert [tuple(r) for r in found] == [(1, "[0.99983,1.7E-4]", "[3.0,0.0,0.17,0.0,2.0,0.0,0.0,0.0]"),
                                         (2, "[0.97,0.03]", "[0.0,0.0,30.0,1.0,0.0,0.0,0.0,0.0]")]
