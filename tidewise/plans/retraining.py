"""Fitting the survival model anew: choosing its penalty, and retraining with uploaded passengers."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.split import key_fraction
from ..operators.evaluate import log_loss, tie_aware_auc
from ..operators.learn import fit_logistic, margin, sigmoid
from ..operators.shared_fit import Fit, fit_together
from ..session import discard, work_dir
from ..sources import files
from ..sources.models import save_model
from ..sources.tables import read_table
from ..spec import PASSENGER, PASSENGER_COLUMNS
from . import ingest, survival

log = logging.getLogger(__name__)

PENALTIES = (0.0, 0.01, 0.1, 1.0)
FOLDS = 5
#: Settings under which the optimizer runs until the weights stand still.
CONVERGED = {"max_iter": 1000, "tol": 1e-12}
LOCATIONS = ("training", "readable", "model", "predictions", "readable_csv", "predictions_csv")


def cross_validated_auc(rows: DataFrame, penalties=PENALTIES, folds: int = FOLDS) -> DataFrame:
    """``penalty, mean_auc``: mean over the folds of the AUC of models fitted on the other folds.

    ``rows`` has ``features``, ``label`` and ``fold``. All penalties and folds
    are fitted together, one pass a step, and scored and ranked in one pass.
    Folds that lack a class are left out, as are those whose model would.
    """
    width = len(rows.select(vector_to_array("features")).first()[0]) if not rows.isEmpty() else 0
    cases = [(penalty, fold) for penalty in penalties for fold in range(folds)]
    fits = [Fit(frozenset(range(folds)) - {fold}, tuple(range(width)), penalty) for penalty, fold in cases]
    models = dict(zip(cases, fit_together(
        rows.select(vector_to_array("features").alias("features"), "label", F.col("fold").alias("part")), fits, width)))
    scores = []
    for penalty in penalties:
        own = F.lit(None).cast("double")
        for fold in range(folds):
            m = models[penalty, fold]
            if m is not None:
                own = F.when(F.col("fold") == fold, margin("x", m[0], m[1:])).otherwise(own)
        scores.append(F.struct(F.lit(penalty).alias("penalty"), own.alias("margin")))
    scored = rows.select("fold", "label", vector_to_array("features").alias("x")).select(
        "fold", "label", F.inline(F.array(*scores))).where("margin IS NOT NULL")
    per_fold = tie_aware_auc(scored, "margin", "label", ["penalty", "fold"])
    return per_fold.groupBy("penalty").agg(F.avg("auc").alias("mean_auc"))


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the penalty by five-fold cross-validation, then refit and save the chosen model.

    The greatest mean AUC wins, the smaller penalty on a tie. Held-out rows
    serve only the final AUC, which is logged.
    """
    prep = survival.preprocess(read_table(spark, data_dir, "manifest"))
    training_share = 1.0 - survival.TEST_SIZE
    u = key_fraction(PASSENGER.key, survival.SEED)
    rows = prep.rows.select("features", "label", u.alias("u")).where("label IS NOT NULL").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        fold = F.least(F.floor(F.col("u") / (training_share / FOLDS)), F.lit(FOLDS - 1))
        training = rows.where(F.col("u") < training_share).withColumn("fold", fold)
        found = {r["penalty"]: r["mean_auc"] for r in cross_validated_auc(training).collect()}  # one row a penalty
        ranked = [p for p in PENALTIES if found.get(p) is not None]
        best = max(ranked, key=lambda p: (found[p], -p)) if ranked else None
        if best is not None:
            model = fit_logistic(training, regParam=best, **CONVERGED)
            path = f"{work_dir(spark, 'penalty_cross_validation')}/model"
            save_model(PipelineModel(stages=[*prep.model.stages, model]), path)
            held_out = rows.where(F.col("u") >= training_share).withColumn(
                "margin", margin(vector_to_array("features"), model.intercept, model.coefficients.toArray()))
            auc = tie_aware_auc(held_out, "margin", "label").first()["auc"]
            log.info("penalty %s, held-out ROC AUC %s, model in %s", best, auc, path)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(p, found.get(p), p == best) for p in PENALTIES],
                                 "penalty double, mean_auc double, chosen boolean")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC and log loss of the survival model with all features and without each of them.

    The nine models are fitted together until their weights stand still, without penalty.
    """
    names = PASSENGER.features
    held_out = key_fraction(PASSENGER.key, survival.SEED) >= 1.0 - survival.TEST_SIZE
    rows = survival.preprocess(read_table(spark, data_dir, "manifest")).rows.select(
        vector_to_array("features").alias("features"), "label", held_out.cast("int").alias("part")).where(
        "label IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        every = range(len(names))
        fits = {"none": Fit(frozenset({0}), tuple(every))} | {
            name: Fit(frozenset({0}), tuple(i for i in every if i != out)) for out, name in enumerate(names)}
        models = dict(zip(fits, fit_together(rows, list(fits.values()), len(names))))
        fitted = [F.struct(F.lit(name).alias("left_out"), margin("features", m[0], m[1:]).alias("margin"))
                  for name, m in models.items() if m is not None]
        aucs, losses = {}, {}
        if fitted:
            scored = rows.where("part = 1").select("label", F.inline(F.array(*fitted))).withColumn("p", sigmoid(F.col("margin")))
            aucs = {r["left_out"]: r["auc"] for r in tie_aware_auc(scored, "margin", "label", ["left_out"]).collect()}
            losses = {r["left_out"]: r["log_loss"] for r in log_loss(scored, "p", "label", group_cols=["left_out"]).collect()}
    finally:
        rows.unpersist()
    return spark.createDataFrame([(name, aucs.get(name), losses.get(name)) for name in models],
                                 "left_out string, auc double, log_loss double")


def retrain(passengers: DataFrame, locations: Mapping[str, str]) -> None:
    """Fit the model on all ``passengers`` and replace every output at its location.

    ``locations`` names a folder for each of ``LOCATIONS``: the training and
    readable tables, the model with its fills and dictionaries, the held-out
    predictions, and both tables as CSV.
    """
    spark = passengers.sparkSession
    prep = survival.preprocess(passengers)
    files.table_write(prep.rows.select(prep.spec.key, "features", "label"), locations["training"])
    files.table_write(survival.readable_output(prep), locations["readable"])
    trained = survival.train(prep)
    save_model(trained.model, locations["model"])
    predictions = survival.write_report(trained, passengers, locations["predictions"])
    files.csv_export(spark.read.parquet(locations["readable"]), locations["readable_csv"])
    files.csv_export(predictions, locations["predictions_csv"])


def rows_at(spark: SparkSession, locations: Mapping[str, str]) -> dict[str, int | None]:
    """Rows found at each location; none are counted for the model."""
    counts: dict[str, int | None] = {"model": None}
    for name in ("training", "readable", "predictions"):
        table = spark.read.parquet(locations[name])
        counts[name] = table.count()
        if f"{name}_csv" in locations:
            counts[f"{name}_csv"] = files.csv_read_back(spark, locations[f"{name}_csv"], table.schema).count()
    return counts


def retrain_with_uploads(spark: SparkSession, data_dir: str, locations: Mapping[str, str] | None = None) -> DataFrame:
    """Train on the manifest, then again with the uploaded passengers added, at the same locations.

    Without ``locations`` a new folder in the shared work folder holds the outputs.
    """
    if locations is None:
        root = work_dir(spark, "retrain_with_uploads")
        locations = {name: f"{root}/{name}" for name in LOCATIONS}
    manifest = read_table(spark, data_dir, "manifest").select(*PASSENGER_COLUMNS)
    retrain(manifest, locations)
    first = rows_at(spark, locations)
    uploads = work_dir(spark, "accepted_uploads")
    try:
        accepted, _ = ingest.ingest_uploads(read_table(spark, data_dir, "manifest_lines"), uploads)
        retrain(manifest.unionByName(accepted.select(*PASSENGER_COLUMNS)), locations)
    finally:
        discard(spark, uploads)
    second = rows_at(spark, locations)
    return spark.createDataFrame([(name, locations[name], first[name], second[name]) for name in LOCATIONS],
                                 "output_name string, location string, rows_first bigint, rows_second bigint")


# Equivalent SQL (DuckDB) for the rows at each location after both runs.
_PEOPLE = ", ".join(PASSENGER_COLUMNS)
RETRAINED_ROWS_SQL = ingest.PARSED_UPLOADS_SQL + f"""
, people AS (
  SELECT 1 AS run, {_PEOPLE} FROM manifest
  UNION ALL SELECT 2, {_PEOPLE} FROM manifest
  UNION ALL SELECT 2, {_PEOPLE} FROM parsed WHERE reason IS NULL),
acc AS (SELECT * FROM people WHERE Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL),
rep AS (SELECT h.run FROM acc h LEFT JOIN people p ON p.run = h.run AND p.PassengerId = h.PassengerId
        WHERE {survival.KEY_FRACTION_SQL.format(key="h.PassengerId")} >= 0.8),
n AS (SELECT (SELECT count(*) FROM acc WHERE run = 1) AS a1, (SELECT count(*) FROM acc WHERE run = 2) AS a2,
             (SELECT count(*) FROM rep WHERE run = 1) AS r1, (SELECT count(*) FROM rep WHERE run = 2) AS r2)
SELECT 'training' AS output_name, a1 AS rows_first, a2 AS rows_second FROM n
UNION ALL SELECT 'readable', a1, a2 FROM n UNION ALL SELECT 'readable_csv', a1, a2 FROM n
UNION ALL SELECT 'predictions', r1, r2 FROM n UNION ALL SELECT 'predictions_csv', r1, r2 FROM n
UNION ALL SELECT 'model', NULL, NULL
"""
