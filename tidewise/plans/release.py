"""Put a retrained survival model into use only if it ranks passengers better than the one before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import cast_label
from ..functions.split import key_fraction
from ..operators.evaluate import tie_aware_auc
from ..operators.features import reject_missing
from ..operators.pipeline import fit_preprocessing, weighted_inputs
from ..session import discard, work_dir
from ..sources import releases
from ..sources.models import load_model, save_model
from ..sources.tables import read_table
from ..spec import PASSENGER, PASSENGER_COLUMNS
from . import evaluation, ingest, survival


def add_model(root: str, model: PipelineModel) -> str:
    """Save a model, fills and dictionaries included, below ``root``; return its name. It is not in use yet."""
    name = releases.new_run()
    save_model(model, f"{releases.run_folder(root, name)}/model")
    return name


def model_in_use(spark: SparkSession, root: str) -> PipelineModel:
    return load_model(f"{releases.published_folder(spark, root)}/model")


def release_if_better(root: str, candidate: str, held_out: DataFrame) -> DataFrame:
    """Compare a saved candidate with the model in use and put it into use only if its AUC is greater.

    Both models add ``margin`` to the raw rows of ``held_out``, each with its
    own fills and dictionaries. Returns ``model, rows, auc, released``.
    """
    spark = held_out.sparkSession
    rows, _ = reject_missing(held_out, PASSENGER.required_present)
    models = {"current": model_in_use(spark, root), "candidate": load_model(f"{releases.run_folder(root, candidate)}/model")}
    scored = [model.transform(rows).select(F.lit(name).alias("model"), "margin", cast_label(PASSENGER.target).alias("label"))
              for name, model in models.items()]
    found = {r["model"]: r for r in tie_aware_auc(scored[0].unionByName(scored[1]), "margin", "label", ["model"]).collect()}
    auc = {name: found[name]["auc"] if name in found else None for name in models}
    better = None not in auc.values() and auc["candidate"] > auc["current"]
    if better:
        releases.publish(spark, root, candidate)
    return spark.createDataFrame(
        [(name, found[name]["rows"] if name in found else 0, auc[name], better == (name == "candidate")) for name in models],
        "model string, rows bigint, auc double, released boolean")


def model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the given survival model with uploaded passengers and release the better of both."""
    manifest = read_table(spark, data_dir, "manifest").select(*PASSENGER_COLUMNS)
    root, uploads = work_dir(spark, "model_release"), work_dir(spark, "accepted_uploads")
    given = weighted_inputs(PASSENGER, evaluation.GIVEN_INTERCEPT, evaluation.GIVEN_WEIGHTS)
    current = PipelineModel(stages=[*fit_preprocessing(manifest, PASSENGER).stages, given])
    releases.publish(spark, root, add_model(root, current))
    try:
        accepted, _ = ingest.ingest_uploads(read_table(spark, data_dir, "manifest_lines"), uploads)
        everyone = manifest.unionByName(accepted.select(*PASSENGER_COLUMNS))
        prep = survival.preprocess(everyone)
        classifier = survival.train(prep, max_iter=100).classifier
        fitted = weighted_inputs(PASSENGER, classifier.intercept, classifier.coefficients.toArray())
        candidate = add_model(root, PipelineModel(stages=[*prep.model.stages, fitted]))
        held_out = everyone.where(key_fraction(PASSENGER.key, survival.SEED) >= 1.0 - survival.TEST_SIZE)
        return release_if_better(root, candidate, held_out)
    finally:
        discard(spark, uploads)
