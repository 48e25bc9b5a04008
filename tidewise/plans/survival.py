"""The survival model's jobs: preprocessing, training, scoring and the held-out report.

Each job takes a session and the folder of input tables and returns a
DataFrame; files it writes go to a fresh folder below the shared checkpoint
folder.  The model is built in two batch stages:

* preprocessing: mean fills for Age and Fare (null and NaN), Embarked null to
  'S', the title from the name, frequency indexes for Sex, Embarked and Title,
  and the eight-input feature vector; rows missing Pclass, SibSp or Parch are
  set aside as rejected;
* training: a keyed 80/20 split, MLlib logistic regression on the training
  side (10 iterations, no penalty), held-out scoring, ROC AUC on the held-out
  scores, and the report that joins scores back to the raw rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import cast_label
from ..functions.split import key_fraction
from ..functions.text import vector_to_text
from ..operators.evaluate import tie_aware_auc
from ..operators.features import reject_missing
from ..operators.joins import join_back, prediction_report
from ..operators.learn import fit_logistic, positive_probability
from ..operators.pipeline import filled_name, fit_preprocessing
from ..session import work_dir
from ..sources.models import load_model, save_model
from ..sources.tables import read_table
from ..spec import PASSENGER, PASSENGER_COLUMNS, FeatureSpec

log = logging.getLogger(__name__)

SEED = 42
TEST_SIZE = 0.2


@dataclass
class Preprocessed:
    """A fitted preprocessing model and its output on the accepted rows."""

    model: PipelineModel
    rows: DataFrame
    rejected: DataFrame
    spec: FeatureSpec


def preprocess(df: DataFrame, spec: FeatureSpec = PASSENGER,
               fit_rows: DataFrame | None = None) -> Preprocessed:
    """Fit fills and dictionaries (on ``fit_rows``, all rows by default) and apply them.

    ``rows`` keeps every input column and adds the filled values, the indexes,
    the ``features`` vector and the double ``label``.
    """
    accepted, rejected = reject_missing(df, spec.required_present)
    model = fit_preprocessing(df, spec, fit_rows)
    rows = model.transform(accepted)
    if spec.target:
        rows = rows.withColumn("label", cast_label(spec.target))
    return Preprocessed(model, rows, rejected, spec)


def readable_columns(spec: FeatureSpec) -> list:
    """The model inputs as plain columns named as in the model, filled values included."""
    return [F.col(f"`{filled_name(spec, f)}`").alias(f) for f in spec.features]


def preprocessed_table(p: Preprocessed) -> DataFrame:
    """Training and readable columns side by side, one row per accepted row."""
    spec = p.spec
    return p.rows.select(F.col(spec.key), "features", F.col("label"), F.col(spec.target), *readable_columns(spec))


def readable_output(p: Preprocessed) -> DataFrame:
    spec = p.spec
    return p.rows.select(F.col(spec.key), F.col(spec.target), *readable_columns(spec))


def write_preprocessed(p: Preprocessed, out: str) -> dict[str, str]:
    """Write the preprocessed, training, readable and rejected tables as Parquet, each overwritten whole.

    The features are worked out once, for the first table; training and
    readable table are columns of it.
    """
    spark, spec = p.rows.sparkSession, p.spec
    paths = {name: f"{out}/{name}" for name in ("preprocessed", "training", "readable", "rejected")}
    preprocessed_table(p).write.mode("overwrite").parquet(paths["preprocessed"])
    done = spark.read.parquet(paths["preprocessed"])
    done.select(spec.key, "features", "label").write.mode("overwrite").parquet(paths["training"])
    done.select(spec.key, spec.target, *spec.features).write.mode("overwrite").parquet(paths["readable"])
    p.rejected.write.mode("overwrite").parquet(paths["rejected"])
    return paths


@dataclass
class Trained:
    """A fitted survival model with its held-out scores."""

    prep: Preprocessed
    classifier: LogisticRegressionModel
    model: PipelineModel
    train: DataFrame
    held_out: DataFrame


def train(p: Preprocessed, seed: int = SEED, test_size: float = TEST_SIZE,
          max_iter: int = 10) -> Trained:
    """Keyed split, fit on the training side, score the held-out side.

    Training rows without a label are left out of the fit; held-out rows are
    all scored.

    ``held_out`` carries every preprocessed column plus ``rawPrediction``,
    ``probability``, ``prediction`` and ``p`` (the survival probability).
    """
    u = key_fraction(p.spec.key, seed)
    train_rows = p.rows.where((u < 1.0 - test_size) & F.col("label").isNotNull())
    held = p.rows.where(u >= 1.0 - test_size)
    classifier = fit_logistic(train_rows, max_iter=max_iter)
    scored = classifier.transform(held).withColumn("p", positive_probability())
    model = PipelineModel(stages=list(p.model.stages) + [classifier])
    return Trained(p, classifier, model, train_rows, scored)


def report(t: Trained, raw: DataFrame, raw_cols=PASSENGER_COLUMNS) -> DataFrame:
    """Held-out predictions joined back to the raw rows: raw columns, prediction, probability text."""
    key = t.prep.spec.key
    scored = t.held_out.select(key, "prediction",
                               vector_to_text("probability").alias("probability_text"))
    return prediction_report(join_back(scored, raw, key), raw_cols)


def held_out_auc(t: Trained) -> float | None:
    """Exact, tie-aware held-out ROC AUC of the raw margin, taken before any join.

    The margin orders rows as the probability does but without the ties that
    appear where the probability rounds to 0 or 1.
    """
    scores = t.held_out.withColumn("__margin", vector_to_array("rawPrediction")[1])
    row = tie_aware_auc(scores, "__margin", "label").first()
    return row["auc"]


def write_report(t: Trained, raw: DataFrame, path: str) -> DataFrame:
    """Log the held-out ROC AUC and write the held-out report; both use one scoring of the rows."""
    scored = t.held_out.select(t.prep.spec.key, "label", "p", "prediction", "probability",
                               "rawPrediction").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        once = replace(t, held_out=scored)
        log.info("held-out ROC AUC: %s", held_out_auc(once))
        report(once, raw).write.mode("overwrite").parquet(path)
    finally:
        scored.unpersist()
    return raw.sparkSession.read.parquet(path)


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def manifest_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the manifest, writing the training, readable and rejected tables."""
    paths = write_preprocessed(preprocess(_manifest(spark, data_dir)), work_dir(spark, "manifest_preprocess"))
    return spark.read.parquet(paths["preprocessed"]).withColumn("features", vector_to_array("features"))


def readable_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, uncast target and the eight model inputs of every accepted manifest row."""
    return readable_output(preprocess(_manifest(spark, data_dir)))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, feature array and double label of every accepted manifest row."""
    p = preprocess(_manifest(spark, data_dir))
    return p.rows.select(p.spec.key, vector_to_array("features").alias("features"), "label")


def manifest_preprocess_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess with fills and dictionaries fitted on the training side only."""
    manifest = _manifest(spark, data_dir)
    fit_rows = manifest.where(key_fraction(PASSENGER.key, SEED) < 1.0 - TEST_SIZE)
    p = preprocess(manifest, fit_rows=fit_rows)
    return p.rows.select(
        PASSENGER.key, (key_fraction(PASSENGER.key, SEED) >= 1.0 - TEST_SIZE).alias("held_out"),
        vector_to_array("features").alias("features"), "label")


def survival_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model, write the held-out report and log its ROC AUC.

    The returned rows are read back from the written report, so collecting them
    does not refit the model.
    """
    manifest = _manifest(spark, data_dir)
    t = train(preprocess(manifest))
    out = work_dir(spark, "survival_train_report")
    save_model(t.model, f"{out}/model")
    return write_report(t, manifest, f"{out}/report")


def held_out_positive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out passengers predicted to survive (p > 0.5), with their raw name and p."""
    manifest = _manifest(spark, data_dir)
    t = train(preprocess(manifest))
    positives = t.held_out.where(F.col("prediction") == 1.0).select(PASSENGER.key, "p")
    return join_back(positives, manifest.select(PASSENGER.key, "Name"), PASSENGER.key) \
        .select(PASSENGER.key, "Name", "p")


def fit_logistic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and the eight weights of the survival model, on the original feature scale."""
    from ..operators.learn import coefficient_table

    t = train(preprocess(_manifest(spark, data_dir)))
    return coefficient_table(spark, t.classifier, PASSENGER.features)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the whole model, load it back and score the raw rows (target removed) with both."""
    manifest = _manifest(spark, data_dir)
    t = train(preprocess(manifest))
    path = f"{work_dir(spark, 'model_save_reload')}/model"
    save_model(t.model, path)
    loaded = load_model(path)
    accepted, _ = reject_missing(manifest.drop(PASSENGER.target), PASSENGER.required_present)
    after = loaded.transform(accepted).select(*[F.col(f"`{c}`") for c in accepted.columns],
                                               positive_probability().alias("p_after"))
    return t.model.transform(after).select(PASSENGER.key, positive_probability().alias("p_before"),
                                           "p_after")


# Equivalent SQL (DuckDB).  The fold of the key into [0, 1) for the keyed split.
KEY_FRACTION_SQL = ("CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE)"
                    " / 4294967296.0")


def preprocessed_sql(fit_where: str = "TRUE") -> str:
    """The preprocessed manifest, fills and dictionaries fitted on rows matching ``fit_where``.

    Also returns ``dict`` (column, value, n, idx) and ``k`` (column, K) as
    named subqueries for reuse, and ``u``, the key fraction of each row.
    """
    u = KEY_FRACTION_SQL.format(key="PassengerId")
    return rf"""
WITH d AS (
  SELECT *, coalesce(Embarked, 'S') AS emb, regexp_extract(Name, '([A-Za-z]+)\.', 1) AS title,
         {u} AS u
  FROM manifest),
f AS (SELECT * FROM d WHERE {fit_where}),
means AS (
  SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean,
         avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS fare_mean FROM f),
counts AS (
  SELECT 'Sex' AS col, Sex AS value, count(*) AS n FROM f WHERE Sex IS NOT NULL GROUP BY Sex
  UNION ALL SELECT 'Embarked', emb, count(*) FROM f GROUP BY emb
  UNION ALL SELECT 'Title', title, count(*) FROM f WHERE title IS NOT NULL GROUP BY title),
dict AS (
  SELECT col, value, n,
         CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx
  FROM counts),
k AS (SELECT col, CAST(count(*) AS DOUBLE) AS k FROM dict GROUP BY col),
p AS (
  SELECT d.PassengerId, d.Survived, d.Pclass, d.SibSp, d.Parch, d.VoyageId, d.u, d.Name,
         coalesce(ds.idx, (SELECT k FROM k WHERE col = 'Sex')) AS Sex_Index,
         CASE WHEN d.Age IS NULL OR isnan(d.Age) THEN means.age_mean ELSE d.Age END AS Age,
         CASE WHEN d.Fare IS NULL OR isnan(d.Fare) THEN means.fare_mean ELSE d.Fare END AS Fare,
         coalesce(de.idx, (SELECT k FROM k WHERE col = 'Embarked')) AS Embarked_Index,
         coalesce(dt.idx, (SELECT k FROM k WHERE col = 'Title')) AS Title_Index
  FROM d CROSS JOIN means
  LEFT JOIN dict ds ON ds.col = 'Sex' AND ds.value = d.Sex
  LEFT JOIN dict de ON de.col = 'Embarked' AND de.value = d.emb
  LEFT JOIN dict dt ON dt.col = 'Title' AND dt.value = d.title
  WHERE d.Pclass IS NOT NULL AND d.SibSp IS NOT NULL AND d.Parch IS NOT NULL),
pre AS (
  SELECT PassengerId,
         [CAST(Pclass AS DOUBLE), Sex_Index, Age, CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE), Fare,
          Embarked_Index, Title_Index] AS features,
         CAST(Survived AS DOUBLE) AS label, Survived, Pclass, Sex_Index, Age, SibSp, Parch, Fare,
         Embarked_Index, Title_Index, VoyageId, u
  FROM p)
"""


PREPROCESSED_SQL = preprocessed_sql()
MANIFEST_PREPROCESS_SQL = PREPROCESSED_SQL + (
    "SELECT PassengerId, features, label, Survived, Pclass, Sex_Index, Age, SibSp, Parch, Fare, "
    "Embarked_Index, Title_Index FROM pre")
READABLE_TABLE_SQL = PREPROCESSED_SQL + (
    "SELECT PassengerId, Survived, Pclass, Sex_Index, Age, SibSp, Parch, Fare, Embarked_Index, "
    "Title_Index FROM pre")
TRAINING_TABLE_SQL = PREPROCESSED_SQL + "SELECT PassengerId, features, label FROM pre"
MANIFEST_PREPROCESS_FIT_ON_TRAIN_SQL = preprocessed_sql("u < 0.8") + (
    "SELECT PassengerId, u >= 0.8 AS held_out, features, label FROM pre")


def vector_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A probability pair and a mostly empty feature vector of every passenger of known age, as report text.

    ``prob_text`` holds ``[1-q,q]`` for q = Age / 1000; ``feat_text`` the eight
    model inputs with only Pclass, Age, SibSp and Parch filled.
    """
    q, zero = F.col("Age") / 1000, F.lit(0.0)
    given = lambda c: F.coalesce(F.col(c).cast("double"), zero)
    inputs = F.array(given("Pclass"), zero, given("Age"), given("SibSp"), given("Parch"), zero, zero, zero)
    return _manifest(spark, data_dir).where(F.col("Age").isNotNull()).select(
        PASSENGER.key, vector_to_text(array_to_vector(F.array(1 - q, q))).alias("prob_text"),
        vector_to_text(array_to_vector(inputs)).alias("feat_text"))
