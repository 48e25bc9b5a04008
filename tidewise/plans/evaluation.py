"""Scoring with a given survival model and evaluating held-out scores.

The given model's weights (intercept, then Pclass, Sex_Index, Age, SibSp,
Parch, Fare, Embarked_Index, Title_Index) score the preprocessed manifest with
plain column arithmetic; the held-out side of the keyed split is then
evaluated by ROC AUC (exact and binned), confusion counts, log loss,
calibration bands and per-sailing AUC.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.split import key_fraction
from ..functions.text import array_to_text
from ..operators import evaluate, learn
from ..operators.grouped_logistic import fit_per_group, score_per_group
from ..operators.joins import join_back
from ..sources.tables import read_table
from ..spec import PASSENGER, PASSENGER_COLUMNS
from . import survival

# A given survival model: intercept and weights in feature order.
GIVEN_INTERCEPT = 0.953922161934
GIVEN_WEIGHTS = (-0.715682424338, 2.50100601369, -0.0366990349997, -0.444547609888,
                 -0.170113675411, 0.00927932876993, 0.145346217314, 0.235720176726)


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def given_model_scores(manifest: DataFrame) -> DataFrame:
    """Every accepted manifest row scored with the given model.

    Keeps the raw columns (VoyageId included) and adds ``features`` (array),
    ``label``, ``margin``, ``raw``, ``probability``, ``p`` and ``prediction``.
    """
    rows = survival.preprocess(manifest).rows.withColumn("features", vector_to_array("features"))
    return learn.score_fixed(rows, GIVEN_INTERCEPT, GIVEN_WEIGHTS)


def held_out_scores(manifest: DataFrame) -> DataFrame:
    """The held-out side (u >= 0.8) of :func:`given_model_scores`; repeats counted."""
    held = key_fraction(PASSENGER.key, survival.SEED) >= 1.0 - survival.TEST_SIZE
    return given_model_scores(manifest).where(held)


def score_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, raw scores, probability pair and class of every training-table row."""
    scored = given_model_scores(_manifest(spark, data_dir))
    return scored.select("PassengerId", "margin", "raw", "probability", "prediction")


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware held-out ROC AUC with the class counts."""
    return evaluate.tie_aware_auc(held_out_scores(_manifest(spark, data_dir)), "p", "label") \
        .select("auc", "positives", "negatives")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC from a curve of about a thousand score bins."""
    scores = held_out_scores(_manifest(spark, data_dir)).select("p", "label")
    return evaluate.binned_auc(spark, scores, "p", "label", num_bins=1000)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of held-out rows at p > 0.5."""
    return evaluate.confusion_metrics(held_out_scores(_manifest(spark, data_dir)), "p", "label")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out negative log-likelihood, natural log."""
    return evaluate.log_loss(held_out_scores(_manifest(spark, data_dir)), "p", "label")


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed survival in ten probability bands."""
    return evaluate.calibration_bands(held_out_scores(_manifest(spark, data_dir)), "p", "label")


def survival_cutoff_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of held-out predictions at every possible cut-off, and the best one."""
    return evaluate.cutoff_table(held_out_scores(_manifest(spark, data_dir)), "p", "label")


def per_voyage_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out ROC AUC per sailing, each row keeping its own VoyageId.

    The hot sailing's scores spread over many tasks by score range.
    """
    scores = held_out_scores(_manifest(spark, data_dir))
    out = evaluate.tie_aware_auc(scores, "p", "label", ["VoyageId"])
    return out.select("VoyageId", "rows", "positives", "negatives", "auc")


def join_back_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores joined back to every raw manifest row of the same PassengerId."""
    manifest = _manifest(spark, data_dir)
    scored = held_out_scores(manifest).select("PassengerId", "p")
    raw = manifest.select("PassengerId", "Name", "Age", "Fare")
    return join_back(scored, raw, "PassengerId").select("PassengerId", "p", "Name", "Age", "Fare")


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported report: twelve raw columns, then prediction and probability text."""
    manifest = _manifest(spark, data_dir)
    scored = held_out_scores(manifest).select(
        "PassengerId", "prediction", array_to_text("probability").alias("probability"))
    joined = join_back(scored, manifest.select(*PASSENGER_COLUMNS), "PassengerId")
    return joined.select(*PASSENGER_COLUMNS, "prediction", "probability")


def one_feature_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the sex index alone, solved exactly.

    With one binary input the maximum-likelihood fit is closed-form: the
    intercept is the log-odds of survival in the more frequent group (x = 0)
    and the weight is the difference of the two groups' log-odds.  The group
    counts and rates come from one grouped aggregate over the training side;
    when a rate is 0 or 1 no finite optimum exists and the weights are null.
    """
    m = _manifest(spark, data_dir)
    rows = m.where(F.col("Sex").isin("male", "female")
                   & (key_fraction(PASSENGER.key, survival.SEED) < 1.0 - survival.TEST_SIZE))
    groups = {r["Sex"]: r for r in rows.groupBy("Sex").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("Survived").cast("double")).alias("rate")).collect()}
    ordered = sorted(groups, key=lambda s: (-groups[s]["n"], s))
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("weight", T.DoubleType()),
                           T.StructField("group_rows", T.LongType())])
    if len(ordered) < 2:
        n0 = groups[ordered[0]]["n"] if ordered else 0
        return spark.createDataFrame([("intercept", None, n0), ("sex", None, 0)], schema)
    base, other = ordered
    b0, b1 = learn.log_odds(groups[base]["rate"]), learn.log_odds(groups[other]["rate"])
    weights = (b0, b1 - b0) if b0 is not None and b1 is not None else (None, None)
    return spark.createDataFrame(
        [("intercept", weights[0], int(groups[base]["n"])),
         ("sex", weights[1], int(groups[other]["n"]))], schema)


def per_voyage_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One survival model per sailing, each scoring its own sailing's held-out passengers.

    Models are fitted on the training side of the keyed split by distributed
    Newton steps. They are drawn to the model of all sailings, which a sailing
    with few passengers stays near and one without training rows uses.
    Returns ``VoyageId, PassengerId, label, p`` for held-out rows.
    """
    overall = survival.train(survival.preprocess(_manifest(spark, data_dir)))
    width = len(PASSENGER.features)
    training = overall.train.select("VoyageId", "label", vector_to_array("features").alias("features"))
    spread = training.select(*[F.stddev(F.col("features")[i]) for i in range(width)]).first()
    scale = [s or 1.0 for s in spread]
    weights = overall.classifier.coefficients.toArray()
    prior = [overall.classifier.intercept, *(w * s for w, s in zip(weights, scale))]
    scaled = F.array(*[F.col("features")[i] / s for i, s in enumerate(scale)])
    models = fit_per_group(training.withColumn("features", scaled), "VoyageId", prior=prior)
    held = overall.held_out.select("VoyageId", "PassengerId", "label", vector_to_array("features").alias("features"))
    return score_per_group(held.withColumn("features", scaled), models, "VoyageId", default=prior).select(
        "VoyageId", "PassengerId", "label", "p")


# Equivalent SQL (DuckDB) for the given-model jobs, on the preprocessed manifest.
def _given_margin_sql() -> str:
    terms = f"CAST({GIVEN_INTERCEPT!r} AS DOUBLE)"
    for i, w in enumerate(GIVEN_WEIGHTS):
        terms = f"({terms} + features[{i + 1}] * CAST({w!r} AS DOUBLE))"
    return terms


SCORED_SQL = survival.PREPROCESSED_SQL + f""",
scored AS (SELECT *, {_given_margin_sql()} AS margin FROM pre),
sp AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS p FROM scored),
held AS (SELECT * FROM sp WHERE u >= 0.8)
"""
SCORE_FIXED_MODEL_SQL = SCORED_SQL + """
SELECT PassengerId, margin, [-margin, margin] AS raw, [1.0 - p, p] AS probability,
       CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM sp
"""
_RANKED = """
, ranked AS (
  SELECT label, VoyageId,
         (rank() OVER (PARTITION BY {part} ORDER BY p)
          + count(*) OVER (PARTITION BY {part} ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         ) / 2.0 AS r
  FROM held)
"""
ROC_AUC_EXACT_SQL = SCORED_SQL + _RANKED.format(part="1") + """
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives
FROM (SELECT sum(CASE WHEN label = 1.0 THEN r END) AS rsum,
             count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
      FROM ranked)
"""
PER_VOYAGE_AUC_SQL = SCORED_SQL + _RANKED.format(part="VoyageId") + """
SELECT VoyageId, CAST(n AS BIGINT) AS rows, CAST(pos AS BIGINT) AS positives,
       CAST(neg AS BIGINT) AS negatives,
       CASE WHEN pos > 0 AND neg > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
FROM (SELECT VoyageId, count(*) AS n, sum(CASE WHEN label = 1.0 THEN r END) AS rsum,
             count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
      FROM ranked GROUP BY VoyageId)
"""
CLASSIFICATION_METRICS_SQL = SCORED_SQL + """
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM (SELECT count(*) FILTER (WHERE p > 0.5 AND label = 1.0) AS tp,
             count(*) FILTER (WHERE p > 0.5 AND label <> 1.0) AS fp,
             count(*) FILTER (WHERE p <= 0.5 AND label = 1.0) AS fn,
             count(*) FILTER (WHERE p <= 0.5 AND label <> 1.0) AS tn FROM held)
"""
SURVIVAL_CUTOFF_CHOICE_SQL = SCORED_SQL + """
, cuts AS (SELECT p AS cutoff FROM held UNION SELECT 0.0),
tried AS (
  SELECT cutoff, count(held.p) AS predicted, count(held.p) FILTER (WHERE label = 1.0) AS tp,
         (SELECT count(*) FROM held WHERE label = 1.0) AS pos
  FROM cuts LEFT JOIN held ON held.p > cutoff GROUP BY cutoff)
SELECT cutoff, predicted, tp, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN pos > 0 THEN tp / pos END AS recall,
       pos > 0 AND row_number() OVER (ORDER BY 2 * tp / nullif(predicted + pos, 0) DESC NULLS LAST, cutoff) = 1 AS chosen
FROM tried
"""
LOG_LOSS_SQL = SCORED_SQL + """
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
FROM held
"""
CALIBRATION_BY_DECILE_SQL = SCORED_SQL + """
SELECT CAST(least(floor(p * 10), 9) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS rows,
       avg(p) AS mean_p, avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS observed
FROM held GROUP BY 1
"""
JOIN_BACK_SQL = SCORED_SQL + """
SELECT h.PassengerId, h.p, m.Name, m.Age, m.Fare
FROM held h LEFT JOIN manifest m ON h.PassengerId = m.PassengerId
"""
ONE_FEATURE_LOGISTIC_SQL = """
WITH t AS (
  SELECT Sex, Survived FROM manifest
  WHERE Sex IN ('male', 'female')
    AND CAST(('0x' || substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE)
        / 4294967296.0 < 0.8),
g AS (SELECT Sex, count(*) AS n, avg(CAST(Survived AS DOUBLE)) AS r FROM t GROUP BY Sex),
o AS (SELECT *, row_number() OVER (ORDER BY n DESC, Sex) - 1 AS x FROM g),
w AS (SELECT max(CASE WHEN x = 0 THEN r END) AS r0, max(CASE WHEN x = 1 THEN r END) AS r1,
             max(CASE WHEN x = 0 THEN n END) AS n0, max(CASE WHEN x = 1 THEN n END) AS n1 FROM o),
v AS (SELECT *, r0 > 0 AND r0 < 1 AND r1 > 0 AND r1 < 1 AS ok FROM w)
SELECT 'intercept' AS term, CASE WHEN ok THEN ln(r0 / (1 - r0)) END AS weight,
       CAST(n0 AS BIGINT) AS group_rows FROM v
UNION ALL
SELECT 'sex', CASE WHEN ok THEN ln(r1 / (1 - r1)) - ln(r0 / (1 - r0)) END, CAST(n1 AS BIGINT) FROM v
"""
