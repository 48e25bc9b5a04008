"""A survival model that also knows how a passenger's companions on the same ticket fared."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.split import key_fraction
from ..operators.evaluate import tie_aware_auc
from ..operators.learn import fit_logistic, margin, sigmoid
from ..session import work_dir
from ..sources.models import save_model
from ..sources.tables import read_table
from ..spec import PASSENGER
from . import survival

log = logging.getLogger(__name__)

#: Rate for passengers without companions. A rate taken from the data would carry their own label.
UNKNOWN_RATE = 0.5


def with_companions(rows: DataFrame) -> DataFrame:
    """Add ``companions`` and ``companion_rate``: training rows of the same ticket and other passengers.

    ``rows`` has ``PassengerId``, ``Ticket``, ``label`` and ``held_out``. Each
    ticket's sums less the passenger's own give both numbers, so no row meets
    its companions and no label enters its own rate.
    """
    own = rows.where("NOT held_out AND Ticket IS NOT NULL").groupBy("Ticket", "PassengerId").agg(
        F.count("*").alias("__own"), F.count_if(F.col("label") == 1).alias("__own_positive"))
    tickets = own.groupBy("Ticket").agg(F.sum("__own").alias("__all"), F.sum("__own_positive").alias("__positive"))
    less = lambda a, b: F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    joined = rows.join(tickets, "Ticket", "left").join(own, ["Ticket", "PassengerId"], "left")
    return (joined.withColumn("companions", less("__all", "__own"))
            .withColumn("companion_rate", F.when(F.col("companions") > 0, less("__positive", "__own_positive") / F.col("companions")))
            .drop("__all", "__positive", "__own", "__own_positive"))


def companion_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability of every passenger by a model with the companions' survival rate as ninth feature.

    The model is saved; the held-out AUC with and without the new feature is logged.
    """
    prep = survival.preprocess(read_table(spark, data_dir, "manifest"))
    held_out = key_fraction(PASSENGER.key, survival.SEED) >= 1.0 - survival.TEST_SIZE
    known = with_companions(prep.rows.select("PassengerId", "Ticket", "features", "label", held_out.alias("held_out")))
    nine = VectorAssembler(inputCols=["features", "__rate"], outputCol="with_companions")
    rows = nine.transform(known.withColumn("__rate", F.coalesce("companion_rate", F.lit(UNKNOWN_RATE)))).persist(
        StorageLevel.MEMORY_AND_DISK)
    out = work_dir(spark, "companion_survival_model")
    try:
        training = rows.where("NOT held_out AND label IS NOT NULL")
        margins = {}
        for features in ("features", "with_companions"):
            model = fit_logistic(training, features, max_iter=100)
            margins[features] = margin(vector_to_array(features), model.intercept, model.coefficients.toArray())
        save_model(PipelineModel(stages=[*prep.model.stages, nine, model]), f"{out}/model")
        both = F.array(*[F.struct(F.lit(name).alias("inputs"), m.alias("margin")) for name, m in margins.items()])
        aucs = tie_aware_auc(rows.where("held_out").select("label", F.inline(both)), "margin", "label", ["inputs"])
        log.info("held-out ROC AUC: %s; model in %s/model", {r["inputs"]: r["auc"] for r in aucs.collect()}, out)
        rows.select("PassengerId", "held_out", "companions", "companion_rate",
                    sigmoid(margins["with_companions"]).alias("p")).write.parquet(f"{out}/scores")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/scores")


# Equivalent SQL (DuckDB) for the companions: every row meets the training rows of its ticket.
COMPANIONS_SQL = survival.PREPROCESSED_SQL + """
, r AS (SELECT PassengerId, Ticket, Survived, u >= 0.8 AS held_out, row_number() OVER () AS id
        FROM d WHERE Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL)
SELECT any_value(r.PassengerId) AS PassengerId, any_value(r.held_out) AS held_out, count(c.id) AS companions,
       avg(c.Survived) AS companion_rate
FROM r LEFT JOIN r c ON c.Ticket = r.Ticket AND c.PassengerId <> r.PassengerId AND NOT c.held_out
GROUP BY r.id
"""
