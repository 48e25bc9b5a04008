"""The same classifier on another table: document quality from length, language and source.

Nothing here is specific to passengers: a :class:`FeatureSpec` names the key,
target, categoricals and inputs, and the shared preprocessing, keyed split
and MLlib fit do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..spec import FeatureSpec
from . import survival

DOCUMENT = FeatureSpec(
    key="doc_id",
    target="quality",
    mean_fills=("log_chars",),
    categoricals=("lang", "source"),
    features=("log_chars", "lang_Index", "source_Index"),
)


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents inner-joined to their labels, with the length feature ln(1 + n_chars).

    Both sides are projected to the few columns used before the join, so the
    document text is never read.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return docs.join(labels, "doc_id", "inner").withColumn(
        "log_chars", F.log1p(F.col("n_chars").cast("double")))


def document_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out documents with their label and predicted probability of quality.

    A missing length gets the mean length; rows without a label are scored
    but not trained on.
    """
    p = survival.preprocess(labelled_documents(spark, data_dir), DOCUMENT)
    t = survival.train(p)
    return t.held_out.select("doc_id", "label", "p")
