"""From raw documents to a mixed, tokenised training corpus.

STAGES are applied in order; each takes the documents that the one before has
kept, written as Parquet and read again. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm import decontaminate, language_id, mixing, simhash, token_store
from tidewise.llm.queries import END_ID, TOKENIZER
from tidewise.session import work_dir
from tidewise.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts that are null or have no letter go."""
    return language_id.drop_undetermined(docs, language_id.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares; a document taken twice is there twice."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token ids; return where each document lies in them."""
    path = work_dir(spark, "corpus-tokens")
    token_store.write_tokens(docs, path, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                                       F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
