"""Jobs over the corpus tables: each a function of ``(spark, data_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm import (byte_tokens, cotraining, decontaminate, html_text, language_id, line_dedup, mixing,
                          passages, quality_rules, simhash, source_divergence, token_alignment, token_store)
from tidewise.session import work_dir
from tidewise.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    ``held_out`` marks the third that the model never saw. Adds to ``doc_id``:
    ``held_out``, ``lang_pred``, ``score``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items they are from."""
    found = decontaminate.find_passages(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    plan = mixing.schedule(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.size("finish") * F.col("size")).alias("taken"))


def token_blocks(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read them back, and return place, length and checksum of each."""
    path = work_dir(spark, "token-blocks")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, f"{folder}/{TOKENIZER}", END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                                       F.crc32("ids").alias("ids_crc32"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with earlier ones."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that documents share with earlier ones, small changes included."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the certified rules keep it."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good (labelled of quality and not toxic), for every document."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double").alias("label"))
    return cotraining.score_quality(read_table(spark, data_dir, "documents"), labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def token_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level and sentencepiece tokens of every document line up, with a hash of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(read_table(spark, data_dir, "documents"), f"{folder}/{TOKENIZER}",
                                  f"{folder}/{PIECE_MODEL}")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def byte_token_hashes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by the ranks of a many-language vocabulary, decode it, and hash ids and bytes."""
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    tokens = byte_tokens.encode(read_table(spark, data_dir, "documents"), rank_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_tokens.decode(tokens, rank_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of a language's sources lies apart, and the terms each source favours."""
    return source_divergence.divergence(read_table(spark, data_dir, "documents"))
