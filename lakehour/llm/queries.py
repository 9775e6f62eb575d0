"""The text operators applied to whole tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehour.llm import (
    alignment,
    compression,
    decontaminate,
    exact_copies,
    language_model,
    licenses,
    mixing,
    passages,
    quality_model,
    secrets,
    simhash,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def remainder(parts: int) -> Column:
    """CRC-32 of the document id as text, modulo ``parts``: a fixed split of the documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _classified(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(remainder(4) != 2)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that documents share, each linked to one document that holds it."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are, or carry a line that is, the text of a known licence."""
    return licenses.license_matches(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_components(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    model = toxicity.train_on(documents, _training_labels(spark, folder))
    return _classified(documents, toxicity.toxicity("text", model), 0.3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    trees = quality_model.train_on(documents, _training_labels(spark, folder))
    return _classified(documents, quality_model.quality("text", trees), 0.7)


def compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document."""
    return compression.judge_compression(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands when all sources are interleaved."""
    return mixing.interleave(table(spark, folder, "documents").select("doc_id", "source"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, by a model of all but the held-out seventh."""
    held_out = F.coalesce(remainder(7) == 2, F.lit(False))
    return language_model.score_texts(table(spark, folder, "documents"), ~held_out)


def secret_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    documents = table(spark, folder, "documents")
    spans = secrets.secret_spans(F.col("text"), secrets.trained_ratios(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] < 3)
    return documents.select("doc_id", spans.alias("secrets")).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    return alignment.aligned_documents(table(spark, folder, "documents"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact_copies.copy_groups(table(spark, folder, "documents"))
