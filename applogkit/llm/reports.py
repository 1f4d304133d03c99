"""The text operators over whole tables: each report takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds Parquet tables: documents (doc_id, text, lang, source), labels
(doc_id, quality), pages (page_id, url, html) and embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.llm import bpe, language_id, language_model, license_scan, mixing, near_dedup, passage_dedup, pii, quality, vector_dedup


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group that stays."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data per document; ``base_sha256`` covers the fixed patterns only."""
    found = pii.personal_data(_table(spark, base_dir, "documents"))
    fixed = F.filter("spans", lambda s: s.kind != "term")
    return found.select("doc_id", *[pii.of_kind(kind).alias(f"n_{kind}") for kind in pii.PATTERNS],
                        F.sha2(pii.as_text(fixed), 256).alias("base_sha256"), pii.as_text(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict per document."""
    return quality.quality_rules(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return bpe.tokenize(docs, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = _table(spark, base_dir, "documents").withColumn("held_out", held_out)
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document by a model learned from six sevenths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = language_model.score_texts(_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", F.length("text").cast("bigint").alias("n_chars"))
    return mixing.mix_sources(docs, size=F.col("n_chars"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors of equal label, and the one of each group that stays."""
    return vector_dedup.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents share, and the document that keeps each."""
    return passage_dedup.repeated_passages(_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements and texts found in documents."""
    return license_scan.scan_licenses(_table(spark, base_dir, "documents"))
