"""Prepare a text corpus for training: languages, near-duplicates, personal data, source mix, tokens.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on, with their
columns; the last one returns token ids. Every stage's result is written before the next
one reads it, so a stage can be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.llm import bpe, language_id, mixing, near_dedup, pii
from applogkit.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of no known language and fill in missing language labels.

    Without any label to learn from, every text with a letter stays and its language stays open.
    """
    model = language_id.train(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, model)
    found = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents their place (slot, start) in a mix that lifts small sources, and sort them by it."""
    return mixing.mix_sources(docs).orderBy("slot", "start").drop("block")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its place in the mix.

    Files are read in any order, so readers sort by slot and start to get the mix.
    """
    return bpe.tokenize(docs.select("doc_id", "lang", "source", "slot", "start", "text"))


STAGES = [
    ("known language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    root, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
