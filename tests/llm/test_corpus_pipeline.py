"""Stages of the corpus preparation on small made-up tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_texts_stay_when_no_language_is_labelled(spark, scratch):
    rows = [(1, "a clean text", None), (2, None, None), (3, "12 + 34", None), (4, "один", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, scratch).collect())) == [rows[0], rows[3]]


def test_tokens_tell_their_place_in_the_mix(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.bpe, "tokenize", lambda docs: docs.drop("text"))
    rows = [(k, "abc " * 9_000, "en", "large" if k % 4 else "small") for k in range(26)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mixed_sources(spark, docs, scratch)
    want = [r.doc_id for r in mixed.collect()]
    mixed.write.parquet(os.path.join(scratch, "mixed"))
    tokens = corpus_pipeline.as_tokens(spark, spark.read.parquet(os.path.join(scratch, "mixed")).repartition(5), scratch)
    assert [r.doc_id for r in tokens.orderBy("slot", "start").collect()] == want


def test_personal_data_in_stored_documents(spark, scratch):
    # Made-up name and address.
    rows = [(k, f"w{k} word Zelda zelda@mail.example.com other v{k} " + "far " * 30 + "Zelda", "x", 0) for k in range(4)]
    rows += [(k, f"plain word other far text {k}", "x", 0) for k in range(10, 90)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(os.path.join(scratch, "docs"))
    clean = corpus_pipeline.without_personal_data(spark, spark.read.parquet(os.path.join(scratch, "docs")), scratch)
    clean.write.parquet(os.path.join(scratch, "clean"))
    found = {r.doc_id: r for r in spark.read.parquet(os.path.join(scratch, "clean")).collect()}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found.values())
    assert all("elda" not in found[k].text and found[k].text.endswith("far [TERM]") for k in range(4))
