"""Redaction of texts that all carry the same made-up contact address."""

from __future__ import annotations

from applogkit.llm.pii import redact


def test_a_footer_in_every_document_keeps_its_words(spark):
    footer = "please write to the office at desk@example.org and end"
    docs = spark.createDataFrame([(k, f"report {k} about topic{k}. {footer}") for k in range(60)], "doc_id long, text string")
    for row in redact(docs).collect():
        assert "desk@example.org" not in row.text and "[TERM]" not in row.text
        assert row.text.startswith(f"report {row.doc_id} about topic{row.doc_id}. please write to the office at ") and row.text.endswith(" and end")
