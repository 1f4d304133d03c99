"""Personal data, quality, language and licence rules on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from applogkit.llm import language_id, license_scan, pii, quality, reports

# Made-up personal data for these tests.
TEXTS = [
    "", None, "no data here", "🎉 write to a.b+c@mail.example.com, x@y or x@y.z.", "a@b.c.@d.e_f@g.h", "....@a.b",
    "at 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 and 001.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112", "9" * 5000,
    "call +1 (555) 010-9999 or +49 30 or +1234567", "4111111111111111 4111111111111111", "a\u0001b q@r.st\u0001", "x" * 20000 + "@y.zz",
    "1 " * 3000, "+" * 50 + "12345678",
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_fixed_patterns_match_plain_ones(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in reports.personal_data_spans(spark, scratch).collect():
        want = [f"{kind}:{m.start()}:{m.end()}" for kind, p in BASE.items() for m in re.finditer(p, TEXTS[r.doc_id] or "") if _valid(kind, m[0])]
        assert r.spans == ",".join(want)
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_words_that_reveal_a_value_are_found_and_redacted(spark):
    rng = random.Random(1)
    noise = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "contact"], k=12)) for _ in range(60)]
    rows = [(k, f"{noise[k]} Zelda zelda@mail.example.com {noise[k + 20]}") for k in range(5)] + [(100 + k, t) for k, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as spans")
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert all(clean[k] == f"{noise[k]} [TERM] [EMAIL] {noise[k + 20]}" for k in range(5))
    assert all(clean[100 + k] == t for k, t in enumerate(noise))


def test_a_revealing_word_is_redacted_far_from_the_value(spark):
    # Made-up name and address.
    rng = random.Random(6)
    noise = [" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(30)) for _ in range(60)]
    rows = [(k, f"{noise[k]} Zelda zelda@mail.example.com {noise[k + 20]}") for k in range(5)] + [(100 + k, t) for k, t in enumerate(noise)]
    rows += [(5, f"ZELDA {noise[6]} Zelda {noise[7]} zelda@mail.example.com"), (6, f"Zelda {noise[8]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[5] == f"[TERM] {noise[6]} [TERM] {noise[7]} [EMAIL]"
    assert clean[6] == f"Zelda {noise[8]}"
    found = {r.doc_id: [dict(rows)[r.doc_id][s.start:s.end] for s in r.spans] for r in pii.personal_data(docs).collect()}
    assert found[5] == ["zelda@mail.example.com", "ZELDA", "Zelda"] and found[6] == []


def test_a_text_of_very_many_addresses(spark):
    # Made-up server log.
    lines = [f"é{k} {k % 256}.{k // 256 % 256}.7.{k % 300} ok" for k in range(40_000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want = [m.span() for m in re.finditer(BASE["ip"], text) if _valid("ip", m[0])]
    begun = time.monotonic()
    (row,) = pii.personal_data(docs).collect()
    assert [(s.start, s.end) for s in row.spans] == want
    assert pii.redact(docs).first().text == re.sub(BASE["ip"], lambda m: "[IP]" if _valid("ip", m[0]) else m[0], text)
    assert time.monotonic() - begun < 120


def test_quality_counts_match_plain_ones(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(50)]
    texts = [None, "", " \n ", "a b c", "same line here\nsame line here\n\nother", "x y z u v " * 4, "# $ % & | < > * é"]
    texts += [" ".join(rng.choices(words[:n], k=60)) for n in (2, 3, 5, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        own, seen, covered = text.split(), {}, set()
        for k in range(len(own) - 4):
            seen.setdefault(tuple(own[k:k + 5]), []).append(k)
        for at in seen.values():
            covered |= {k + j for k in at for j in range(5)} if len(at) > 1 else set()
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own)) and r.kept == (not r.base_failed)


def test_quality_tells_trusted_text_from_noise(spark):
    rng = random.Random(3)
    good, noise = [f"good{k}" for k in range(300)], [f"junk{k}" for k in range(300)]
    rows = [(k, " ".join(rng.choices(good if k < 300 else noise, k=80))) for k in range(400)]
    labels = spark.createDataFrame([(k, 1) for k in range(0, 300, 2)] + [(None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect() if r.kept}
    assert kept == set(range(300))


def test_every_trusted_document_teaches_quality(spark):
    """The 200 ids whose hashes come last have words of their own, which only they can teach."""
    ids = [r.id for r in spark.range(20_200).orderBy(F.xxhash64("id"), "id").collect()]
    last = ids[20_000:]
    kind = F.when(F.col("id").isin(last), "late").when(F.col("id") < len(ids), "good").otherwise("junk")
    words = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.concat("kind", F.pmod(F.hash("id", k), F.lit(100)).cast("string")))
    docs = spark.range(len(ids) + 2_000).withColumn("kind", kind).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    judged = quality.quality_rules(docs, spark.range(len(ids)).selectExpr("id doc_id", "1 quality"))
    assert judged.where(F.col("kept") & F.col("doc_id").isin(last)).count() == len(last)
    assert judged.where(F.col("kept") & (F.col("doc_id") >= len(ids))).count() == 0


def test_quality_plan_does_not_spell_out_the_ratios(spark):
    docs = spark.range(40).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 20), k -> concat('w', id * k))) text")
    judged = quality.quality_rules(docs, spark.range(20).selectExpr("id doc_id", "1 quality"))
    assert len(judged._jdf.queryExecution().toString()) < 100_000


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    found = language_id.predict(docs.where("doc_id % 2 = 0"), language_id.train(docs.where("doc_id % 2 = 1"))).collect()
    right = sum(r.lang == r.lang_pred for r in found if r.lang)
    assert right >= 0.98 * sum(r.lang is not None for r in found) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(spark):
    model = language_id.train(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, None), (2, "12 34 !?"), (3, ""), (4, "THE AND"), (5, "und die " * 5000), (6, "日本")], "score long, text string")
    found = {r.text: r.lang_pred for r in language_id.predict(docs, model).collect()}
    assert [found[t] for t in (None, "12 34 !?", "", "THE AND", "und die " * 5000)] == ["und", "und", "und", "en", "de"]
    nothing = language_id.train(docs.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_every_language_is_learned(spark):
    # Made-up languages of one word each.
    words = {f"l{k:03d}": chr(97 + k // 16) * 2 + chr(97 + k % 16) * 3 + " " for k in range(203)}
    docs = spark.createDataFrame([(word * 5, lang) for lang, word in words.items()], "text string, lang string").coalesce(2)
    found = language_id.predict(docs, language_id.train(docs)).collect()
    assert len(found) == 203 and all(r.lang == r.lang_pred for r in found)


def test_trusted_documents_are_told_from_others_before_they_are_moved(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)] + [(None, "no id"), (3, "again")], "doc_id long, text string")
    trusted = docs.where("doc_id % 10 = 3").select("doc_id").distinct()
    flagged = quality._in_parts(docs, trusted)
    assert sorted((r.doc_id or 0, r.text) for r in flagged.collect()) == sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert {r.doc_id for r in flagged.where("part is not null").collect()} == {3, 13, 23, 33, 43}


def test_texts_of_trusted_documents_are_not_moved(spark, monkeypatch, capsys):
    """A filter of 16 places takes many other documents for trusted ones at first."""
    monkeypatch.setattr(quality, "FILTER_BITS", 16)
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = quality._in_parts(docs, docs.where("doc_id % 10 = 3").select("doc_id").distinct())
        assert {r.doc_id for r in flagged.where("part is not null").collect()} == {3, 13, 23, 33, 43}
        flagged.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) (?:Broadcast)?Exchange.*\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("text" in columns for columns in moved)


def test_code_lengths_are_those_of_a_distribution():
    counts = np.random.default_rng(1).integers(0, 3, size=(1, *[language_id.SYMBOLS] * 3))
    chance = np.exp2(-language_id.code_lengths(counts).reshape(-1, language_id.SYMBOLS).astype(float))
    assert (chance > 0).all() and (chance.sum(axis=1) <= 1 + 1e-5).all()


def test_alignment_keeps_order_and_fills_gaps():
    a, b = "x a b a c d y".split(), "a b a q c z d".split()
    assert [a[i] for i, _ in license_scan.align(a, b)] == ["a", "b", "a", "c", "d"]
    assert license_scan.align([], b) == []


def test_licences_in_texts(spark):
    mit = license_scan.TEXTS["MIT"].replace("Software", "Program", 2)
    rows = [(1, f"é intro\n{mit}\nend"), (2, "Licensed under the Apache License, Version 2.0. Released under the MIT License."),
            (3, "Released under the Foo License."), (4, None), (5, ""), (6, "license " * 4000), (7, "This work is licensed under the GNU General Public License, version 3")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "Apache-2.0"), (2, "MIT"), (7, "GPL-3.0")]
    hit = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][hit.start:hit.end].startswith("Permission is hereby") and hit.coverage > 0.9
