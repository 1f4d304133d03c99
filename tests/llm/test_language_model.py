"""Scores of the n-gram automaton against probabilities worked out one by one."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from applogkit.llm import language_model
from applogkit.llm.language_model import score_texts


def tokens(text: str | None) -> list[str]:
    return ["", *"".join(c.lower() if c.isascii() else c for c in text or "").split(), ""]


def brute_force(rows, order, strength):
    learned = [tokens(t) for _, t, learn in rows if learn]
    counts = Counter(tuple(w[k - n + 1:k + 1]) for w in learned for n in range(1, order + 1) for k in range(max(n - 1, 1), len(w)))
    total = sum(n for g, n in counts.items() if len(g) == 1)
    mass = total + sum(len(g) == 1 for g in counts) + 1

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / mass
        return (counts[gram] + strength * chance(gram[1:])) / (counts[gram[:-1]] + strength)

    for k, text, learn in rows:
        w = tokens(text)
        at = range(1, len(w))
        yield (k, bool(learn), len(at), sum(counts[(w[i],)] > 0 for i in at), total, sum(math.log10(chance((w[i],))) for i in at),
               sum(math.log10(chance(tuple(w[max(0, i - order + 1):i + 1]))) for i in at))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["a", "B", "the", "cat", "sat", "Ünder", f"w{rng.randrange(60)}"]) for _ in range(rng.choice([1, 4, 30])))
             for _ in range(60)]
    texts += [None, "", " \t ", texts[0], "end", "the cat\nsat " * 900, "never seen before"]
    return [(k, t, None if k == 5 else k % 4 > 0) for k, t in enumerate(texts[:-1])] + [(99, texts[-1], False)]


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 16_000_000), (3, 1_500), (1, 1_500)])
def test_scores_match_brute_force(spark, rows, order, block_bytes, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 700)
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, learn boolean, score double")
    found = {r.doc_id: tuple(r) for r in score_texts(docs, F.col("learn"), order, 3.0).collect()}
    assert len(found) == len(rows)
    for want in brute_force(rows, order, 3.0):
        assert found[want[0]][:5] == want[:5]
        assert found[want[0]][5:] == pytest.approx(want[5:], rel=1e-9)


def test_empty_table_repeated_rows_and_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id int, text string")
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(docs, F.lit(True)).collect()) == [
        (0, 1, 1, 7), (1, 3, 3, 7), (1, 3, 3, 7)]
    assert {(r.train_tokens, r.base_score, r.score) for r in score_texts(docs, F.lit(None).cast("boolean")).collect()} == {(0, 0.0, 0.0)}
