"""Hard negatives against a plain search through all pairs of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from applogkit.llm import hard_negatives
from applogkit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def brute_force(rows, anchors):
    good = {k: (label, v) for k, label, v, _ in rows if None not in (k, label, v) and None not in v}
    for a in anchors:
        label, v = good[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), k, other) for k, (other, w) in good.items() if k != a and len(w) == len(v))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(k, -s) for s, k, other in scored if other != label and 80 * -minus <= 100 * -s <= 100 * -minus]
            for rank, (negative, score) in enumerate(near[:5], 1):
                yield a, positive, rank, negative, -minus, score


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8)) * 40
    rows = [(k, int(rng.integers(4)), np.floor(centres[k % 6] + rng.normal(size=8) * 9).astype(int).tolist(), "x") for k in range(300)]
    rows += [(300 + k, k % 2, rows[0][2], "x") for k in range(40)]
    return rows + [(400, None, rows[0][2], ""), (401, 1, None, ""), (402, 1, [1, None], ""), (None, 1, rows[0][2], ""), (403, 1, [5, 5], ""),
                   (404, 2, [5, 4], ""), (405, 1, [5, 4], ""), (406, 3, [0] * 8, ""), (407, 9, rows[1][2], "")]


@pytest.mark.parametrize(("anchors_held", "scores", "scale"), [(8_192, 4_000_000, 1), (7, 100, 1), (50, 4_000_000, 10**7)])
def test_matches_a_search_through_all_pairs(spark, rows, anchors_held, scores, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_held)
    monkeypatch.setattr(hard_negatives, "_SCORES", scores)
    rows = [(k, label, v and [x if x is None else x * scale for x in v], s) for k, label, v, s in rows]
    anchors = [k for k, *_ in rows if k is not None and (k % 9 == 0 or k > 402)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(anchors)).collect()
    want = sorted(brute_force(rows, anchors))
    assert len(want) > 300
    assert sorted(map(tuple, found)) == want


def test_empty_tables_and_repeated_rows(spark, rows):
    table = spark.createDataFrame(rows[:60], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).collect() == []
    once = mine_hard_negatives(table, F.col("vec_id") < 5).collect()
    assert once and sorted(mine_hard_negatives(table.union(table), F.col("vec_id") < 5).collect()) == sorted(once)
