"""Whitened vectors against numpy on all rows at once."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from applogkit.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def by_component(found) -> tuple[dict, dict]:
    values, rest = defaultdict(dict), {}
    for r in found:
        values[r.component][r.vec_id] = r.whitened
        rest[r.vec_id, r.component] = r
    return values, rest


@pytest.mark.parametrize("by_count", [True, False])
def test_matches_numpy(spark, by_count):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 12)) * np.arange(40, 28, -1) ** 2 + 100_000).astype(np.int64)
    x[100:180] = x[3]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)] + [(900, None, ""), (901, [None] * 12, ""), (902, [1, 2], ""), (903, [], "")]
    values, rest = by_component(whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), by_count=by_count).collect())
    fit = x if by_count else np.unique(x, axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, ddof=0))
    assert sorted(values) == list(range(1, 9)) and len(rest) == 8 * 300
    for k in range(1, 9):
        want = (x - fit.mean(axis=0)) @ axes[:, -k] / np.sqrt(variance[-k])
        got = np.array([values[k][i] for i in range(300)])
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-9
        assert rest[0, k].explained == pytest.approx(variance[-k] / variance.sum(), rel=1e-9)
    sums = [sum(column) for column in fit.T.tolist()]
    assert all(r.n == len(fit) and r.identity_error < 1e-9 and r.deviation == sum((len(fit) * a - s) ** 2 for a, s in zip(x[i].tolist(), sums, strict=True))
               for (i, _), r in rest.items())


def test_numbers_beyond_64_bits(spark):
    rows = [(k, [k * 10**15, -k * k * 10**14], "") for k in range(1, 9)]
    _, rest = by_component(whiten(spark.createDataFrame(rows, SCHEMA)).collect())
    sums = [sum(v[k] for _, v, _ in rows) for k in range(2)]
    assert {k: int(r.deviation) for (k, c), r in rest.items() if c == 1} == {k: sum((8 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for k, v, _ in rows}


def test_few_directions_repeated_rows_and_no_rows(spark):
    line = spark.createDataFrame([(k % 3, [k % 3, 2 * (k % 3), 7], "") for k in range(6)], SCHEMA)
    found = whiten(line).collect()
    assert len(found) == 6 and {r.component for r in found} == {1} and [r.explained for r in found] == pytest.approx([1] * 6)
    assert sorted(abs(r.whitened) for r in found) == pytest.approx([0, 0, *[1.5**0.5] * 4])
    assert whiten(line.where("vec_id = 1")).collect() == []
    assert whiten(line.limit(0)).collect() == []
