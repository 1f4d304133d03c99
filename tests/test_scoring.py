"""Return scores: what they learn from, and how well they rank users."""

from __future__ import annotations

import pandas as pd

from applogkit.operators.scoring import DAY_MS, return_scores
from applogkit.plans import history

AT = 400 * DAY_MS
SCHEMA = "user_id string, start_time_ms long"


def test_scores_ignore_later_launches(spark):
    past = [(f"u{i}", AT - DAY_MS * (1 + k * (i + 1))) for i in range(9) for k in range(12)]
    later = [("u3", AT), ("u8", AT + 28 * DAY_MS), ("new", AT + 5), (None, AT - 1), ("u0", None), ("odd", -(2**63))]
    plain = {r.user_id: r for r in return_scores(spark.createDataFrame(past + later[-1:], SCHEMA), AT).collect()}
    full = {r.user_id: r for r in return_scores(spark.createDataFrame(past + later, SCHEMA), AT).collect()}
    assert full.keys() == plain.keys() == {f"u{i}" for i in range(9)} | {"odd"}
    assert all(abs(full[u].score - plain[u].score) < 1e-9 and 0 <= full[u].score <= 1 for u in full)
    assert [u for u in full if full[u].returned] == ["u3"]
    assert full["u0"].score > full["odd"].score
    assert return_scores(spark.createDataFrame([], SCHEMA), AT).collect() == []


def _ranked_right(score: pd.Series, returned: pd.Series) -> float:
    """Share of (returned, not returned) pairs in which the first one scores higher; ties count half."""
    n = int(returned.sum())
    return (score.rank()[returned].sum() - n * (n + 1) / 2) / (n * (len(score) - n))


def test_scores_rank_users_as_well_as_their_launch_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = history.return_scores(spark, base).toPandas()
    launches = pd.read_parquet(f"{base}/startup_history.parquet").drop_duplicates("log_id")
    counts = launches[launches.start_time_ms < history.SCORES_AT_MS].groupby("user_id").size()
    assert set(got.user_id) == set(counts.index)
    learned, plain = _ranked_right(got.score, got.returned), _ranked_right(got.user_id.map(counts), got.returned)
    assert learned >= plain - 0.02, (learned, plain)
