"""How likely users are to come back, learned from their own launch history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _habits(launches: DataFrame, at_ms: int, span_ms: int) -> DataFrame:
    """Per user with a launch before ``at_ms``: habits up to then, and whether a launch follows within ``span_ms``."""
    ms = F.col("start_time_ms")
    before = ms < at_ms
    idle_days = (F.lit(at_ms) - F.max(F.when(before, ms)).cast("double")) / DAY_MS
    users = launches.where(ms < at_ms + span_ms).groupBy("user_id").agg(
        F.count_if(before).alias("n"), F.count_if(before & (ms >= at_ms - span_ms)).alias("recent"),
        idle_days.alias("idle"), F.max((ms >= at_ms).cast("double")).alias("returned"))
    return users.where("n > 0").select(
        "user_id", array_to_vector(F.array(F.log1p("n"), F.log1p("recent"), F.log1p("idle"))).alias("habits"), "returned")


def return_scores(launches: DataFrame, at_ms: int, days: int = 28) -> DataFrame:
    """Score from 0 to 1 how likely each user launches an app within ``days`` from ``at_ms``.

    Returns user_id, score and returned (whether the user did) for users with an earlier
    launch. A logistic regression learns from all users as they stood ``days`` before
    ``at_ms`` and what they did until then, so nothing later bears on a score. Launches
    without a user or a time are left out.
    """
    span = days * DAY_MS
    known = launches.where("user_id is not null and start_time_ms is not null")
    past = _habits(known.where(F.col("start_time_ms") < at_ms), at_ms - span, span).select("habits", "returned")
    # One idle and one busy user keep the fit defined where the history has no example of a kind.
    typical = known.sparkSession.createDataFrame([([0.0, 0.0, 6.0], 0.0), ([6.0, 4.0, 0.0], 1.0)], "h array<double>, returned double")
    past = past.unionByName(typical.select(array_to_vector("h").alias("habits"), "returned"))
    model = LogisticRegression(featuresCol="habits", labelCol="returned", regParam=0.001).fit(past)
    return model.transform(_habits(known, at_ms, span)).select(
        "user_id", vector_to_array("probability")[1].alias("score"), (F.col("returned") > 0).alias("returned"))
