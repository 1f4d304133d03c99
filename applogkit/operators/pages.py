"""Navigation and error reports over decoded page-visit and error logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applogkit.config import DEFAULT_TZ
from applogkit.functions import timecols as T


def page_transition_counts(visits: DataFrame) -> DataFrame:
    """Page-to-page moves per app: visits with a next page, and distinct users making them."""
    moves = visits.where(F.col("next_page").isNotNull() & (F.col("next_page") != ""))
    return moves.groupBy("app_id", "current_page", "next_page").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))


def page_stay_stats(visits: DataFrame) -> DataFrame:
    """Visits, total, longest and mean stay seconds per page."""
    stays = visits.where(F.col("stay_duration_secs").isNotNull())
    return stays.groupBy("current_page").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("stay_duration_secs").cast("bigint").alias("total_secs"),
        F.max("stay_duration_secs").alias("max_secs"),
    ).withColumn("avg_secs", F.col("total_secs") / F.col("visits"))


def session_depth_distribution(visits: DataFrame) -> DataFrame:
    """Sessions per app by pages viewed; a session is its row with index 0."""
    starts = visits.where(F.col("page_visit_index") == 0)
    return starts.groupBy("app_id", F.col("page_view_cnt_in_session").alias("depth")).agg(
        F.count(F.lit(1)).alias("sessions"))


def error_counts_by_major_daily(errors: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Errors and affected users per local day, app and error kind."""
    timed = errors.where(F.col("create_time_ms").isNotNull())
    return timed.groupBy(T.day_label(F.col("create_time_ms"), tz).alias("day"), "app_id", "error_major").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("user_id").alias("users"))


def error_signature(detail: F.Column) -> F.Column:
    """First line of an error detail (the whole text when it has no line break)."""
    return F.substring_index(F.substring_index(detail, "\r\n", 1), "\n", 1)


def top_error_signatures(errors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error signatures with the number of apps reporting them.

    Ranking is a distributed top-k (``orderBy`` + ``limit``); only the ``k``
    winners are numbered.
    """
    per_sig = errors.groupBy(error_signature(F.col("error_in_detail")).alias("signature")).agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("app_id").alias("apps"))
    order = [F.col("errors").desc(), F.col("signature").asc_nulls_last()]
    top = per_sig.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "signature", "errors", "apps")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def session_paths(visits: DataFrame, top: int = 10, block: int = 100_000) -> DataFrame:
    """The ``top`` three-page paths per app, from visits that follow each other in a session.

    A user's visits are ordered within blocks of visit ids; paths across blocks are found
    from the two visits at either end of each, so a busy user is never sorted as a whole.
    """
    user = ["user_id", "app_id"]
    rows = visits.select(*user, "visit_id", F.floor(F.col("visit_id") / block).alias("block"),
                         F.struct(F.col("page_visit_index").alias("i"), F.col("current_page").alias("page")).alias("at"))

    def followed(df: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*user, *keys).orderBy("visit_id")
        return df.select(*df.columns, F.row_number().over(order).alias("place"), F.lead("at").over(order).alias("second"),
                         F.lead("at", 2).over(order).alias("third"), F.lead("block", 2).over(order).alias("last_block"))

    inside = followed(rows, "block")
    ends = followed(inside.where("place <= 2 or third is null").select(rows.columns)).where("block <> last_block")
    paths = inside.where("third is not null").unionByName(ends).where("second.i = at.i + 1 and third.i = second.i + 1")
    pages = {"page1": F.col("at.page"), "page2": F.col("second.page"), "page3": F.col("third.page")}
    counted = (paths.select(*user, *[c.alias(name) for name, c in pages.items()]).dropna(subset=list(pages))
               .groupBy("app_id", *pages).agg(F.count("*").alias("times"), F.count_distinct("user_id").alias("users")))
    rank = F.row_number().over(Window.partitionBy("app_id").orderBy(F.desc("times"), *pages))
    return counted.withColumn("rank", rank).where(F.col("rank") <= top).select("app_id", "rank", *pages, "times", "users")
