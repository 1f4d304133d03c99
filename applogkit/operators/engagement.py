"""User engagement reports over launch history: active users, adoption, retention.

Inputs are launch rows (one per launch) with ``user_id``, ``start_time_ms`` and
descriptive columns. Distinct-user counts use two-level aggregation (combined
map-side, so a hot user never lands whole in one task); per-user first-activity
steps work on distinct (user, period) pairs, which are bounded by users times
periods, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applogkit.config import DEFAULT_TZ, USER_PREFIX_LEN
from applogkit.functions import timecols as T
from applogkit.functions.text import strict_long


def _with_time(launches: DataFrame, tz: str) -> DataFrame:
    ms = F.col("start_time_ms")
    return launches.where(ms.isNotNull()).withColumn("_date", T.local_date(ms, tz))


def _day(c: str = "_date"):
    return F.date_format(F.col(c), "yyyy-MM-dd")


def daily_active_users_by_city(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct users and launches per local day and city (null city is its own group)."""
    df = _with_time(launches, tz)
    return df.groupBy(_day().alias("day"), "city").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("launches"))


def weekly_active_users(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct users and launches per Sunday-first local week and app."""
    df = _with_time(launches, tz)
    week = F.date_format(T.sunday_week_start(F.col("_date")), "yyyy-MM-dd")
    return df.groupBy(week.alias("week"), "app_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("launches"))


def monthly_active_users(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Distinct users and launches per local month and platform."""
    df = _with_time(launches, tz)
    return df.groupBy(F.date_format(F.col("_date"), "yyyy-MM").alias("month"), "app_platform").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("launches"))


def app_version_adoption(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Users per (day, app, version) and their share of the app's users that day."""
    df = _with_time(launches, tz).select(_day().alias("day"), "app_id", "app_version", "user_id")
    per_version = df.groupBy("day", "app_id", "app_version").agg(F.count_distinct("user_id").alias("users"))
    per_app = df.groupBy("day", "app_id").agg(F.count_distinct("user_id").alias("app_users"))
    joined = per_version.join(
        per_app.withColumnRenamed("day", "_d").withColumnRenamed("app_id", "_a"),
        (F.col("day") == F.col("_d")) & F.col("app_id").eqNullSafe(F.col("_a")))
    return joined.select("day", "app_id", "app_version", "users",
                         F.try_divide(F.col("users"), F.col("app_users")).cast("double").alias("share"))


def platform_mix_daily(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches and non-negative active time per local day and platform."""
    df = _with_time(launches, tz)
    active = F.when(F.col("active_time_ms") >= 0, F.col("active_time_ms"))
    return df.groupBy(_day().alias("day"), "app_platform").agg(
        F.count(F.lit(1)).alias("launches"),
        F.coalesce(F.sum(active), F.lit(0)).cast("bigint").alias("active_ms"))


def weekly_retention_cohorts(launches: DataFrame, weeks: int = 8, tz: str = DEFAULT_TZ) -> DataFrame:
    """Users of each first-active-week cohort seen again 0..``weeks`` weeks later.

    Works on distinct (user, week) pairs; the per-user minimum is a window over
    one user's weeks, bounded by the number of weeks covered.
    """
    df = _with_time(launches, tz).where(F.col("user_id").isNotNull())
    pairs = df.select("user_id", T.sunday_week_start(F.col("_date")).alias("week")).distinct()
    by_user = Window.partitionBy("user_id")
    cohorts = pairs.select("user_id", "week", F.min("week").over(by_user).alias("cohort"))
    offsets = cohorts.select(
        "cohort", (F.datediff("week", "cohort") / F.lit(7)).cast("int").alias("week_offset"), "user_id")
    kept = offsets.where(F.col("week_offset").between(0, weeks))
    return kept.groupBy(F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"), "week_offset").agg(
        F.count(F.lit(1)).alias("users"))


def new_vs_returning_daily(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day: users seen for the first time and users active before."""
    df = _with_time(launches, tz).where(F.col("user_id").isNotNull())
    pairs = df.select("user_id", F.col("_date").alias("d")).distinct()
    first = F.min("d").over(Window.partitionBy("user_id"))
    flagged = pairs.select("d", (F.col("d") == first).alias("is_new"))
    return flagged.groupBy(F.date_format("d", "yyyy-MM-dd").alias("day")).agg(
        F.sum(F.col("is_new").cast("bigint")).alias("new_users"),
        F.sum((~F.col("is_new")).cast("bigint")).alias("returning_users"))


def city_spelling_variants(launches: DataFrame) -> DataFrame:
    """Cities written in several ways that differ only by case or edge spaces.

    norm = city without leading and trailing U+0020, lower-cased. The top
    spelling has most rows, ties broken by binary order.
    """
    norm = F.lower(F.trim(F.col("city")))
    spellings = (launches.where(F.col("city").isNotNull())
                 .groupBy(norm.alias("norm"), "city").agg(F.count(F.lit(1)).alias("n")))
    per_norm = spellings.where(F.col("norm") != "").groupBy("norm").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("city").alias("city"))).getField("city")
        .alias("top_spelling"))
    return per_norm.where(F.col("variants") >= 2)


# --- estimates -------------------------------------------------------------

# HLL sketch size (log2 of registers): relative standard error about 0.8%; small
# groups stay in the sketch's exact coupon mode.
HLL_LG_K = 14


def user_hash(col: str) -> F.Column:
    """64-bit hash of a non-null id for sketches (null stays null and is not counted)."""
    return F.when(F.col(col).isNotNull(), F.xxhash64(F.col(col)))


def approx_distinct_users_by_city_day(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated distinct users and exact launches per local day and city.

    Each group keeps a fixed-size HLL sketch instead of its user set, so the
    shuffle carries one sketch per group per map task. The sketch is fed a
    64-bit hash of the user id, so an empty id counts like any other.
    """
    df = _with_time(launches, tz)
    return df.groupBy(_day().alias("day"), "city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user_hash("user_id"), HLL_LG_K)).cast("double").alias("users_est"),
        F.count(F.lit(1)).alias("launches"))


def approx_active_time_quantiles(launches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of non-negative active time per app.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most rows / ``accuracy``.
    """
    df = launches.where(F.col("active_time_ms").isNotNull() & (F.col("active_time_ms") >= 0))
    q = F.percentile_approx("active_time_ms", [0.5, 0.95], accuracy)
    return df.groupBy("app_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "app_id", "rows", F.col("_q")[0].cast("bigint").alias("p50_ms"), F.col("_q")[1].cast("bigint").alias("p95_ms"))


def launch_drop_alerts(launches: DataFrame, first_ms: int, end_ms: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """Days on which an app had less than half the launches of the same weekday in the four weeks before.

    Launches from ``first_ms`` to before ``end_ms`` count. An app is watched from its first
    day with a launch to the last day of that time; days without launches count as 0.
    """
    timed = launches.where(F.col("app_id").isNotNull() & F.col("start_time_ms").between(first_ms, end_ms - 1))
    daily = timed.groupBy("app_id", T.local_date("start_time_ms", tz).alias("date")).agg(F.count("*").alias("n"))
    last = T.local_date(F.lit(end_ms - 1), tz)
    watched = daily.groupBy("app_id").agg(F.min("date").alias("begin")).select("app_id", F.explode(F.sequence("begin", last)).alias("date"))
    filled = watched.join(daily, ["app_id", "date"], "left").withColumn("launches", F.coalesce("n", F.lit(0)))
    by_day = Window.partitionBy("app_id").orderBy("date")
    expected = sum((F.lag("launches", 7 * k).over(by_day) for k in (2, 3, 4)), F.lag("launches", 7).over(by_day)) / 4
    return (filled.withColumn("expected", expected).where(F.col("launches") < F.col("expected") / 2)
            .select(_day("date").alias("day"), "app_id", "launches", "expected"))


def user_profiles(launches: DataFrame, visits: DataFrame, reports: DataFrame, end_ms: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per user number found in launches, page visits or device reports.

    Start times count from 1970 to before ``end_ms``. The home city, whatever its case and
    edge spaces, and the main app are those with most launches. Users missing in a table
    have 0 there; rows without a user number are left out.
    """
    sent = strict_long(F.expr(f"substring(user_id, {USER_PREFIX_LEN + 1})"))
    ms, city = F.when(F.col("start_time_ms").between(1, end_ms - 1), F.col("start_time_ms")), F.lower(F.trim("city"))
    ran = launches.select(sent.alias("user_num"), ms.alias("ms"), T.local_date(ms, tz).alias("date"),
                          F.when(city != "", city).alias("city"), "app_id").groupBy("user_num").agg(
        F.count("*").alias("launches"), F.size(F.collect_set("date")).cast("bigint").alias("active_days"), F.max("ms").alias("last_ms"),
        F.mode("city", True).alias("home_city"), F.mode("app_id", True).alias("main_app"))
    seen = visits.groupBy(sent.alias("user_num")).agg(F.count("*").alias("page_views"), F.sum("stay_duration_secs").alias("stay_secs"))
    told = reports.groupBy(strict_long(F.replace("device_ref", F.lit(" "), F.lit(""))).alias("user_num")).agg(F.count("*").alias("reports"))
    found = [df.where("user_num is not null") for df in (ran, seen, told)]
    texts = ("user_num", "last_ms", "home_city", "main_app")
    joined = found[0].join(found[1], "user_num", "full").join(found[2], "user_num", "full")
    return joined.select(*[c if c in texts else F.coalesce(c, F.lit(0)).alias(c) for c in joined.columns])
