"""App releases: how fast users take them up, and how many users run them without an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applogkit.config import DEFAULT_TZ
from applogkit.functions import timecols as T
from applogkit.session import new_run_dir

DAY_MS = 86_400_000
#: Days of a release that its uptake covers.
UPTAKE_DAYS = 30


def release_uptake(launches: DataFrame, releases: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Users of each released (app_id, app_version) before, 7 and 30 days from its first publication.

    ``uptake`` is the share of the app's users of those 30 days that ran the version,
    null when it had none. Releases without launches have a row too.
    """
    first = (releases.where("released_at is not null").groupBy("app_id", "app_version")
             .agg(T.local_date(T.ts_to_ms(F.min("released_at")), tz).alias("released")))
    used = (launches.where("start_time_ms is not null and user_id is not null")
            .select("app_id", "app_version", "user_id", T.local_date("start_time_ms", tz).alias("day")).distinct())
    age = F.datediff("day", "released")
    per_user = (used.join(first, ["app_id", "app_version"]).groupBy("app_id", "app_version", "user_id")
                .agg(F.max(age < 0).alias("early"), F.max(age.between(0, 6)).alias("week"),
                     F.max(age.between(0, UPTAKE_DAYS - 1)).alias("month")))
    of_version = per_user.groupBy("app_id", "app_version").agg(
        F.count_if("early").alias("early_users"), F.count_if("week").alias("users_7d"), F.count_if("month").alias("users_30d"))
    # Launches meet only the releases whose 30 days touch the same stretch of 30 days.
    stretch = F.floor(F.unix_date("day") / UPTAKE_DAYS)
    begun = F.floor(F.unix_date("released") / UPTAKE_DAYS)
    windows = first.select("app_id", F.col("app_version").alias("version"), "released", F.explode(F.array(begun, begun + 1)).alias("stretch"))
    of_app = (used.select("app_id", "user_id", "day", stretch.alias("stretch")).distinct().join(windows, ["app_id", "stretch"])
              .where(age.between(0, UPTAKE_DAYS - 1)).select("app_id", F.col("version").alias("app_version"), "user_id").distinct()
              .groupBy("app_id", "app_version").agg(F.count("*").alias("app_users_30d")))
    counts = ["early_users", "users_7d", "users_30d", "app_users_30d"]
    return (first.join(of_version, ["app_id", "app_version"], "left").join(of_app, ["app_id", "app_version"], "left")
            .select("app_id", "app_version", F.date_format("released", "yyyy-MM-dd").alias("release_day"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
            .withColumn("uptake", F.try_divide("users_30d", "app_users_30d")))


def release_stability(events: DataFrame) -> DataFrame:
    """Errors per app version and the share of its users without one.

    ``events`` has one row per startup or error: msg_id, user_id, app_id, at (epoch ms),
    app_version, is_error. An error belongs to the version its user started last at or
    before its time; without such a startup its version is null. A user's latest startup
    is first sought within the day and then among the latest ones of earlier days, so a
    busy user's events are never sorted as a whole. The events are stored first, since
    they are read three times and making them means parsing every message.
    """
    path = new_run_dir(events.sparkSession, "release-events")
    events.write.parquet(path)
    events = events.sparkSession.read.schema(events.schema).parquet(path)
    day, run = F.floor(F.col("at") / DAY_MS), F.when(~F.col("is_error"), F.struct("at", "msg_id", "app_version"))
    events = events.withColumn("day", day).withColumn("run", run)
    keys = ["user_id", "app_id", "day"]
    placed = events.where("user_id is not null and app_id is not null and at is not null")
    so_far = Window.partitionBy(*keys).orderBy("at", "is_error", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id", "app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*keys).agg(F.max("run").alias("latest")).select(*keys, F.max("latest").over(earlier).alias("before"))
    errors = (placed.withColumn("run", F.last("run", ignorenulls=True).over(so_far)).where("is_error").join(before, keys)
              .select("app_id", F.coalesce("run", "before")["app_version"].alias("app_version"), "user_id", "is_error"))
    others = events.where("not is_error or user_id is null or app_id is null or at is null").select("app_id", "app_version", "user_id", "is_error")
    per_user = errors.unionByName(others).groupBy("app_id", "app_version", "user_id").agg(
        F.count_if(~F.col("is_error")).alias("runs"), F.count_if("is_error").alias("errors"))
    named = F.col("user_id").isNotNull()
    return (per_user.groupBy("app_id", "app_version")
            .agg(F.count_if(named & (F.col("runs") > 0)).alias("users"), F.sum("errors").alias("errors"),
                 F.count_if(named & (F.col("errors") > 0)).alias("error_users"))
            .withColumn("error_free", 1 - F.try_divide("error_users", "users")))
