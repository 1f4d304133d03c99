"""Calendar bucketing of launch tables.

Inputs are launch rows with ``start_time_ms`` (epoch ms), ``user_id`` and
whatever the grouping needs, one row per launch. The period rules (local
midnight, Sunday-first week, month, Monday-first week number) live in
``functions.timecols``; here they become grouping keys. Counting distinct users
per bucket uses Spark's two-level distinct aggregation, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.config import DEFAULT_TZ
from applogkit.functions import timecols as T


def _launch_counts(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("launches"),
                                 F.count_distinct("user_id").alias("users"))


def bucket_by_day(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches and users per local day, keyed by midnight (epoch ms), with the next midnight."""
    ms = F.col("start_time_ms")
    return _launch_counts(launches.where(ms.isNotNull()),
                          [T.day_begin(ms, 0, tz).alias("day_begin_ms"), T.day_begin(ms, 1, tz).alias("next_day_ms")])


def bucket_by_week(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches and users per Sunday-first local week, with the next week's start."""
    ms = F.col("start_time_ms")
    return _launch_counts(launches.where(ms.isNotNull()),
                          [T.week_begin(ms, 0, tz).alias("week_begin_ms"),
                           T.week_begin(ms, 1, tz).alias("next_week_ms")])


def bucket_by_month(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches and users per local month, with the next month's start and the month's length."""
    ms = F.col("start_time_ms")
    d = T.local_date(ms, tz)
    return _launch_counts(launches.where(ms.isNotNull()),
                          [T.month_begin(ms, 0, tz).alias("month_begin_ms"),
                           T.month_begin(ms, 1, tz).alias("next_month_ms"),
                           F.dayofmonth(F.last_day(d)).alias("days_in_month")])


def bucket_by_label(launches: DataFrame, fmt: str = "yyyy.MM.dd", tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches per formatted local-time label; a null time gives the label ''."""
    label = F.coalesce(T.format_local(F.col("start_time_ms"), fmt, tz), F.lit(""))
    return launches.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("launches"))


def bucket_by_week_label(launches: DataFrame, fmt: str = "yyyy-MM-dd", tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches and users per formatted Sunday week start."""
    ms = F.col("start_time_ms")
    label = F.date_format(T.sunday_week_start(T.local_date(ms, tz)), fmt)
    return _launch_counts(launches.where(ms.isNotNull()), [label.alias("week_label")])


def bucket_by_week_number(launches: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Launches and users per Monday-first ``year_week`` label (week 1 holds 1 January)."""
    ms = F.col("start_time_ms")
    return _launch_counts(launches.where(ms.isNotNull()),
                          [T.week_number_label(T.local_date(ms, tz)).alias("week_label")])


# Rollup levels of a yyyyMMddHHmm key: level name and 1-based first and last
# character positions.
ROLLUP_LEVELS = (
    ("hour", 1, 10),
    ("day", 1, 8),
    ("month", 1, 6),
    ("day_of_month", 7, 8),
    ("hour_of_day", 9, 10),
    ("minute", 11, 12),
)


def rollup_time_keys(counters: DataFrame, key_col: str = "minute_key",
                     measures: tuple[str, ...] = ("launches", "users")) -> DataFrame:
    """Re-aggregate minute-keyed counters to every level of ``ROLLUP_LEVELS``.

    Each row fans out to one row per level inside the scan stage, so the
    partial aggregation combines all levels before the single shuffle.
    """
    key = F.col(key_col)
    levels = []
    for name, first, last in ROLLUP_LEVELS:
        label = F.when(key.isNull() | (F.length(key) < last), F.lit("")).otherwise(
            F.substring(key, first, last - first + 1))
        levels.append(F.struct(F.lit(name).alias("level"), label.alias("label")))
    fanned = counters.select(*measures, F.explode(F.array(*levels)).alias("_lv"))
    return fanned.groupBy(F.col("_lv.level").alias("level"), F.col("_lv.label").alias("label")).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures], F.count(F.lit(1)).alias("rows"))


def assign_next_periods(launches: DataFrame, n: int = 1, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tag each launch with the local midnight, Monday, month start and year start ``n`` periods ahead.

    The Monday is the day after the Sunday that starts the Sunday-first week
    ``n`` weeks ahead.
    """
    if n < 1:
        raise ValueError("periods ahead must be at least 1")
    ms = F.col("start_time_ms")
    d = T.local_date(ms, tz)
    return launches.where(ms.isNotNull()).select(
        "log_id",
        T.day_begin(ms, n, tz).alias("next_midnight_ms"),
        T.date_to_ms(F.date_add(T.sunday_week_start(d, n), 1), tz).alias("next_monday_ms"),
        T.month_begin(ms, n, tz).alias("next_month_ms"),
        T.year_begin(ms, n, tz).alias("next_year_ms"),
    )
