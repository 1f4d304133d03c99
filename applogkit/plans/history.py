"""Reports over the launch history (``startup_history``), one row per log_id.

The table may hold the same log line twice (identical rows); each report reads
only its columns and drops the copies by ``log_id`` with a map-side combine
before its own grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.functions import sqlfuncs
from applogkit.functions.timecols import use_utc_session
from applogkit.operators import devices, engagement, periods, releases, scoring, timeline
from applogkit.sources.tables import TABLE_COLUMNS, read_distinct, read_table

# Reference time of the span report: 2018-03-01 00:00 local (UTC+8).
SPANS_AS_OF_MS = 1519833600000
# Report month of the SQL period report: the local month holding this instant (March 2017).
REPORT_MONTH_MS = 1488326400000
# The history covers 2016-11-01 to 2018-02-28 local; other start times are clock errors.
HISTORY_BEGIN_MS, HISTORY_END_MS = 1477929600000, 1519833600000
# Users are scored as of 2018-02-01 00:00 local, four weeks before the history ends.
SCORES_AT_MS = 1517414400000


def _launches(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    use_utc_session(spark)
    return read_distinct(spark, base_dir, "startup_history", "log_id", columns)


def bucket_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.bucket_by_day(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def bucket_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.bucket_by_week(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def bucket_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.bucket_by_month(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def bucket_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.bucket_by_label(_launches(spark, base_dir, ["start_time_ms"]), "yyyy.MM.dd")


def bucket_by_week_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.bucket_by_week_label(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def bucket_by_week_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.bucket_by_week_number(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def assign_next_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.assign_next_periods(_launches(spark, base_dir, ["start_time_ms"]))


def sql_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly launches per app for one local month, written in SQL with the period functions."""
    sqlfuncs.register_period_functions(spark)
    use_utc_session(spark)
    read_table(spark, base_dir, "startup_history").createOrReplaceTempView("launch_history")
    return spark.sql(sqlfuncs.weekly_app_report_sql("launch_history", REPORT_MONTH_MS))


def daily_active_users_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.daily_active_users_by_city(_launches(spark, base_dir, ["start_time_ms", "user_id", "city"]))


def weekly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.weekly_active_users(_launches(spark, base_dir, ["start_time_ms", "user_id", "app_id"]))


def monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.monthly_active_users(_launches(spark, base_dir, ["start_time_ms", "user_id", "app_platform"]))


def app_version_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.app_version_adoption(
        _launches(spark, base_dir, ["start_time_ms", "user_id", "app_id", "app_version"]))


def platform_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.platform_mix_daily(
        _launches(spark, base_dir, ["start_time_ms", "app_platform", "active_time_ms"]))


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.weekly_retention_cohorts(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def new_vs_returning_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.new_vs_returning_daily(_launches(spark, base_dir, ["start_time_ms", "user_id"]))


def city_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.city_spelling_variants(_launches(spark, base_dir, ["city"]))


def approx_distinct_users_by_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.approx_distinct_users_by_city_day(
        _launches(spark, base_dir, ["start_time_ms", "user_id", "city"]))


def approx_active_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.approx_active_time_quantiles(_launches(spark, base_dir, ["app_id", "active_time_ms"]))


def shift_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.shift_event_times(_launches(spark, base_dir, ["start_time_ms"]), 90, "m", -1)


def measure_time_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.measure_time_spans(_launches(spark, base_dir, ["start_time_ms", "user_id"]), SPANS_AS_OF_MS)


def export_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = TABLE_COLUMNS["startup_history"]
    return devices.export_json_lines(_launches(spark, base_dir, cols), cols, "log_id")


def launch_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which an app's launches fell below half of the same weekday's mean."""
    return engagement.launch_drop_alerts(_launches(spark, base_dir, ["start_time_ms", "app_id"]), HISTORY_BEGIN_MS, HISTORY_END_MS)


def release_uptake(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast users take up each app version from its release day."""
    return releases.release_uptake(_launches(spark, base_dir, ["start_time_ms", "user_id", "app_id", "app_version"]),
                                   read_table(spark, base_dir, "app_releases"))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per user number from launches, page visits and device reports."""
    return engagement.user_profiles(
        _launches(spark, base_dir, ["start_time_ms", "user_id", "city", "app_id"]),
        read_distinct(spark, base_dir, "page_visits", "visit_id", ["user_id", "stay_duration_secs"]),
        read_table(spark, base_dir, "device_reports"), HISTORY_END_MS)


def return_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each user is to launch an app again in the coming four weeks."""
    return scoring.return_scores(_launches(spark, base_dir, ["start_time_ms", "user_id"]), SCORES_AT_MS)
