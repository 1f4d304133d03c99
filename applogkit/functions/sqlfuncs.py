"""Period functions for SQL users.

``register_period_functions`` defines session SQL functions whose bodies are
plain Spark SQL expressions, so the optimizer inlines them: no Python runs per
row, and a comparison with a literal argument folds to a constant that reaches
the Parquet scan as a pushed filter.

Functions (epoch ms in and out; ``tz`` defaults to UTC+8 Shanghai time):

* ``local_ts(ms, tz)`` - wall-clock TIMESTAMP_NTZ of an instant
* ``day_begin(ms, n, tz)`` - local midnight plus ``n`` days
* ``week_begin(ms, n, tz)`` - Sunday 00:00 of the local week plus ``n`` weeks
* ``month_begin(ms, n, tz)`` - first of the local month plus ``n`` months
* ``format_time(ms, fmt, tz)`` - local time as text
* ``parse_time(text, fmt, tz)`` - epoch ms of a local time text, null when it fails

A function cannot be overloaded by argument type, so the text forms are written
as compositions such as ``day_begin(parse_time(s, 'yyyy-MM-dd'))``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from applogkit.config import DEFAULT_TZ

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _wall(ms: str, tz: str) -> str:
    return f"convert_timezone('UTC', {tz}, timestampadd(MILLISECOND, {ms}, {_EPOCH}))"


def _date_ms(d: str, tz: str) -> str:
    return f"timestampdiff(MILLISECOND, {_EPOCH}, convert_timezone({tz}, 'UTC', CAST({d} AS TIMESTAMP_NTZ)))"


def period_function_ddl(tz: str = DEFAULT_TZ) -> list[str]:
    """CREATE statements of the period functions."""
    head = "CREATE OR REPLACE TEMPORARY FUNCTION"
    tz_arg = f"tz STRING DEFAULT '{tz}'"
    day = f"CAST({_wall('ms', 'tz')} AS DATE)"
    month_start = f"add_months(trunc({day}, 'MM'), n)"
    return [
        f"{head} local_ts(ms BIGINT, {tz_arg}) RETURNS TIMESTAMP_NTZ RETURN {_wall('ms', 'tz')}",
        f"{head} day_begin(ms BIGINT, n INT DEFAULT 0, {tz_arg}) RETURNS BIGINT "
        f"RETURN {_date_ms(f'date_add({day}, n)', 'tz')}",
        f"{head} week_begin(ms BIGINT, n INT DEFAULT 0, {tz_arg}) RETURNS BIGINT "
        f"RETURN {_date_ms(f'date_add({day}, 1 - dayofweek({day}) + 7 * n)', 'tz')}",
        f"{head} month_begin(ms BIGINT, n INT DEFAULT 0, {tz_arg}) RETURNS BIGINT "
        f"RETURN {_date_ms(month_start, 'tz')}",
        f"{head} format_time(ms BIGINT, fmt STRING DEFAULT 'yyyy/MM/dd HH:mm:ss', {tz_arg}) RETURNS STRING "
        f"RETURN date_format({_wall('ms', 'tz')}, fmt)",
        f"{head} parse_time(s STRING, fmt STRING DEFAULT 'yyyy/MM/dd HH:mm:ss', {tz_arg}) RETURNS BIGINT "
        f"RETURN timestampdiff(MILLISECOND, {_EPOCH}, "
        f"convert_timezone(tz, 'UTC', CAST(try_to_timestamp(s, fmt) AS TIMESTAMP_NTZ)))",
    ]


def register_period_functions(spark: SparkSession, tz: str = DEFAULT_TZ) -> None:
    """Define the period functions in the session."""
    for ddl in period_function_ddl(tz):
        spark.sql(ddl)


def weekly_app_report_sql(view: str, month_ms: int) -> str:
    """Launches and users per Sunday week and app over the local month holding ``month_ms``.

    ``view`` may hold a launch twice (identical rows); the month filter comes
    first so it reaches the scan, and DISTINCT then keeps one row per launch.
    """
    return f"""
        SELECT week_begin(start_time_ms) AS week_begin_ms, app_id,
               count(*) AS launches, count(DISTINCT user_id) AS users
        FROM (
          SELECT DISTINCT log_id, start_time_ms, app_id, user_id FROM {view}
          WHERE start_time_ms >= month_begin({month_ms}L)
            AND start_time_ms < month_begin({month_ms}L, 1)
        ) AS month_launches
        GROUP BY week_begin(start_time_ms), app_id
    """
