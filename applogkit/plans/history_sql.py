"""Reference SQL (DuckDB dialect) for the launch-history reports.

Local time is UTC+8 as a fixed offset. ``h`` is the history with one row per
log_id; ``t`` adds the local wall-clock time and date of the start time.
"""

_LAUNCHES = """
h AS (SELECT DISTINCT * FROM startup_history),
t AS (
  SELECT *, epoch_ms(start_time_ms + 28800000) AS wall,
         CAST(epoch_ms(start_time_ms + 28800000) AS DATE) AS d
  FROM h WHERE start_time_ms IS NOT NULL
)"""


def _ms(date_expr: str) -> str:
    """Epoch ms of local midnight of a DATE expression."""
    return f"(epoch_ms(CAST({date_expr} AS TIMESTAMP)) - 28800000)"


_SUNDAY = "(d - CAST(dayofweek(d) AS INTEGER))"

BUCKET_BY_DAY_SQL = f"""
WITH {_LAUNCHES}
SELECT {_ms('d')} AS day_begin_ms, {_ms('d + 1')} AS next_day_ms,
       count(*) AS launches, count(DISTINCT user_id) AS users
FROM t GROUP BY ALL
"""

BUCKET_BY_WEEK_SQL = f"""
WITH {_LAUNCHES}
SELECT {_ms(_SUNDAY)} AS week_begin_ms, {_ms(_SUNDAY + ' + 7')} AS next_week_ms,
       count(*) AS launches, count(DISTINCT user_id) AS users
FROM t GROUP BY ALL
"""

BUCKET_BY_MONTH_SQL = f"""
WITH {_LAUNCHES}
SELECT {_ms("date_trunc('month', d)")} AS month_begin_ms,
       {_ms("date_trunc('month', d) + INTERVAL 1 MONTH")} AS next_month_ms,
       CAST(day(last_day(d)) AS INTEGER) AS days_in_month,
       count(*) AS launches, count(DISTINCT user_id) AS users
FROM t GROUP BY ALL
"""

BUCKET_BY_LABEL_SQL = """
WITH h AS (SELECT DISTINCT * FROM startup_history)
SELECT coalesce(strftime(epoch_ms(start_time_ms + 28800000), '%Y.%m.%d'), '') AS label, count(*) AS launches
FROM h GROUP BY ALL
"""

BUCKET_BY_WEEK_LABEL_SQL = f"""
WITH {_LAUNCHES}
SELECT strftime({_SUNDAY}, '%Y-%m-%d') AS week_label, count(*) AS launches, count(DISTINCT user_id) AS users
FROM t GROUP BY ALL
"""

BUCKET_BY_WEEK_NUMBER_SQL = f"""
WITH {_LAUNCHES},
s AS (SELECT *, d + CAST(7 - isodow(d) AS INTEGER) AS s FROM t)
SELECT printf('%d_%02d', year(s), (dayofyear(s) + 6) // 7) AS week_label,
       count(*) AS launches, count(DISTINCT user_id) AS users
FROM s GROUP BY ALL
"""

ASSIGN_NEXT_PERIODS_SQL = f"""
WITH {_LAUNCHES}
SELECT log_id, {_ms('d + 1')} AS next_midnight_ms, {_ms(_SUNDAY + ' + 8')} AS next_monday_ms,
       {_ms("date_trunc('month', d) + INTERVAL 1 MONTH")} AS next_month_ms,
       {_ms("date_trunc('year', d) + INTERVAL 1 YEAR")} AS next_year_ms
FROM t
"""

SQL_PERIOD_REPORT_SQL = f"""
WITH {_LAUNCHES}
SELECT {_ms(_SUNDAY)} AS week_begin_ms, app_id, count(*) AS launches, count(DISTINCT user_id) AS users
FROM t WHERE d >= DATE '2017-03-01' AND d < DATE '2017-04-01'
GROUP BY ALL
"""

DAILY_ACTIVE_USERS_BY_CITY_SQL = f"""
WITH {_LAUNCHES}
SELECT strftime(d, '%Y-%m-%d') AS day, city, count(DISTINCT user_id) AS users, count(*) AS launches
FROM t GROUP BY ALL
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
WITH {_LAUNCHES}
SELECT strftime({_SUNDAY}, '%Y-%m-%d') AS week, app_id, count(DISTINCT user_id) AS users, count(*) AS launches
FROM t GROUP BY ALL
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {_LAUNCHES}
SELECT strftime(d, '%Y-%m') AS month, app_platform, count(DISTINCT user_id) AS users, count(*) AS launches
FROM t GROUP BY ALL
"""

APP_VERSION_ADOPTION_SQL = f"""
WITH {_LAUNCHES},
v AS (SELECT strftime(d, '%Y-%m-%d') AS day, app_id, app_version, count(DISTINCT user_id) AS users
      FROM t GROUP BY ALL),
a AS (SELECT strftime(d, '%Y-%m-%d') AS day, app_id, count(DISTINCT user_id) AS app_users FROM t GROUP BY ALL)
SELECT v.day, v.app_id, v.app_version, v.users, v.users / NULLIF(a.app_users, 0) AS share
FROM v JOIN a ON v.day = a.day AND v.app_id IS NOT DISTINCT FROM a.app_id
"""

PLATFORM_MIX_DAILY_SQL = f"""
WITH {_LAUNCHES}
SELECT strftime(d, '%Y-%m-%d') AS day, app_platform, count(*) AS launches,
       CAST(coalesce(sum(active_time_ms) FILTER (WHERE active_time_ms >= 0), 0) AS BIGINT) AS active_ms
FROM t GROUP BY ALL
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH {_LAUNCHES},
uw AS (SELECT DISTINCT user_id, {_SUNDAY} AS week FROM t WHERE user_id IS NOT NULL),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort FROM uw)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_week, CAST((week - cohort) // 7 AS INTEGER) AS week_offset,
       count(*) AS users
FROM c WHERE (week - cohort) // 7 BETWEEN 0 AND 8
GROUP BY ALL
"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {_LAUNCHES},
ud AS (SELECT DISTINCT user_id, d FROM t WHERE user_id IS NOT NULL),
f AS (SELECT d, d = min(d) OVER (PARTITION BY user_id) AS is_new FROM ud)
SELECT strftime(d, '%Y-%m-%d') AS day, count(*) FILTER (WHERE is_new) AS new_users,
       count(*) FILTER (WHERE NOT is_new) AS returning_users
FROM f GROUP BY ALL
"""

CITY_SPELLING_VARIANTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM startup_history),
s AS (SELECT lower(trim(city, ' ')) AS norm, city, count(*) AS n FROM h WHERE city IS NOT NULL GROUP BY ALL)
SELECT norm, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(city, (-n, encode(city))) AS top_spelling
FROM s WHERE norm <> '' GROUP BY norm HAVING count(*) >= 2
"""

SHIFT_EVENT_TIMES_SQL = """
WITH h AS (SELECT DISTINCT * FROM startup_history)
SELECT log_id, start_time_ms + 90 * 60000 AS fixed_ms, start_time_ms - 86400000 AS day_ms
FROM h WHERE start_time_ms IS NOT NULL
"""

MEASURE_TIME_SPANS_SQL = """
WITH h AS (SELECT DISTINCT * FROM startup_history),
u AS (SELECT user_id, min(start_time_ms) AS first_ms, max(start_time_ms) AS last_ms
      FROM h WHERE start_time_ms IS NOT NULL GROUP BY user_id)
SELECT user_id, first_ms, last_ms,
       (last_ms - first_ms) // 1000 AS span_secs,
       (last_ms - first_ms) // 86400000 AS span_days,
       CAST(CAST(epoch_ms(last_ms + 28800000) AS DATE) - CAST(epoch_ms(first_ms + 28800000) AS DATE) + 1 AS INTEGER)
         AS calendar_days,
       CASE WHEN 1519833600000 - last_ms >= 0 THEN (1519833600000 - last_ms) // 86400000
            ELSE -((last_ms - 1519833600000) // 86400000) END AS age_days
FROM u
"""

APPROX_DISTINCT_USERS_BY_CITY_DAY_SQL = f"""
WITH {_LAUNCHES}
SELECT strftime(d, '%Y-%m-%d') AS day, city, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_est,
       count(*) AS launches
FROM t GROUP BY ALL
"""

LAUNCH_DROP_ALERTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM startup_history WHERE app_id IS NOT NULL AND start_time_ms BETWEEN 1477929600000 AND 1519833599999),
n AS (SELECT app_id, CAST(epoch_ms(start_time_ms + 28800000) AS DATE) AS d, count(*) AS n FROM h GROUP BY ALL),
w AS (SELECT app_id, CAST(unnest(generate_series(min(d), DATE '2018-02-28', INTERVAL 1 DAY)) AS DATE) AS d FROM n GROUP BY app_id),
f AS (SELECT app_id, d, coalesce(n, 0) AS n FROM w LEFT JOIN n USING (app_id, d)),
e AS (SELECT a.app_id, a.d, a.n, avg(b.n) AS expected FROM f a JOIN f b ON a.app_id = b.app_id AND a.d - b.d IN (7, 14, 21, 28)
      GROUP BY ALL HAVING count(*) = 4)
SELECT strftime(d, '%Y-%m-%d') AS day, app_id, n AS launches, expected FROM e WHERE n < expected / 2
"""

RELEASE_UPTAKE_SQL = """
WITH r AS (SELECT app_id, app_version, CAST(min(released_at) + INTERVAL 8 HOUR AS DATE) AS r FROM app_releases
           WHERE released_at IS NOT NULL GROUP BY ALL),
u AS (SELECT DISTINCT app_id, app_version, user_id, CAST(epoch_ms(start_time_ms + 28800000) AS DATE) AS d FROM startup_history
      WHERE start_time_ms IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT r.app_id, r.app_version, r.r,
        count(DISTINCT user_id) FILTER (u.app_version = r.app_version AND d < r.r) AS early_users,
        count(DISTINCT user_id) FILTER (u.app_version = r.app_version AND d - r.r BETWEEN 0 AND 6) AS users_7d,
        count(DISTINCT user_id) FILTER (u.app_version = r.app_version AND d - r.r BETWEEN 0 AND 29) AS users_30d,
        count(DISTINCT user_id) FILTER (d - r.r BETWEEN 0 AND 29) AS app_users_30d
      FROM r LEFT JOIN u ON u.app_id = r.app_id GROUP BY ALL)
SELECT app_id, app_version, strftime(r, '%Y-%m-%d') AS release_day, early_users, users_7d, users_30d, app_users_30d,
       CASE WHEN app_users_30d > 0 THEN users_30d / app_users_30d END AS uptake FROM c
"""

USER_PROFILES_SQL = """
WITH h AS (SELECT DISTINCT *, substr(user_id, 5) AS t, CASE WHEN start_time_ms > 0 AND start_time_ms < 1519833600000 THEN start_time_ms END AS ms
           FROM startup_history),
l AS (SELECT *, TRY_CAST(t AS BIGINT) AS user_num FROM h WHERE regexp_full_match(t, '[+-]?[0-9]+')),
a AS (SELECT user_num, count(*) AS launches, count(DISTINCT CAST(epoch_ms(ms + 28800000) AS DATE)) AS active_days, max(ms) AS last_ms
      FROM l GROUP BY user_num),
c AS (SELECT user_num, lower(trim(city, ' ')) AS v, count(*) AS n FROM l WHERE trim(city, ' ') <> '' GROUP BY ALL),
hc AS (SELECT user_num, v AS home_city FROM c QUALIFY row_number() OVER (PARTITION BY user_num ORDER BY n DESC, encode(v)) = 1),
p AS (SELECT user_num, app_id, count(*) AS n FROM l WHERE app_id IS NOT NULL GROUP BY ALL),
ma AS (SELECT user_num, app_id AS main_app FROM p QUALIFY row_number() OVER (PARTITION BY user_num ORDER BY n DESC, encode(app_id)) = 1),
v AS (SELECT TRY_CAST(substr(user_id, 5) AS BIGINT) AS user_num, count(*) AS page_views, sum(stay_duration_secs) AS stay_secs
      FROM (SELECT DISTINCT * FROM page_visits) WHERE regexp_full_match(substr(user_id, 5), '[+-]?[0-9]+') GROUP BY ALL),
d AS (SELECT TRY_CAST(replace(device_ref, ' ', '') AS BIGINT) AS user_num, count(*) AS reports
      FROM device_reports WHERE regexp_full_match(replace(device_ref, ' ', ''), '[+-]?[0-9]+') GROUP BY ALL)
SELECT user_num, coalesce(launches, 0) AS launches, coalesce(active_days, 0) AS active_days, last_ms, home_city, main_app,
       coalesce(page_views, 0) AS page_views, CAST(coalesce(stay_secs, 0) AS BIGINT) AS stay_secs, coalesce(reports, 0) AS reports
FROM a LEFT JOIN hc USING (user_num) LEFT JOIN ma USING (user_num) FULL JOIN v USING (user_num) FULL JOIN d USING (user_num)
WHERE user_num IS NOT NULL
"""
