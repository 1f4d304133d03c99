"""Reference SQL (DuckDB dialect) for the reports over ``log_messages``.

Each constant states what one report returns, independently of the Spark plan,
over views named after the tables. Tests run both and compare the rows.
Local time is UTC+8 written as a fixed offset, exact for Shanghai since 1992.
"""

# Records and the strict decoding of startup candidates: one JSON object, numbers
# as JSON numbers or numeric strings cut toward zero.
_NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_STARTUP_STAGES = rf"""
recs AS (
  SELECT msg_id, epoch_ms(arrival_ts) AS arrival_ms, message FROM log_messages
),
cand AS (
  SELECT *, CASE WHEN json_valid(message) THEN
              CASE WHEN json_type(message) = 'OBJECT' THEN message END END AS j
  FROM recs
  WHERE contains(message, 'activeTimeInMs') AND contains(message, 'appVersion')
),
fields AS (
  SELECT msg_id, arrival_ms, message, j,
         json_extract_string(j, '$.userId') AS user_id,
         json_extract_string(j, '$.appId') AS app_id,
         json_extract_string(j, '$.appPlatform') AS app_platform,
         json_extract_string(j, '$.appVersion') AS app_version,
         json_extract_string(j, '$.startTimeInMs') AS st_txt,
         json_extract_string(j, '$.activeTimeInMs') AS at_txt,
         json_extract_string(j, '$.city') AS city
  FROM cand
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(st_txt, '{_NUMBER_RE}')
         THEN CAST(trunc(TRY_CAST(st_txt AS DECIMAL(38, 9))) AS BIGINT) END AS start_time_ms,
    CASE WHEN regexp_full_match(at_txt, '{_NUMBER_RE}')
         THEN CAST(trunc(TRY_CAST(at_txt AS DECIMAL(38, 9))) AS BIGINT) END AS active_time_ms
  FROM fields
),
stages AS (
  SELECT *,
    j IS NOT NULL AND (st_txt IS NULL OR start_time_ms IS NOT NULL)
      AND (at_txt IS NULL OR active_time_ms IS NOT NULL) AS decoded
  FROM typed
),
valid AS (
  SELECT *,
    CASE WHEN length(user_id) >= 5 AND regexp_full_match(substr(user_id, 5), '[+-]?[0-9]+')
         THEN TRY_CAST(substr(user_id, 5) AS BIGINT) END AS user_num
  FROM stages
  WHERE decoded AND user_id IS NOT NULL AND replace(user_id, ' ', '') <> ''
    AND app_id IS NOT NULL AND replace(app_id, ' ', '') <> ''
    AND app_version IS NOT NULL AND replace(app_version, ' ', '') <> ''
),
keyed AS (
  SELECT DISTINCT msg_id, arrival_ms, user_num,
         strftime(epoch_ms(start_time_ms + 28800000), '%Y%m%d%H') AS hour, app_id,
         coalesce(city, 'null') AS city
  FROM valid
  WHERE user_num IS NOT NULL AND start_time_ms IS NOT NULL
)"""

CITY_ACTIVATION_COUNTS_SQL = f"""
WITH {_STARTUP_STAGES},
per_key AS (
  SELECT user_num, hour, app_id, arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY user_num, hour, app_id
)
SELECT city, count(*) AS user_count FROM per_key GROUP BY city
"""

ACTIVITY_KEYS_SQL = f"""
WITH {_STARTUP_STAGES}
SELECT msg_id, user_num, hour, app_id, city FROM keyed
"""

DECODE_STARTUP_LOGS_SQL = f"""
WITH {_STARTUP_STAGES}
SELECT DISTINCT msg_id, user_id, app_id, app_platform, app_version, start_time_ms, active_time_ms, city
FROM stages WHERE decoded
"""

FILTER_VALID_STARTUPS_SQL = f"""
WITH {_STARTUP_STAGES}
SELECT DISTINCT msg_id, user_id, app_id, app_platform, app_version, start_time_ms, active_time_ms, city
FROM valid
"""

QUARANTINE_BAD_LOGS_SQL = f"""
WITH {_STARTUP_STAGES},
reasons AS (
  SELECT msg_id, 'malformed_json' AS reason, message FROM stages WHERE NOT decoded
  UNION ALL
  SELECT msg_id, CASE WHEN user_num IS NULL THEN 'bad_user_id' ELSE 'bad_start_time' END, message
  FROM valid WHERE user_num IS NULL OR start_time_ms IS NULL
)
SELECT DISTINCT msg_id, reason, message FROM reasons
"""

USER_HOUR_APP_COUNTS_SQL = f"""
WITH {_STARTUP_STAGES}
SELECT user_num, hour, app_id, count(DISTINCT msg_id) AS startups,
       arg_min(city, (arrival_ms, msg_id)) AS city
FROM keyed GROUP BY user_num, hour, app_id
"""

BEHAVIOR_STATS_SQL = f"""
WITH {_STARTUP_STAGES},
counts AS (
  SELECT user_num, hour, app_id, count(DISTINCT msg_id) AS startups,
         arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY user_num, hour, app_id
)
SELECT CASE WHEN length(CAST(user_num AS VARCHAR)) >= 10 THEN CAST(user_num AS VARCHAR)
            ELSE lpad(CAST(user_num AS VARCHAR), 10, '0') END AS user_id,
       hour, app_id AS package_name, startups AS time_len, city
FROM counts
"""

SORT_ACTIVITY_SQL = f"""
WITH {_STARTUP_STAGES},
counts AS (
  SELECT user_num, hour, app_id, count(DISTINCT msg_id) AS startups
  FROM keyed GROUP BY user_num, hour, app_id
)
SELECT row_number() OVER (ORDER BY user_num, hour, CAST(app_id AS BLOB)) AS pos,
       user_num, hour, app_id, startups
FROM counts
"""

CITY_USERS_BY_BATCH_SQL = f"""
WITH {_STARTUP_STAGES},
per_key AS (
  SELECT arrival_ms // 5000 AS batch_id, user_num, hour, app_id,
         arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY batch_id, user_num, hour, app_id
),
deltas AS (SELECT batch_id, city, count(*) AS delta FROM per_key GROUP BY batch_id, city)
SELECT batch_id, city, delta,
       CAST(sum(delta) OVER (PARTITION BY city ORDER BY batch_id) AS BIGINT) AS user_count
FROM deltas
"""

KEYS_IN_SEVERAL_CITIES_SQL = f"""
WITH {_STARTUP_STAGES}
SELECT user_num, hour, app_id, count(DISTINCT city) AS cities,
       arg_min(city, (arrival_ms, msg_id)) AS chosen_city, count(DISTINCT msg_id) AS records
FROM keyed GROUP BY user_num, hour, app_id
HAVING count(DISTINCT city) >= 2
"""

COUNTER_SNAPSHOT_COMPACTION_SQL = f"""
WITH {_STARTUP_STAGES},
per_key AS (
  SELECT arrival_ms // 5000 AS batch_id, user_num, hour, app_id,
         arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY batch_id, user_num, hour, app_id
),
deltas AS (SELECT batch_id, city, count(*) AS delta FROM per_key GROUP BY batch_id, city)
SELECT city,
       CAST(coalesce(sum(delta) FILTER (WHERE batch_id <= 1488729600000 // 5000), 0) AS BIGINT) AS snapshot_count,
       CAST(1488729600000 // 5000 AS BIGINT) AS last_batch_id,
       CAST(coalesce(sum(delta) FILTER (WHERE batch_id > 1488729600000 // 5000), 0) AS BIGINT) AS later_count,
       CAST(sum(delta) AS BIGINT) AS user_count
FROM deltas GROUP BY city
"""

STREAM_CITY_USERS_SQL = f"""
WITH {_STARTUP_STAGES},
per_key AS (
  SELECT arrival_ms // 5000 AS batch_id, user_num, hour, app_id,
         arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY batch_id, user_num, hour, app_id
)
SELECT city, count(*) AS user_count FROM per_key GROUP BY city
"""

FILTER_KNOWN_LOGS_SQL = """
SELECT DISTINCT msg_id, message FROM log_messages
WHERE contains(message, 'activeTimeInMs') OR contains(message, 'stayDurationInSec')
   OR contains(message, 'errorMajor')
"""

FILTER_STARTUP_CANDIDATES_SQL = """
SELECT DISTINCT msg_id, message FROM log_messages
WHERE contains(message, 'activeTimeInMs') AND contains(message, 'appVersion')
"""

CLASSIFY_LOGS_SQL = """
SELECT DISTINCT msg_id,
  CASE WHEN contains(message, 'appVersion') THEN 'startup'
       WHEN contains(message, 'currentPage') THEN 'page' ELSE 'error' END AS kind
FROM log_messages WHERE message IS NOT NULL
"""

_PAGE_ERROR_STAGES = rf"""
kinds AS (
  SELECT DISTINCT msg_id, epoch_ms(arrival_ts) AS arrival_ms, message,
    CASE WHEN contains(message, 'appVersion') THEN 'startup'
         WHEN contains(message, 'currentPage') THEN 'page' ELSE 'error' END AS kind,
    CASE WHEN json_valid(message) THEN
      CASE WHEN json_type(message) = 'OBJECT' THEN message END END AS j
  FROM log_messages WHERE message IS NOT NULL
),
page_txt AS (
  SELECT msg_id, arrival_ms,
    json_extract_string(j, '$.userId') AS user_id,
    json_extract_string(j, '$.appId') AS app_id,
    json_extract_string(j, '$.appPlatform') AS app_platform,
    json_extract_string(j, '$.pageViewCntInSession') AS c_txt,
    json_extract_string(j, '$.currentPage') AS current_page,
    json_extract_string(j, '$.pageVisitIndex') AS i_txt,
    json_extract_string(j, '$.nextPage') AS next_page,
    json_extract_string(j, '$.stayDurationInSecs') AS s_txt,
    json_extract_string(j, '$.createTimeInMs') AS t_txt
  FROM kinds WHERE kind = 'page' AND j IS NOT NULL
),
page_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_txt, '{_NUMBER_RE}') THEN TRY_CAST(trunc(TRY_CAST(c_txt AS DECIMAL(38, 9))) AS INTEGER) END AS c_num,
    CASE WHEN regexp_full_match(i_txt, '{_NUMBER_RE}') THEN TRY_CAST(trunc(TRY_CAST(i_txt AS DECIMAL(38, 9))) AS INTEGER) END AS i_num,
    CASE WHEN regexp_full_match(s_txt, '{_NUMBER_RE}') THEN CAST(trunc(TRY_CAST(s_txt AS DECIMAL(38, 9))) AS BIGINT) END AS s_num,
    CASE WHEN regexp_full_match(t_txt, '{_NUMBER_RE}') THEN CAST(trunc(TRY_CAST(t_txt AS DECIMAL(38, 9))) AS BIGINT) END AS t_num
  FROM page_txt
),
pages AS (
  SELECT msg_id, arrival_ms, user_id, app_id, app_platform,
    coalesce(c_num, 0) AS page_view_cnt_in_session, current_page, coalesce(i_num, 0) AS page_visit_index,
    next_page, coalesce(s_num, 0) AS stay_duration_secs, coalesce(t_num, 0) AS create_time_ms
  FROM page_num
  WHERE (c_txt IS NULL OR c_num IS NOT NULL) AND (i_txt IS NULL OR i_num IS NOT NULL)
    AND (s_txt IS NULL OR s_num IS NOT NULL) AND (t_txt IS NULL OR t_num IS NOT NULL)
),
err_txt AS (
  SELECT msg_id, arrival_ms,
    json_extract_string(j, '$.userId') AS user_id,
    json_extract_string(j, '$.appId') AS app_id,
    json_extract_string(j, '$.appPlatform') AS app_platform,
    json_extract_string(j, '$.errorMajor') AS error_major,
    json_extract_string(j, '$.errorInDetail') AS error_in_detail,
    json_extract_string(j, '$.createTimeInMs') AS t_txt
  FROM kinds WHERE kind = 'error' AND j IS NOT NULL
),
errors AS (
  SELECT msg_id, arrival_ms, user_id, app_id, app_platform, error_major, error_in_detail,
    CASE WHEN regexp_full_match(t_txt, '{_NUMBER_RE}') THEN CAST(trunc(TRY_CAST(t_txt AS DECIMAL(38, 9))) AS BIGINT) END AS create_time_ms,
    t_txt
  FROM err_txt
  WHERE t_txt IS NULL OR regexp_full_match(t_txt, '{_NUMBER_RE}')
)"""

DECODE_PAGE_LOGS_SQL = f"""
WITH {_PAGE_ERROR_STAGES}
SELECT msg_id, user_id, app_id, app_platform, page_view_cnt_in_session, current_page, page_visit_index,
       next_page, stay_duration_secs, create_time_ms
FROM pages
"""

DECODE_ERROR_LOGS_SQL = f"""
WITH {_PAGE_ERROR_STAGES}
SELECT msg_id, user_id, app_id, app_platform, error_major, error_in_detail, create_time_ms FROM errors
"""

ERROR_COUNTS_BY_MAJOR_DAILY_SQL = f"""
WITH {_PAGE_ERROR_STAGES}
SELECT strftime(epoch_ms(create_time_ms + 28800000), '%Y-%m-%d') AS day, app_id, error_major,
       count(*) AS errors, count(DISTINCT user_id) AS users
FROM errors WHERE create_time_ms IS NOT NULL
GROUP BY ALL
"""

TOP_ERROR_SIGNATURES_SQL = f"""
WITH {_PAGE_ERROR_STAGES},
sig AS (
  SELECT CASE WHEN strpos(error_in_detail, chr(10)) > 0
              THEN substr(error_in_detail, 1, strpos(error_in_detail, chr(10)) - 1)
              ELSE error_in_detail END AS signature, app_id
  FROM errors
),
agg AS (SELECT signature, count(*) AS errors, count(DISTINCT app_id) AS apps FROM sig GROUP BY signature)
SELECT CAST(rank AS INTEGER) AS rank, signature, errors, apps FROM (
  SELECT row_number() OVER (ORDER BY errors DESC, CAST(signature AS BLOB) ASC NULLS LAST) AS rank, *
  FROM agg) WHERE rank <= 20
"""

STREAM_ERROR_COUNTS_SQL = f"""
WITH {_PAGE_ERROR_STAGES}
SELECT strftime(epoch_ms(create_time_ms + 28800000), '%Y%m%d%H') AS hour, error_major, count(*) AS errors
FROM errors GROUP BY ALL
"""

ROUTE_LOG_KINDS_SQL = f"""
WITH {_STARTUP_STAGES}, {_PAGE_ERROR_STAGES},
ids AS (SELECT DISTINCT msg_id FROM log_messages),
quarantined AS (
  SELECT msg_id FROM stages WHERE NOT decoded
  UNION SELECT msg_id FROM valid WHERE user_num IS NULL OR start_time_ms IS NULL
),
routed AS (
  SELECT ids.msg_id,
    CASE WHEN ids.msg_id IN (SELECT msg_id FROM keyed) THEN 'startup'
         WHEN ids.msg_id IN (SELECT msg_id FROM quarantined) THEN 'quarantine'
         WHEN ids.msg_id IN (SELECT msg_id FROM pages) THEN 'page'
         WHEN ids.msg_id IN (SELECT msg_id FROM errors) THEN 'error'
         ELSE 'dropped' END AS route
  FROM ids
),
routes(route) AS (VALUES ('startup'), ('quarantine'), ('page'), ('error'), ('dropped'))
SELECT routes.route, count(routed.msg_id) AS records
FROM routes LEFT JOIN routed USING (route) GROUP BY routes.route
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_STARTUP_STAGES}, {_PAGE_ERROR_STAGES},
ev AS (
  SELECT DISTINCT k.msg_id, k.arrival_ms, 'startup' AS kind, v.start_time_ms AS event_ms
  FROM keyed k JOIN valid v USING (msg_id)
  UNION ALL SELECT msg_id, arrival_ms, 'page', create_time_ms FROM pages WHERE create_time_ms > 0
  UNION ALL SELECT msg_id, arrival_ms, 'error', create_time_ms FROM errors WHERE create_time_ms IS NOT NULL
),
lagged AS (
  SELECT DISTINCT msg_id, kind, strftime(epoch_ms(arrival_ms + 28800000), '%Y%m%d%H') AS arrival_hour,
         arrival_ms - event_ms AS lag FROM ev
)
SELECT arrival_hour, kind, count(*) AS records,
       count(*) FILTER (WHERE lag > 3600000) AS late_1h,
       count(*) FILTER (WHERE lag > 86400000) AS late_1d,
       count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) AS max_lag_ms
FROM lagged GROUP BY ALL
"""

STREAM_HOURLY_LAUNCHES_SQL = f"""
WITH {_STARTUP_STAGES}
SELECT hour, app_id, count(DISTINCT msg_id) AS launches, count(DISTINCT user_num) AS users
FROM keyed GROUP BY ALL
"""

CITY_COUNTER_UPSERT_SQL = f"""
WITH {_STARTUP_STAGES},
per_key AS (
  SELECT arrival_ms // 5000 AS batch_id, user_num, hour, app_id,
         arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY batch_id, user_num, hour, app_id
)
SELECT city, count(*) AS user_count, count(DISTINCT batch_id) AS batches FROM per_key GROUP BY city
"""

_ARCHIVE = """
archived AS (
  SELECT DISTINCT msg_id, message AS value,
         strftime(epoch_ms(epoch_ms(arrival_ts) + 28800000), '%Y%m') AS ym,
         strftime(epoch_ms(epoch_ms(arrival_ts) + 28800000), '%d') AS dd,
         strftime(epoch_ms(epoch_ms(arrival_ts) + 28800000), '%H%M') AS hm,
         epoch_ms(arrival_ts) AS arrival_ms
  FROM log_messages WHERE contains(message, 'appVersion')
)"""

STREAM_RAW_ARCHIVE_SQL = f"""
WITH {_ARCHIVE}
SELECT value, ym, dd, hm FROM archived
"""

BACKFILL_RAW_ARCHIVE_SQL = f"""
WITH {_ARCHIVE}
SELECT value, ym, dd, hm FROM archived WHERE arrival_ms >= 1488297600000 AND arrival_ms < 1488384000000
"""

ARCHIVE_HOUR_READBACK_SQL = f"""
WITH {_ARCHIVE}
SELECT hm, count(*) AS lines FROM archived WHERE ym = '201703' AND dd = '01' AND hm BETWEEN '1000' AND '1059'
GROUP BY hm
"""

SOURCE_LOG_STREAM_SQL = """
SELECT msg_id, topic, kafka_partition, kafka_offset, epoch_ms(arrival_ts) AS arrival_ms, message FROM log_messages
"""

SINK_RAW_ARCHIVE_SQL = STREAM_RAW_ARCHIVE_SQL

SINK_CITY_COUNTERS_SQL = STREAM_CITY_USERS_SQL

QUARANTINE_RATES_BY_HOUR_SQL = f"""
WITH {_STARTUP_STAGES},
reasons AS (
  SELECT msg_id, 'malformed_json' AS reason FROM stages WHERE NOT decoded
  UNION ALL
  SELECT msg_id, CASE WHEN user_num IS NULL THEN 'bad_user_id' ELSE 'bad_start_time' END
  FROM valid WHERE user_num IS NULL OR start_time_ms IS NULL
),
c AS (SELECT DISTINCT msg_id, strftime(epoch_ms(arrival_ms + 28800000), '%Y%m%d%H') AS arrival_hour FROM cand),
per_hour AS (SELECT arrival_hour, count(*) AS candidates FROM c GROUP BY ALL),
q AS (SELECT c.arrival_hour, r.reason, count(DISTINCT r.msg_id) AS quarantined
      FROM reasons r JOIN c USING (msg_id) GROUP BY ALL)
SELECT q.arrival_hour, q.reason, q.quarantined, per_hour.candidates, q.quarantined / per_hour.candidates AS share
FROM q JOIN per_hour USING (arrival_hour)
"""

HOT_USER_SHARE_SQL = """
WITH m AS (SELECT DISTINCT msg_id, message FROM log_messages WHERE message IS NOT NULL),
o AS (
  SELECT msg_id, CASE WHEN json_valid(message) THEN CASE WHEN json_type(message) = 'OBJECT' THEN message END END AS j
  FROM m
),
u AS (
  SELECT msg_id, json_extract_string(j, '$.userId') AS user_id FROM o
  WHERE j IS NOT NULL AND json_type(j, '$.userId') = 'VARCHAR'
),
c AS (SELECT user_id, count(*) AS records FROM u GROUP BY user_id),
t AS (SELECT sum(records) AS total FROM c),
r AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, encode(user_id)) AS INTEGER) AS rank, user_id, records,
             records / total AS share FROM c, t)
SELECT rank, user_id, records, share FROM r WHERE rank <= 10
"""

CITY_COUNTER_DRIFT_SQL = f"""
WITH {_STARTUP_STAGES},
per_key AS (
  SELECT user_num, hour, app_id, arg_min(city, (arrival_ms, msg_id)) AS city
  FROM keyed GROUP BY user_num, hour, app_id
)
SELECT city, count(*) AS user_count, count(DISTINCT user_num) AS users,
       count(*) / count(DISTINCT user_num) AS keys_per_user
FROM per_key GROUP BY city
"""

RELEASE_STABILITY_SQL = f"""
WITH {_STARTUP_STAGES}, {_PAGE_ERROR_STAGES},
r AS (SELECT DISTINCT msg_id, user_id, app_id, app_version, start_time_ms FROM valid WHERE start_time_ms IS NOT NULL),
e AS (SELECT e.msg_id, e.user_id, e.app_id, arg_max(r.app_version, (r.start_time_ms, r.msg_id)) AS app_version
      FROM errors e LEFT JOIN r ON r.user_id = e.user_id AND r.app_id = e.app_id AND r.start_time_ms <= e.create_time_ms
      GROUP BY ALL),
b AS (SELECT app_id, app_version, user_id, 0 AS n FROM r UNION ALL SELECT app_id, app_version, user_id, 1 FROM e),
c AS (SELECT app_id, app_version, count(DISTINCT user_id) FILTER (n = 0) AS users, CAST(sum(n) AS BIGINT) AS errors,
             count(DISTINCT user_id) FILTER (n = 1) AS error_users FROM b GROUP BY ALL)
SELECT *, CASE WHEN users > 0 THEN 1 - error_users / users END AS error_free FROM c
"""

LIVE_JOBS_SQL = f"""
WITH {_STARTUP_STAGES},
bus AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, contains(message, 'appVersion') AS archived FROM log_messages),
used AS (SELECT DISTINCT msg_id FROM keyed),
jobs AS (
  SELECT 'city-counter' AS job, bus.*, msg_id IN (FROM used) AS used FROM bus
  UNION ALL
  SELECT 'raw-archiver', bus.*, coalesce(archived, false) FROM bus
)
SELECT job, topic, kafka_partition, count(*) AS records, max(kafka_offset) + 1 AS next_offset, count(*) FILTER (used) AS kept
FROM jobs GROUP BY ALL
"""

ERASE_USER_FROM_ARCHIVE_SQL = f"""
WITH {_ARCHIVE}
SELECT ym, dd, count(*) AS before, count(*) FILTER (own) AS erased, count(*) FILTER (NOT own) AS after
FROM (SELECT *, regexp_matches(value, '(^|[^A-Za-z0-9])user00000007($|[^A-Za-z0-9])') AS own FROM archived)
GROUP BY ym, dd
"""

DAILY_APP_FACTS_SQL = f"""
WITH {_STARTUP_STAGES}, {_PAGE_ERROR_STAGES},
events AS (
  SELECT DISTINCT 'launch' AS kind, msg_id, arrival_ms, start_time_ms AS ms, app_id, user_num FROM valid
  WHERE user_num IS NOT NULL AND start_time_ms IS NOT NULL
  UNION ALL
  SELECT 'page', msg_id, arrival_ms, create_time_ms, app_id, NULL FROM pages WHERE create_time_ms > 0
  UNION ALL
  SELECT 'error', msg_id, arrival_ms, create_time_ms, app_id, NULL FROM errors WHERE create_time_ms IS NOT NULL
),
dated AS (
  SELECT *, epoch_ms(ms + 28800000) AS local_time, strftime(epoch_ms(arrival_ms + 28800000), '%Y-%m-%d') AS load FROM events
  WHERE ms BETWEEN -28800000 AND 253402271999999
)
SELECT strftime(local_time, '%Y-%m-%d') AS day, app_id, count(*) FILTER (kind = 'launch') AS launches, count(DISTINCT user_num) AS users,
       count(*) FILTER (kind = 'page') AS page_views, count(*) FILTER (kind = 'error') AS errors, min(load) AS first_load, max(load) AS last_load
FROM dated GROUP BY ALL
"""
