"""Reference SQL (DuckDB dialect) for the page-visit, device, counter and offset reports.

Local time is UTC+8 as a fixed offset.
"""

PAGE_TRANSITION_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits)
SELECT app_id, current_page, next_page, count(*) AS moves, count(DISTINCT user_id) AS users
FROM v WHERE next_page IS NOT NULL AND next_page <> '' GROUP BY ALL
"""

PAGE_STAY_STATS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits)
SELECT current_page, count(*) AS visits, CAST(sum(stay_duration_secs) AS BIGINT) AS total_secs,
       max(stay_duration_secs) AS max_secs, sum(stay_duration_secs) / count(*) AS avg_secs
FROM v WHERE stay_duration_secs IS NOT NULL GROUP BY ALL
"""

SESSION_DEPTH_DISTRIBUTION_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits)
SELECT app_id, page_view_cnt_in_session AS depth, count(*) AS sessions
FROM v WHERE page_visit_index = 0 GROUP BY ALL
"""

DURATION_MINUTES_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits)
SELECT CAST(ceil(stay_duration_secs / 60) AS BIGINT) AS minutes, count(*) AS visits FROM v GROUP BY ALL
"""

ALIGN_TO_DAY_BOUNDS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits),
d AS (SELECT visit_id, CAST(epoch_ms(create_time_ms + 28800000) AS DATE) AS d FROM v
      WHERE create_time_ms IS NOT NULL)
SELECT visit_id, epoch_ms(CAST(d AS TIMESTAMP)) - 28800000 AS day_start_ms,
       epoch_ms(CAST(d + 1 AS TIMESTAMP)) - 28800000 - 1 AS day_end_ms,
       epoch_ms(CAST(d + 1 AS TIMESTAMP)) - 28800000 - 1000 AS day_end_sec_ms
FROM d
"""

FILTER_TIME_RANGE_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits)
SELECT visit_id, create_time_ms,
       CAST(epoch_ms(create_time_ms + 28800000) AS DATE) = DATE '2017-05-20' AS same_day
FROM v WHERE create_time_ms BETWEEN 1493568000000 AND 1496246399999
"""

EXPORT_JSON_ENVELOPES_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits WHERE create_time_ms IS NOT NULL),
j AS (
  SELECT user_id, app_id, strftime(epoch_ms(create_time_ms + 28800000), '%Y-%m-%d') AS day,
         create_time_ms, page_visit_index, visit_id,
         CAST(json_object('visit_id', visit_id, 'current_page', current_page, 'next_page', next_page,
                          'stay_duration_secs', stay_duration_secs, 'create_time_ms', create_time_ms) AS VARCHAR) AS item
  FROM v
)
SELECT user_id, app_id, day,
       '{data:[' || string_agg(item, ',' ORDER BY create_time_ms, page_visit_index, visit_id) || ']}' AS envelope,
       count(*) AS visits
FROM j GROUP BY ALL
"""

NORMALIZE_IDS_SQL = """
SELECT report_id,
  CASE WHEN length(replace(coalesce(device_ref, ''), ' ', '')) >= 10 THEN replace(coalesce(device_ref, ''), ' ', '')
       ELSE lpad(replace(coalesce(device_ref, ''), ' ', ''), 10, '0') END AS device_key
FROM device_reports
"""

COERCE_NUMERIC_COLUMNS_SQL = """
SELECT report_id,
  coalesce(CASE WHEN regexp_full_match(battery_text, '[+-]?[0-9]+') THEN TRY_CAST(battery_text AS BIGINT) END, 0)
    AS battery
FROM device_reports
"""

NORMALIZE_TIMESTAMPS_SQL = r"""
WITH p AS (
  SELECT report_id, report_day, reported_at,
    CASE WHEN regexp_full_match(report_day, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(report_day, '%Y-%m-%d') END AS d,
    CASE WHEN regexp_full_match(reported_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') END AS a
  FROM device_reports
)
SELECT report_id, epoch_ms(d) - 28800000 AS day_ms, epoch_ms(a) - 28800000 AS at_ms,
       report_day IS NOT NULL AND d IS NULL AS day_bad, reported_at IS NOT NULL AND a IS NULL AS at_bad
FROM p
"""

ROLLUP_TIME_KEYS_SQL = """
WITH levels(level, first, last) AS (
  VALUES ('hour', 1, 10), ('day', 1, 8), ('month', 1, 6), ('day_of_month', 7, 8), ('hour_of_day', 9, 10),
         ('minute', 11, 12)
),
x AS (
  SELECT level, CASE WHEN minute_key IS NULL OR length(minute_key) < last THEN ''
                     ELSE substr(minute_key, first, last - first + 1) END AS label,
         launches, users
  FROM minute_counters, levels
)
SELECT level, label, CAST(sum(launches) AS BIGINT) AS launches, CAST(sum(users) AS BIGINT) AS users,
       count(*) AS rows
FROM x GROUP BY ALL
"""

REKEY_PERIODS_SQL = r"""
WITH k AS (
  SELECT counter_id,
    CASE WHEN regexp_full_match(substr(minute_key, 1, 8), '[0-9]{8}')
         THEN CAST(try_strptime(substr(minute_key, 1, 8), '%Y%m%d') AS DATE) END AS d
  FROM minute_counters
)
SELECT counter_id, strftime(d, '%Y%m%d') AS day_key, strftime(d - 1, '%Y%m%d') AS prev_day,
       strftime(CAST(d + INTERVAL 1 MONTH AS DATE), '%Y%m%d') AS next_month_day
FROM k
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_record AS (SELECT topic, msg_id, count(*) AS n FROM log_messages GROUP BY ALL),
d AS (SELECT topic, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS records,
             count(*) FILTER (WHERE n > 1) AS redelivered FROM per_record GROUP BY topic),
p AS (SELECT topic, message, count(DISTINCT msg_id) AS ids FROM log_messages WHERE message IS NOT NULL GROUP BY ALL),
r AS (SELECT topic, CAST(sum(ids - 1) AS BIGINT) AS repeated_payloads FROM p GROUP BY topic)
SELECT d.topic, deliveries, records, redelivered, coalesce(repeated_payloads, 0) AS repeated_payloads
FROM d LEFT JOIN r USING (topic)
"""

CONSUMER_LAG_REPORT_SQL = """
WITH c AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, kafka_partition
                                   ORDER BY committed_at, commit_id) AS prev
  FROM offset_commits
),
g AS (
  SELECT group_id, topic, kafka_partition, arg_max(next_offset, (committed_at, commit_id)) AS committed,
         count(*) AS commits, count(*) FILTER (WHERE next_offset < prev) AS resets
  FROM c GROUP BY ALL
),
e AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM log_messages GROUP BY ALL)
SELECT g.group_id, g.topic, g.kafka_partition, committed, end_offset, end_offset - committed AS lag, commits, resets
FROM g LEFT JOIN e USING (topic, kafka_partition)
"""

STREAM_RESUME_SQL = """
WITH pos AS (
  SELECT topic, kafka_partition, arg_max(next_offset, (committed_at, commit_id)) AS resume
  FROM offset_commits WHERE group_id = 'city-counter' GROUP BY ALL
)
SELECT DISTINCT m.msg_id, m.topic, m.kafka_partition, m.kafka_offset
FROM log_messages m LEFT JOIN pos USING (topic, kafka_partition)
WHERE pos.resume IS NULL OR m.kafka_offset >= pos.resume
"""

STREAM_OFFSET_LEDGER_SQL = """
SELECT epoch_ms(arrival_ts) // 5000 AS batch_id, topic, kafka_partition, min(kafka_offset) AS from_offset,
       max(kafka_offset) + 1 AS until_offset, count(DISTINCT kafka_offset) AS records
FROM log_messages GROUP BY ALL
"""

STREAM_BOUNDED_BACKFILL_SQL = """
WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM log_messages),
i AS (SELECT *, (row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) - 1) // 500 AS batch_no
      FROM o)
SELECT CAST(batch_no AS BIGINT) AS batch_no, topic, kafka_partition, min(kafka_offset) AS from_offset,
       max(kafka_offset) + 1 AS until_offset, count(*) AS records
FROM i GROUP BY ALL
"""

ARCHIVE_PARTITIONS_SQL = """
SELECT DISTINCT msg_id, strftime(epoch_ms(epoch_ms(arrival_ts) + 28800000), '%Y%m') AS ym,
       strftime(epoch_ms(epoch_ms(arrival_ts) + 28800000), '%d') AS dd,
       strftime(epoch_ms(epoch_ms(arrival_ts) + 28800000), '%H%M') AS hm
FROM log_messages
"""

SESSION_PATHS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_visits),
s AS (SELECT app_id, user_id, current_page AS page1, lead(current_page) OVER w AS page2, lead(current_page, 2) OVER w AS page3,
             page_visit_index AS i, lead(page_visit_index) OVER w AS j, lead(page_visit_index, 2) OVER w AS k
      FROM v WINDOW w AS (PARTITION BY user_id, app_id ORDER BY visit_id)),
c AS (SELECT app_id, page1, page2, page3, count(*) AS times, count(DISTINCT user_id) AS users FROM s
      WHERE j = i + 1 AND k = j + 1 AND page1 IS NOT NULL AND page2 IS NOT NULL AND page3 IS NOT NULL GROUP BY ALL)
SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY times DESC, encode(page1), encode(page2), encode(page3)) AS INTEGER) AS rank,
       page1, page2, page3, times, users
FROM c QUALIFY rank <= 10
"""
