"""Physical-plan checks: native execution, single parsing, pushed filters and pruned reads."""

from __future__ import annotations

import re

import pytest

from applogkit.plans import history, messages, tables


@pytest.fixture(scope="module", autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = [
    messages.city_activation_counts, messages.decode_startup_logs, messages.quarantine_bad_logs,
    messages.decode_page_logs, messages.decode_error_logs, messages.user_hour_app_counts,
    messages.city_users_by_batch, messages.keys_in_several_cities, messages.late_arrival_report,
    history.bucket_by_week, history.daily_active_users_by_city, history.weekly_retention_cohorts,
    history.approx_distinct_users_by_city_day, history.sql_period_report, tables.page_transition_counts,
    tables.flatten_json_objects, tables.settings_columns, tables.export_json_envelopes,
    tables.duplicate_delivery_report, tables.consumer_lag_report, tables.normalize_timestamps,
]


@pytest.mark.parametrize("fn", BATCH_REPORTS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_payload_parsed_once(spark, small_dir):
    text = plan_text(messages.decode_startup_logs(spark, small_dir))
    assert len(re.findall(r"from_json\(", text)) == 1


def test_substring_gate_reaches_the_scan(spark, small_dir):
    text = plan_text(messages.city_activation_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(message), StringContains(message,activeTimeInMs), " \
           "StringContains(message,appVersion)]" in text
    assert "ReadSchema: struct<msg_id:bigint,arrival_ts:timestamp,message:string>" in text


def test_sql_period_filter_folds_to_a_pushed_filter(spark, small_dir):
    text = plan_text(history.sql_period_report(spark, small_dir))
    assert "GreaterThanOrEqual(start_time_ms,1488297600000)" in text
    assert "LessThan(start_time_ms,1490976000000)" in text


def test_reports_read_only_their_columns(spark, small_dir):
    text = plan_text(history.bucket_by_week(spark, small_dir))
    assert "ReadSchema: struct<log_id:bigint,user_id:string,start_time_ms:bigint>" in text


def test_release_stability_parses_messages_once(spark, small_dir):
    assert "from_json" not in plan_text(messages.release_stability(spark, small_dir))
