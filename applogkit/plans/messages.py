"""Reports over the raw bus messages (``log_messages``).

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
warehouse tables, and returns a lazily evaluated DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.functions.timecols import use_utc_session
from applogkit.functions.payloads import HEADER, PARSED, parse_payload
from applogkit.operators import activity, delivery, logs, pages, releases, routing
from applogkit.session import new_run_dir
from applogkit.sources.tables import read_table, spread


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records frame (msg_id, arrival_ms, message) of the bus-message table."""
    use_utc_session(spark)
    return logs.log_records(spread(read_table(spark, base_dir, "log_messages")))


def filter_known_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.filter_known_logs(_records(spark, base_dir))


def filter_startup_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.filter_startup_candidates(_records(spark, base_dir))


def classify_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.classify_logs(_records(spark, base_dir))


def decode_startup_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.decode_startup_logs(_records(spark, base_dir))


def filter_valid_startups(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.filter_valid_startups(_records(spark, base_dir))


def quarantine_bad_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.quarantine_bad_logs(_records(spark, base_dir))


def decode_page_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.decode_page_logs(_records(spark, base_dir))


def decode_error_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.decode_error_logs(_records(spark, base_dir))


def activity_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.activity_keys(_records(spark, base_dir))


def user_hour_app_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.user_hour_app_counts(logs.keyed_startups(_records(spark, base_dir)))


def city_activation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activation keys per city, the whole table taken as one batch (the flagship report)."""
    return activity.city_activation_counts(logs.keyed_startups(_records(spark, base_dir)))


def city_users_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.city_users_by_batch(logs.keyed_startups(_records(spark, base_dir)))


def behavior_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.behavior_stats(user_hour_app_counts(spark, base_dir))


def sort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.sort_activity(spark, user_hour_app_counts(spark, base_dir))


def keys_in_several_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.keys_in_several_cities(logs.keyed_startups(_records(spark, base_dir)))


def error_counts_by_major_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.error_counts_by_major_daily(logs.decode_error_logs(_records(spark, base_dir)))


def top_error_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.top_error_signatures(logs.decode_error_logs(_records(spark, base_dir)), 20)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival lag per local arrival hour and kind for records that carry an event time (one parse)."""
    return delivery.late_arrival_report(routing.timed_events(_records(spark, base_dir)))


def hot_user_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users sending most records (strict JSON objects with a userId in quotes) and their share."""
    recs = _records(spark, base_dir).where(F.col("message").isNotNull())
    parsed = parse_payload(recs.select("msg_id", "message"), HEADER[:1])
    p = F.col(PARSED)
    with_user = parsed.where(p.getField("userId").isNotNull()
                             & F.col("message").rlike(r'"userId"[ \t\r\n]*:[ \t\r\n]*"')).select(
        "msg_id", p.getField("userId").alias("user_id"))
    return delivery.hot_user_share(with_user, 10)


def route_log_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every record into typed startup, quarantine, page, error and dropped tables
    (one folder per route under a fresh run folder), then count records per route."""
    out_dir = new_run_dir(spark, "ingest")
    routing.ingest(spark, _records(spark, base_dir), out_dir)
    return routing.route_counts_from(spark, out_dir)


def quarantine_rates_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of startup candidates quarantined per local arrival hour and reason."""
    return logs.quarantine_rates_by_hour(_records(spark, base_dir))


def city_counter_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activation counter per city against the distinct users it stands for."""
    return activity.city_counter_drift(logs.keyed_startups(_records(spark, base_dir)))


def release_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per app version, and the share of its users that had none."""
    return releases.release_stability(routing.runs_and_errors(_records(spark, base_dir)))
