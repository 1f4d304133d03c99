"""Reports over page visits, device reports, minute counters and bus offsets.

Tables whose rows can repeat (``page_visits``) are read once per key with the
copies dropped map-side; tables with unique ids are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.functions import timecols as T
from applogkit.functions.timecols import use_utc_session
from applogkit.operators import delivery, devices, pages, periods, timeline
from applogkit.sources.tables import read_distinct, read_table

# Inclusive report range and anchor of the page-visit time filter, epoch ms:
# 2017-05-01 00:00:00.000 to 2017-05-31 23:59:59.999 and 2017-05-20 12:00 (UTC+8).
VISIT_RANGE_START_MS = 1493568000000
VISIT_RANGE_END_MS = 1496246399999
VISIT_ANCHOR_MS = 1495252800000

# Consumer group whose pending records the resume report lists.
RESUME_GROUP = "city-counter"

# Device settings lifted to columns: JSON name -> column.
SETTINGS_COLUMNS = {"theme": "theme", "lang": "lang", "data.saver": "data_saver", "push": "push"}


def _visits(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    use_utc_session(spark)
    return read_distinct(spark, base_dir, "page_visits", "visit_id", columns)


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc_session(spark)
    return read_table(spark, base_dir, "device_reports")


def _counters(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc_session(spark)
    return read_table(spark, base_dir, "minute_counters")


# --- page visits ---------------------------------------------------------------

def page_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_transition_counts(_visits(spark, base_dir, ["app_id", "current_page", "next_page", "user_id"]))


def page_stay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_stay_stats(_visits(spark, base_dir, ["current_page", "stay_duration_secs"]))


def session_depth_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.session_depth_distribution(
        _visits(spark, base_dir, ["app_id", "page_visit_index", "page_view_cnt_in_session"]))


def session_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent three-page paths of each app."""
    return pages.session_paths(_visits(spark, base_dir, ["user_id", "app_id", "current_page", "page_visit_index"]))


def duration_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.duration_minutes(_visits(spark, base_dir, ["stay_duration_secs"]))


def align_to_day_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.align_to_day_bounds(_visits(spark, base_dir, ["create_time_ms"]))


def filter_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.filter_time_range(_visits(spark, base_dir, ["create_time_ms"]),
                                      VISIT_RANGE_START_MS, VISIT_RANGE_END_MS, VISIT_ANCHOR_MS)


def export_json_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits per app and local day, in time order, packed into one envelope."""
    rows = _visits(spark, base_dir, ["user_id", "app_id", "create_time_ms", "page_visit_index", "current_page",
                                    "next_page", "stay_duration_secs"])
    rows = rows.where(F.col("create_time_ms").isNotNull())
    out = devices.export_json_envelopes(
        rows, [F.col("user_id"), F.col("app_id"), T.day_label(F.col("create_time_ms")).alias("day")],
        ["create_time_ms", "page_visit_index", "visit_id"],
        ["visit_id", "current_page", "next_page", "stay_duration_secs", "create_time_ms"])
    return out.select("user_id", "app_id", "day", "envelope", "visits")


# --- device reports --------------------------------------------------------------

def normalize_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.normalize_ids(_reports(spark, base_dir))


def coerce_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.coerce_numeric_columns(_reports(spark, base_dir), {"battery_text": "battery"})


def explode_json_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.explode_json_arrays(_reports(spark, base_dir), "installed_apps", "app_id")


def flatten_json_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.flatten_json_objects(_reports(spark, base_dir), "settings")


def settings_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return devices.lift_json_fields(_reports(spark, base_dir), SETTINGS_COLUMNS, "settings")


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.normalize_timestamps(_reports(spark, base_dir), {
        "report_day": ("yyyy-MM-dd", "day_ms", "day_bad"),
        "reported_at": ("yyyy-MM-dd HH:mm:ss", "at_ms", "at_bad"),
    })


# --- minute counters ------------------------------------------------------------

def rollup_time_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.rollup_time_keys(_counters(spark, base_dir))


def rekey_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.rekey_periods(_counters(spark, base_dir), -1, 1)


# --- bus offsets and delivery ----------------------------------------------------

def _bus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc_session(spark)
    return read_table(spark, base_dir, "log_messages")


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc_session(spark)
    return read_table(spark, base_dir, "offset_commits")


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.duplicate_delivery_report(_bus_messages(spark, base_dir).select("topic", "msg_id", "message"))


def consumer_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.consumer_lag_report(spark, _commits(spark, base_dir), _bus_messages(spark, base_dir))


def stream_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.stream_resume(spark, _bus_messages(spark, base_dir), _commits(spark, base_dir), RESUME_GROUP)


def stream_offset_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.offset_ledger(_bus_messages(spark, base_dir))


def stream_bounded_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.bounded_backfill(spark, _bus_messages(spark, base_dir))


def archive_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.archive_partitions(_bus_messages(spark, base_dir))
