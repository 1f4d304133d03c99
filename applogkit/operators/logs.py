"""Routing, decoding and validation of raw log messages.

Input of every job here is a *records* frame: one row per bus delivery with
``msg_id``, ``arrival_ms`` (epoch ms of arrival) and ``message``. A record
delivered twice appears twice with the same ``msg_id`` and identical content;
jobs that return one row per record drop the copies with ``distinct`` on their
output columns (a hash aggregation combined map-side), after parsing.

The substring gates are part of the semantics: a marker may sit anywhere in
the text, values included, and nothing is parsed before the gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applogkit.config import (CURRENT_PAGE_MARKER, DEFAULT_TZ, ERROR_MARKER, NULL_CITY, PAGE_MARKER,
                              STARTUP_MARKER, USER_PREFIX_LEN, VERSION_MARKER)
from applogkit.functions.payloads import ERROR_FIELDS, PAGE_FIELDS, PARSED, STARTUP_FIELDS, decode_payload
from applogkit.functions.text import is_blank, strict_long
from applogkit.functions.timecols import hour_key, ts_to_ms

STARTUP_COLUMNS = ["msg_id", "user_id", "app_id", "app_platform", "app_version", "start_time_ms",
                   "active_time_ms", "city"]


def log_records(messages: DataFrame) -> DataFrame:
    """Project a bus-message table to the records frame (msg_id, arrival_ms, message)."""
    return messages.select("msg_id", ts_to_ms("arrival_ts").alias("arrival_ms"), "message")


# --- substring gates -----------------------------------------------------------

def known_kind_predicate(message: Column) -> Column:
    """The message mentions a startup, page or error marker anywhere."""
    return (message.contains(STARTUP_MARKER) | message.contains(PAGE_MARKER)
            | message.contains(ERROR_MARKER))


def startup_candidate_predicate(message: Column) -> Column:
    """The counter's first gate: both startup markers appear in the text."""
    return message.contains(STARTUP_MARKER) & message.contains(VERSION_MARKER)


def kind_of(message: Column) -> Column:
    """The archiver's first-match routing: startup, then page, else error."""
    return (F.when(message.contains(VERSION_MARKER), F.lit("startup"))
            .when(message.contains(CURRENT_PAGE_MARKER), F.lit("page"))
            .otherwise(F.lit("error")))


def filter_known_logs(records: DataFrame) -> DataFrame:
    """Messages that look like one of the three kinds; one row per msg_id."""
    return (records.where(known_kind_predicate(F.col("message")))
            .select("msg_id", "message").distinct())


def filter_startup_candidates(records: DataFrame) -> DataFrame:
    """Messages holding both startup markers; one row per msg_id."""
    return (records.where(startup_candidate_predicate(F.col("message")))
            .select("msg_id", "message").distinct())


def classify_logs(records: DataFrame) -> DataFrame:
    """kind of every non-null message; one row per msg_id."""
    return (records.where(F.col("message").isNotNull())
            .select("msg_id", kind_of(F.col("message")).alias("kind"))
            .distinct())


# --- startup pipeline --------------------------------------------------------

def quarantine_reason(decoded: Column, blank: Column, user_num: Column, hour: Column) -> Column:
    """Why a startup candidate cannot be decoded or keyed; null when it can, or when a field it needs is blank.

    A start time that is missing or beyond the calendar has no hour.
    """
    return (F.when(~decoded, F.lit("malformed_json"))
            .when(blank, F.lit(None).cast("string"))
            .when(user_num.isNull(), F.lit("bad_user_id"))
            .when(hour.isNull(), F.lit("bad_start_time")))


def startup_stages(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every startup candidate with its decode, validation and keying outcome.

    Columns: the records columns, the typed startup fields, and
    ``decoded`` (strict JSON object with numeric number fields),
    ``valid`` (decoded and user, app and version not blank),
    ``user_num``, ``hour``, ``city_key`` (city, 'null' when missing) and
    ``reason`` ('malformed_json', 'bad_user_id', 'bad_start_time' or null).
    A row is keyed when ``valid`` and ``reason`` is null. Copies of a record are
    not removed here. Parsing, number conversion, the blank test and the user
    number are each evaluated once per row.
    """
    cands = records.where(startup_candidate_predicate(F.col("message"))).select("msg_id", "arrival_ms", "message")
    p = F.col(PARSED)
    user_id = p.getField("userId")
    extra = (
        F.when(F.length(user_id) > USER_PREFIX_LEN,
               strict_long(F.substring(user_id, USER_PREFIX_LEN + 1, 1 << 30))).alias("_user_num"),
        (is_blank(user_id) | is_blank(p.getField("appId")) | is_blank(p.getField("appVersion"))).alias("_blank"),
    )
    dec = decode_payload(cands, STARTUP_FIELDS, extra=extra)
    decoded = F.col("object_ok") & F.col("numbers_ok")
    staged = dec.select("msg_id", "arrival_ms", "message", decoded.alias("decoded"),
                        *[f.column for f in STARTUP_FIELDS], "_user_num", "_blank")
    valid = F.col("decoded") & ~F.col("_blank")
    reason = quarantine_reason(F.col("decoded"), F.col("_blank"), F.col("user_num"), F.col("hour"))
    return (staged
            .withColumn("valid", valid)
            .withColumn("user_num", F.when(F.col("valid"), F.col("_user_num")))
            .withColumn("hour", F.when(F.col("valid"), hour_key("start_time_ms", tz)))
            .withColumn("city_key", F.coalesce(F.col("city"), F.lit(NULL_CITY)))
            .withColumn("reason", reason)
            .drop("_user_num", "_blank"))


def keyed_startups(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Keyed startups, copies included: msg_id, arrival_ms, user_num, hour, app_id, city."""
    stages = startup_stages(records, tz)
    return (stages.where(F.col("valid") & F.col("reason").isNull())
            .select("msg_id", "arrival_ms", "user_num", "hour", "app_id",
                    F.col("city_key").alias("city")))


def decode_startup_logs(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed startup table of the candidates that decode; one row per msg_id."""
    stages = startup_stages(records, tz)
    return stages.where("decoded").select(*STARTUP_COLUMNS).distinct()


def filter_valid_startups(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Decoded startups whose user, app and version are present and not blank."""
    stages = startup_stages(records, tz)
    return stages.where("valid").select(*STARTUP_COLUMNS).distinct()


def activity_keys(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One activity key per keyed startup: msg_id, user_num, hour, app_id, city."""
    return (keyed_startups(records, tz).select("msg_id", "user_num", "hour", "app_id", "city")
            .distinct())


def quarantine_bad_logs(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Candidates that cannot be decoded or keyed, with the first failing reason."""
    stages = startup_stages(records, tz)
    return (stages.where(F.col("reason").isNotNull()).select("msg_id", "reason", "message")
            .distinct())


# --- page and error logs ----------------------------------------------------

PAGE_COLUMNS = ["msg_id", "user_id", "app_id", "app_platform", "page_view_cnt_in_session", "current_page",
                "page_visit_index", "next_page", "stay_duration_secs", "create_time_ms"]
ERROR_COLUMNS = ["msg_id", "user_id", "app_id", "app_platform", "error_major", "error_in_detail",
                 "create_time_ms"]


def page_rows(records: DataFrame) -> DataFrame:
    """Decoded page-visit logs with arrival_ms, copies included; numbers default to 0."""
    pages = records.where(F.col("message").isNotNull() & (kind_of(F.col("message")) == "page"))
    dec = decode_payload(pages.select("msg_id", "arrival_ms", "message"), PAGE_FIELDS, number_default=0)
    return dec.where(F.col("object_ok") & F.col("numbers_ok")).select(
        "msg_id", "arrival_ms", *[f.column for f in PAGE_FIELDS])


def error_rows(records: DataFrame) -> DataFrame:
    """Decoded error logs with arrival_ms, copies included; detail kept whole."""
    errors = records.where(F.col("message").isNotNull() & (kind_of(F.col("message")) == "error"))
    dec = decode_payload(errors.select("msg_id", "arrival_ms", "message"), ERROR_FIELDS)
    return dec.where(F.col("object_ok") & F.col("numbers_ok")).select(
        "msg_id", "arrival_ms", *[f.column for f in ERROR_FIELDS])


def decode_page_logs(records: DataFrame) -> DataFrame:
    """Typed page-visit table; one row per msg_id."""
    return page_rows(records).select(*PAGE_COLUMNS).distinct()


def decode_error_logs(records: DataFrame) -> DataFrame:
    """Typed error table; one row per msg_id."""
    return error_rows(records).select(*ERROR_COLUMNS).distinct()


QUARANTINE_REASONS = ("malformed_json", "bad_user_id", "bad_start_time")


def quarantine_rates_by_hour(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local arrival hour and reason: quarantined candidates and their share of the hour's candidates.

    One aggregation per hour counts candidates and each reason together; the
    reason counts are then unpivoted, so no join is needed.
    """
    stages = startup_stages(records, tz).select(
        "msg_id", hour_key(F.col("arrival_ms"), tz).alias("arrival_hour"), "reason").distinct()
    per_hour = stages.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.sum((F.col("reason") == F.lit(r)).cast("bigint")).alias(r) for r in QUARANTINE_REASONS])
    rows = per_hour.select("arrival_hour", "candidates", F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).alias("quarantined"))
        for r in QUARANTINE_REASONS])).alias("_r"))
    return rows.where(F.col("_r.quarantined") > 0).select(
        "arrival_hour", F.col("_r.reason").alias("reason"), F.col("_r.quarantined").alias("quarantined"),
        "candidates", (F.col("_r.quarantined") / F.col("candidates")).alias("share"))
