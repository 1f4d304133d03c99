"""End-to-end ingest: route every record to exactly one typed table.

Routes: 'startup' (keyed startup), 'quarantine' (startup candidate that cannot
be decoded or keyed), 'page', 'error' (decoded page and error logs) and
'dropped' (null or undecodable page and error payloads, blank-field startups,
startup-kind messages without the active-time marker).

Each message is parsed once with the union of the three payload schemas; the
kind decides which fields are typed and checked. The routed rows are written
in one job, partitioned by route, so every route is one folder and re-running
the job overwrites instead of adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.config import DEFAULT_TZ, NULL_CITY, USER_PREFIX_LEN
from applogkit.functions.payloads import (ERROR_FIELDS, PAGE_FIELDS, PARSED, STARTUP_FIELDS, PayloadField,
                                          decode_payload, materialize)
from applogkit.functions.text import is_blank, strict_long
from applogkit.functions.timecols import hour_key
from applogkit.operators.logs import kind_of, quarantine_reason, startup_candidate_predicate

ROUTES = ("startup", "quarantine", "page", "error", "dropped")


def _union_fields() -> tuple[PayloadField, ...]:
    seen: dict[str, PayloadField] = {}
    for f in STARTUP_FIELDS + PAGE_FIELDS + ERROR_FIELDS:
        seen.setdefault(f.json_name, f)
    return tuple(seen.values())


ALL_FIELDS = _union_fields()

# Typed columns of each route's table.
ROUTE_COLUMNS = {
    "startup": ["msg_id", "user_id", "app_id", "app_platform", "app_version", "start_time_ms", "active_time_ms",
                "city", "user_num", "hour"],
    "quarantine": ["msg_id", "reason", "message"],
    "page": ["msg_id", "user_id", "app_id", "app_platform", "page_view_cnt_in_session", "current_page",
             "page_visit_index", "next_page", "stay_duration_secs", "create_time_ms"],
    "error": ["msg_id", "user_id", "app_id", "app_platform", "error_major", "error_in_detail", "create_time_ms"],
    "dropped": ["msg_id", "message"],
}


def _numbers_ok(fields) -> F.Column:
    ok = F.lit(True)
    for f in fields:
        if f.numeric:
            ok = ok & (F.col("_txt_" + f.column).isNull() | F.col(f.column).isNotNull())
    return ok


def route_records(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every record with its route and the typed columns of the routes (copies kept).

    The payload is decoded once with the union of the three schemas; page
    numbers are typed as the page table wants them when the page table is read.
    """
    msg = F.col("message")
    base = records.select("msg_id", "arrival_ms", "message",
                          F.when(msg.isNotNull(), kind_of(msg)).alias("kind"),
                          F.coalesce(startup_candidate_predicate(msg), F.lit(False)).alias("candidate"))
    p = F.col(PARSED)
    user_id = p.getField("userId")
    extra = (
        F.when(F.length(user_id) > USER_PREFIX_LEN,
               strict_long(F.substring(user_id, USER_PREFIX_LEN + 1, 1 << 30))).alias("user_num"),
        (is_blank(user_id) | is_blank(p.getField("appId")) | is_blank(p.getField("appVersion"))).alias("_blank"),
    )
    dec = decode_payload(base, ALL_FIELDS, extra=extra, keep_texts=True)
    s_ok = F.col("object_ok") & _numbers_ok(STARTUP_FIELDS)
    p_ok = F.col("object_ok") & _numbers_ok(PAGE_FIELDS)
    e_ok = F.col("object_ok") & _numbers_ok(ERROR_FIELDS)
    reason = quarantine_reason(s_ok, F.col("_blank"), F.col("user_num"), hour_key("start_time_ms", tz))
    cand = F.col("candidate")
    route = (F.when(F.col("kind").isNull(), F.lit("dropped"))
             .when(cand & s_ok & F.col("_blank"), F.lit("dropped"))
             .when(cand & reason.isNull(), F.lit("startup"))
             .when(cand, F.lit("quarantine"))
             .when((F.col("kind") == "page") & p_ok, F.lit("page"))
             .when((F.col("kind") == "error") & e_ok, F.lit("error"))
             .otherwise(F.lit("dropped")))
    routed = materialize(dec.drop(PARSED), route.alias("route"), reason.alias("_reason"))

    def is_route(name: str) -> F.Column:
        return F.col("route") == name

    return routed.select(
        "msg_id", "arrival_ms", "route",
        F.when(is_route("quarantine"), F.col("_reason")).alias("reason"),
        *[F.col(f.column) for f in ALL_FIELDS if f.column not in ("city", "user_num")],
        F.when(is_route("startup"), F.coalesce("city", F.lit(NULL_CITY))).otherwise(F.col("city")).alias("city"),
        F.when(is_route("startup"), F.col("user_num")).alias("user_num"),
        F.when(is_route("startup"), hour_key("start_time_ms", tz)).alias("hour"),
        F.when(F.col("route").isin("quarantine", "dropped"), F.col("message")).alias("message"),
    )


def route_table(routed: DataFrame, route: str) -> DataFrame:
    """The typed table of one route out of routed rows."""
    rows = routed.where(F.col("route") == route)
    if route == "page":
        rows = rows.select("msg_id", *[
            F.coalesce(F.col(f.column).cast(f.numeric), F.lit(0).cast(f.numeric)).alias(f.column) if f.numeric
            else F.col(f.column) for f in PAGE_FIELDS])
    return rows.select(*ROUTE_COLUMNS[route])


def ingest(spark: SparkSession, records: DataFrame, out_dir: str, tz: str = DEFAULT_TZ) -> str:
    """Write one row per record, partitioned by route, under ``out_dir``; overwrites a previous run.

    Copies of a record are removed on the routed rows, which carry the raw
    message only for quarantined and dropped records.
    """
    routed = route_records(records, tz).distinct()
    routed.write.mode("overwrite").partitionBy("route").parquet(out_dir)
    return out_dir


def read_route(spark: SparkSession, out_dir: str, route: str) -> DataFrame:
    """Read one route's typed table back from an ingest folder."""
    routed = spark.read.parquet(out_dir)
    return route_table(routed, route)


def route_counts_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records per route of an ingest folder, all five routes present."""
    counts = spark.read.parquet(out_dir).groupBy("route").agg(F.count(F.lit(1)).alias("records"))
    names = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    return names.join(counts, "route", "left").select(
        "route", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))


def timed_events(records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Records with an event time, from one parse: (msg_id, kind, arrival_ms, event_ms).

    Keyed startups use their start time, page logs a creation time above 0 and
    error logs a present creation time.
    """
    routed = route_records(records, tz)
    event = (F.when(F.col("route") == "startup", F.col("start_time_ms"))
             .when((F.col("route") == "page") & (F.col("create_time_ms") > 0), F.col("create_time_ms"))
             .when(F.col("route") == "error", F.col("create_time_ms")))
    timed = routed.select("msg_id", F.col("route").alias("kind"), "arrival_ms", event.alias("event_ms"))
    return timed.where(F.col("kind").isin("startup", "page", "error") & F.col("event_ms").isNotNull())


def runs_and_errors(records: DataFrame) -> DataFrame:
    """Valid startups with a start time, and errors, from one parse and once per record.

    Columns: msg_id, user_id, app_id, at (epoch ms), app_version (null for errors), is_error.
    A startup needs no numeric user id here.
    """
    routed = route_records(records)
    is_error = F.col("route") == "error"
    is_run = (F.col("route") == "startup") | F.coalesce(F.col("reason") == "bad_user_id", F.lit(False))
    at = F.when(is_error, F.col("create_time_ms")).otherwise(F.col("start_time_ms"))
    rows = routed.where(is_error | is_run).select(
        "msg_id", "user_id", "app_id", at.alias("at"), F.when(~is_error, F.col("app_version")).alias("app_version"), is_error.alias("is_error"))
    return rows.where("is_error or at is not null").distinct()
