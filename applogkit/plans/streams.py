"""Streaming jobs and durable stores, run over a stored bus-message table.

Each function replays ``log_messages`` under ``base_dir`` through its streaming
job (``availableNow``: drain and stop), then reads the job's durable output
back. State, checkpoints and outputs go to a fresh folder under the shared
root named by ``spark.checkpoint.dir`` (see ``applogkit.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applogkit.config import BATCH_MS, DEFAULT_TZ
from applogkit.functions.timecols import day_label, ts_to_ms, use_utc_session
from applogkit.operators import activity, daily_facts, logs
from applogkit.session import new_run_dir
from applogkit.sources import counter_store
from applogkit.sources.streams import bus_file_stream
from applogkit.sources.tables import read_table, table_path
from applogkit.streaming import aggregates, archive, city_counter, intake, live

DRAIN = {"availableNow": True}

# Arrival day rebuilt by the archive backfill, local (UTC+8): 2017-03-01.
BACKFILL_YM, BACKFILL_DD = "201703", "01"
BACKFILL_FROM_MS, BACKFILL_TO_MS = 1488297600000, 1488384000000
# Hour read back from the archive: 2017-03-01 10:00 to 10:59 local.
READBACK_YM, READBACK_DD, READBACK_HM_FROM, READBACK_HM_TO = "201703", "01", "1000", "1059"
# Batches folded into the counter snapshot: those before 2017-03-06 00:00 local.
SNAPSHOT_CUTOFF_BATCH = 1488729600000 // BATCH_MS
# Batches rewritten by the upsert job after the first write: those arriving on
# the local day 2017-03-01.
REWRITE_FROM_BATCH, REWRITE_TO_BATCH = 1488297600000 // BATCH_MS, 1488384000000 // BATCH_MS - 1
# User whose messages are erased from the archive.
ERASED_USER = "user00000007"
# Topics that the live jobs read.
LIVE_TOPICS = "mlog.app,mlog.app.v2"


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for starting streams: same cluster, its own SQL settings.

    A stateful stream fixes its number of state partitions (the shuffle
    partition count) when it first starts, for the life of its checkpoint. The
    replay streams use one state partition per task slot of the cluster,
    whatever the caller's session uses for batch shuffles.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    use_utc_session(session)
    return session


def _bus(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc_session(spark)
    return bus_file_stream(stream_session(spark), table_path(base_dir, "log_messages"))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_city_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming city counter over the table and return the final counters."""
    run = new_run_dir(spark, "city-counter")
    _drain(city_counter.start_city_counter(_bus(spark, base_dir), f"{run}/store", f"{run}/checkpoint", DRAIN))
    return city_counter.city_counters(spark, f"{run}/store")


def _batch_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc_session(spark)
    recs = logs.log_records(read_table(spark, base_dir, "log_messages"))
    return activity.batch_city_deltas(activity.with_batch_id(logs.keyed_startups(recs)))


def city_counter_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every batch's per-city deltas to the counter store, rewrite one day's batches,
    and report per-city totals and batch counts read back from the store."""
    store = new_run_dir(spark, "counter-store")
    deltas = _batch_deltas(spark, base_dir)
    counter_store.write_deltas(deltas, store)
    rewrite = deltas.where(F.col("batch_id").between(REWRITE_FROM_BATCH, REWRITE_TO_BATCH))
    counter_store.write_deltas(rewrite, store, replaces=(REWRITE_FROM_BATCH, REWRITE_TO_BATCH))
    return counter_store.batch_totals(spark, store)


def counter_snapshot_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store per-batch deltas, fold those up to the cut-off into a snapshot, report the totals."""
    store = new_run_dir(spark, "counter-store")
    counter_store.write_deltas(_batch_deltas(spark, base_dir), store)
    counter_store.compact(spark, store, SNAPSHOT_CUTOFF_BATCH)
    return counter_store.totals(spark, store)


def _update_query(spark: SparkSession, base_dir: str, name: str, build) -> str:
    run = new_run_dir(spark, name)
    _drain(aggregates.start_update_query(build(_bus(spark, base_dir)), f"{run}/out", f"{run}/checkpoint", DRAIN))
    return f"{run}/out"


def stream_hourly_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming launches and distinct users per local hour and app, drained and read back."""
    return aggregates.read_hourly_activity(
        spark, _update_query(spark, base_dir, "hourly-launches", aggregates.user_launches_stream))


def stream_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming error counts per local hour and error kind, drained and read back."""
    out = _update_query(spark, base_dir, "error-counts", aggregates.error_counts_stream)
    return aggregates.read_latest(spark, out, ["hour", "error_major"], ["errors"])


def approx_hourly_users_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming HLL estimate of distinct users and exact launches per local hour."""
    out = _update_query(spark, base_dir, "hourly-user-sketch", aggregates.approx_hourly_users_stream)
    latest = aggregates.read_latest(spark, out, ["hour"], ["launches", "users_sketch"])
    return latest.select("hour", aggregates.sketch_estimate(F.col("users_sketch")).alias("users_est"),
                         F.col("launches").cast("bigint").alias("launches"))


def stream_raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive startup-kind records with the streaming archiver and read the whole archive back."""
    run = new_run_dir(spark, "raw-archive")
    _drain(archive.start_archive_stream(_bus(spark, base_dir), f"{run}/archive", f"{run}/checkpoint", DRAIN))
    return archive.read_archive(spark, f"{run}/archive")


def _batch_archive(spark: SparkSession, base_dir: str, archive_dir: str) -> None:
    use_utc_session(spark)
    bus = read_table(spark, base_dir, "log_messages").select("msg_id", "arrival_ts", "message")
    archive.write_archive(archive.archive_lines(bus.distinct()), archive_dir)


def backfill_day(spark: SparkSession, base_dir: str, archive_dir: str, from_ms: int, to_ms: int,
                 ym: str, dd: str) -> None:
    """Rebuild the archive of the local day ``ym``/``dd``, whose arrivals lie in [from_ms, to_ms).

    If an archiver works on the archive, the day is rebuilt from the records it has
    consumed; it goes on to add the others.
    """
    arrived = F.col("arrival_ts")
    day = read_table(spark, base_dir, "log_messages").where(
        (arrived >= F.timestamp_millis(F.lit(from_ms))) & (arrived < F.timestamp_millis(F.lit(to_ms))))
    state = archive.consumed_by_archiver(spark, archive_dir)
    last = state.select("turn").first()
    if last:
        day = intake.already_consumed(day, state)
    lines = archive.archive_lines(day.select("msg_id", "arrival_ts", "message").distinct())
    archive.replace_day(lines, archive_dir, ym, dd, last and last.turn)


def backfill_raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the archive, rebuild one local day twice, and read that day's folders back."""
    run = new_run_dir(spark, "archive-backfill")
    _batch_archive(spark, base_dir, f"{run}/archive")
    for _ in range(2):
        backfill_day(spark, base_dir, f"{run}/archive", BACKFILL_FROM_MS, BACKFILL_TO_MS, BACKFILL_YM, BACKFILL_DD)
    return archive.read_archive(spark, f"{run}/archive", ym=BACKFILL_YM, dd=BACKFILL_DD)


def archive_hour_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the archive, then count lines per minute folder of one local hour, reading only its folders."""
    run = new_run_dir(spark, "archive-readback")
    _batch_archive(spark, base_dir, f"{run}/archive")
    hour = archive.read_archive(spark, f"{run}/archive", ym=READBACK_YM, dd=READBACK_DD,
                                hm_from=READBACK_HM_FROM, hm_to=READBACK_HM_TO)
    return hour.groupBy("hm").agg(F.count(F.lit(1)).alias("lines"))


def source_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the bus table through the stream source (explicit schema) and land what it delivered.

    The landed records are read back, one row per delivery (arrival as epoch
    ms), so the source can be compared with the table it replays.
    """
    run = new_run_dir(spark, "log-stream")
    query = (_bus(spark, base_dir).writeStream.format("parquet")
             .option("path", f"{run}/landed").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    _drain(query)
    landed = spark.read.parquet(f"{run}/landed")
    return landed.select("msg_id", "topic", "kafka_partition", "kafka_offset",
                         F.unix_millis("arrival_ts").alias("arrival_ms"), "message")


def sink_raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw startup-kind archive in batch (CRLF lines in minute folders) and read it back."""
    run = new_run_dir(spark, "raw-archive-batch")
    _batch_archive(spark, base_dir, f"{run}/archive")
    return archive.read_archive(spark, f"{run}/archive")


def sink_city_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every batch's per-city increments in the counter store and read the city totals back."""
    store = new_run_dir(spark, "counter-store")
    counter_store.write_deltas(_batch_deltas(spark, base_dir), store)
    return counter_store.batch_totals(spark, store).select("city", "user_count")


def stream_offset_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming city counter and read back the consumed-offset ledger it wrote with its counters."""
    run = new_run_dir(spark, "city-counter")
    _drain(city_counter.start_city_counter(_bus(spark, base_dir), f"{run}/store", f"{run}/checkpoint", DRAIN))
    return city_counter.offset_ledger(spark, f"{run}/store")


def live_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the city counter and the archiver together over the bus and report what each took in."""
    use_utc_session(spark)
    config = live.LiveConfig(new_run_dir(spark, "live"), LIVE_TOPICS, landed=table_path(base_dir, "log_messages"))
    for query in live.start(stream_session(spark), config, drain=True).values():
        _drain(query)
    return live.intake_of_jobs(spark, config)


def erase_user_from_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the bus, erase one user's messages, and count each day's messages before and after."""
    run = new_run_dir(spark, "archive-erasure")
    _drain(archive.start_archive_stream(_bus(spark, base_dir), f"{run}/archive", f"{run}/checkpoint", DRAIN))
    day = ["ym", "dd"]
    before = archive.read_archive(spark, f"{run}/archive").groupBy(*day).agg(
        F.count(F.lit(1)).alias("before"), F.count_if(archive.mentions_user(ERASED_USER)).alias("erased"))
    before.write.parquet(f"{run}/before")
    archive.erase_user(spark, f"{run}/archive", ERASED_USER)
    after = archive.read_archive(spark, f"{run}/archive").groupBy(*day).agg(F.count(F.lit(1)).alias("after"))
    return spark.read.schema("ym STRING, dd STRING, before BIGINT, erased BIGINT").parquet(f"{run}/before").join(after, day, "left").select(
        *day, "before", "erased", F.coalesce("after", F.lit(0)).cast("bigint").alias("after"))


def daily_app_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the bus into the daily fact table, one local arrival day after another, and read the table back."""
    use_utc_session(spark)
    store = new_run_dir(spark, "daily-facts")
    bus = read_table(spark, base_dir, "log_messages")
    arrived = day_label(ts_to_ms("arrival_ts"))
    for day in sorted(r[0] for r in bus.select(arrived).distinct().collect()):
        start = F.to_utc_timestamp(F.lit(day).cast("timestamp"), DEFAULT_TZ)
        records = bus.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < start + F.expr("INTERVAL 24 HOURS")))
        daily_facts.load_day(logs.log_records(records), day, store)
    return daily_facts.read_facts(spark, store)
