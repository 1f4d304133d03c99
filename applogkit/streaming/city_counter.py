"""Streaming city counter.

Each micro-batch is processed by ``foreachBatch``: its startup logs are decoded
and keyed exactly as in the batch reports, and the batch writes one output in a
single commit, partitioned by kind:

* ``key`` - one row per (arrival window, activity key) with the key's earliest
  record in this micro-batch and its city;
* ``ledger`` - consumed offsets per arrival window and bus partition;
* ``quarantine`` - candidates that cannot be decoded or keyed, with a reason.

The output folder (``epochs/epoch=<n>``) is numbered by batch and overwritten when a batch
is replayed after a failure, so a retry never counts twice; a failed write
raises and stops the query, so nothing is silently lost. The counters are the
per-window keys folded by city: a key adds 1 to its city once per arrival
window, whichever micro-batches the window's records came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applogkit.config import BATCH_MS, DEFAULT_TZ
from applogkit.functions.timecols import ts_to_ms
from applogkit.operators import delivery, logs
from applogkit.operators.activity import KEY
from applogkit.sources import counter_store
from applogkit.streaming import intake

KEY_COLUMNS = ["batch_id", *KEY, "first_arrival_ms", "first_msg_id", "city"]
LEDGER_COLUMNS = ["batch_id", "topic", "kafka_partition", "from_offset", "until_offset", "records"]
QUARANTINE_COLUMNS = ["msg_id", "reason", "message"]


def _used_startups(bus: DataFrame, tz: str) -> DataFrame:
    """Startups that get a key or go to quarantine; only the latter keep their message."""
    stages = logs.startup_stages(bus.select("msg_id", ts_to_ms("arrival_ts").alias("arrival_ms"), "message"), tz)
    return stages.where(F.col("valid") | F.col("reason").isNotNull()).select(
        "msg_id", "arrival_ms", *KEY, "city_key", "reason", F.when(F.col("reason").isNotNull(), F.col("message")).alias("message"))


def batch_outputs(bus: DataFrame, startups: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """The key, ledger and quarantine rows of one micro-batch of bus records and its startups, as one frame."""
    keyed = startups.where(F.col("reason").isNull()).select(
        "msg_id", "arrival_ms", *KEY, F.col("city_key").alias("city"),
        F.floor(F.col("arrival_ms") / F.lit(batch_ms)).cast("bigint").alias("batch_id"))
    keys = keyed.groupBy("batch_id", *KEY).agg(
        F.min(F.struct("arrival_ms", "msg_id", "city")).alias("_first")).select(
        F.lit("key").alias("kind"), "batch_id", *KEY,
        F.col("_first.arrival_ms").alias("first_arrival_ms"), F.col("_first.msg_id").alias("first_msg_id"),
        F.col("_first.city").alias("city"))
    ledger = delivery.offset_ledger(bus, batch_ms).select(F.lit("ledger").alias("kind"), *LEDGER_COLUMNS)
    quarantine = startups.where(F.col("reason").isNotNull()).select(
        F.lit("quarantine").alias("kind"), *QUARANTINE_COLUMNS).distinct()
    return keys.unionByName(ledger, allowMissingColumns=True).unionByName(quarantine, allowMissingColumns=True)


def write_batch(bus: DataFrame, epoch_id: int, store_dir: str, batch_ms: int = BATCH_MS,
                tz: str = DEFAULT_TZ, run: str = "") -> None:
    """Write the outputs of one micro-batch's new records, replacing an earlier attempt.

    ``run`` tells streams with different checkpoints apart. The batch is read once and
    its messages are parsed once for all outputs.
    """
    def count(fresh: DataFrame, turn: int) -> DataFrame:
        startups = _used_startups(fresh, tz).persist()
        try:
            batch_outputs(fresh, startups, batch_ms).write.mode("overwrite").partitionBy("kind").parquet(f"{store_dir}/epochs/epoch={turn}")
        finally:
            startups.unpersist()
        return fresh.join(startups.where(F.col("reason").isNull()).select("msg_id"), "msg_id", "left_semi").select(*delivery.PARTITION)

    intake.take_in(bus, epoch_id, f"{store_dir}/intake", run, count)


def start_city_counter(bus_stream: DataFrame, store_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, batch_ms: int = BATCH_MS,
                       tz: str = DEFAULT_TZ) -> StreamingQuery:
    """Start the counter over a stream of bus records.

    A record that is delivered again counts once, however much later it comes.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a
    5-second processing-time trigger, ``{"availableNow": True}`` drains what is
    there and stops.
    """
    def write(bus: DataFrame, epoch: int) -> None:
        write_batch(bus, epoch, store_dir, batch_ms, tz, intake.run_of(bus.sparkSession, checkpoint_dir))

    return (bus_stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": f"{batch_ms // 1000} seconds"}))
            .start())


_STORE_SCHEMA = ("epoch BIGINT, kind STRING, batch_id BIGINT, user_num BIGINT, hour STRING, app_id STRING, "
                 "first_arrival_ms BIGINT, first_msg_id BIGINT, city STRING, topic STRING, kafka_partition INT, "
                 "from_offset BIGINT, until_offset BIGINT, records BIGINT, msg_id BIGINT, reason STRING, "
                 "message STRING")


def read_store(spark: SparkSession, store_dir: str, kind: str) -> DataFrame:
    """Rows of one kind from the counter store (partition pruning on ``kind``)."""
    rows = spark.read.schema(_STORE_SCHEMA).parquet(f"{store_dir}/epochs")
    return rows.where(F.col("kind") == kind)


def _folded_dir(store_dir: str) -> str:
    return f"{store_dir}/folded"


def folded_cutoff(spark: SparkSession, store_dir: str) -> int | None:
    """Last arrival window already folded into the snapshot, or None."""
    return counter_store.latest_snapshot_cutoff(spark, _folded_dir(store_dir))


def window_deltas(spark: SparkSession, store_dir: str, after_batch: int | None = None,
                  before_batch: int | None = None) -> DataFrame:
    """Per (arrival window, city): keys the window credits to the city, from the key rows."""
    return _deltas_of(_keys_between(spark, store_dir, after_batch, before_batch))


def _keys_between(spark: SparkSession, store_dir: str, after_batch: int | None, before_batch: int | None) -> DataFrame:
    keys = read_store(spark, store_dir, "key")
    if after_batch is not None:
        keys = keys.where(F.col("batch_id") > F.lit(after_batch))
    if before_batch is not None:
        keys = keys.where(F.col("batch_id") < F.lit(before_batch))
    return keys


def _deltas_of(keys: DataFrame) -> DataFrame:
    per_key = keys.groupBy("batch_id", *KEY).agg(
        F.min(F.struct("first_arrival_ms", "first_msg_id", "city")).getField("city").alias("city"))
    return per_key.groupBy("batch_id", "city").agg(F.count(F.lit(1)).alias("delta"))


def fold_closed_windows(spark: SparkSession, store_dir: str, before_batch: int) -> None:
    """Fold the key rows of every window before ``before_batch`` into a per-city snapshot.

    Readers then take the snapshot plus the key rows of later windows. A record that
    arrives for a folded window still counts: the windows it touches are counted anew
    and replace what they had put into the snapshot, so key rows have to stay for as
    long as records can come late.
    """
    previous = folded_cutoff(spark, store_dir)
    last_epoch = read_store(spark, store_dir, "key").agg(F.max("epoch")).first()[0]
    keys = _keys_between(spark, store_dir, previous, before_batch).where(F.col("epoch") <= F.lit(last_epoch))
    deltas = _deltas_of(keys)
    if previous is not None:
        deltas = deltas.unionByName(_late_changes(spark, store_dir, previous, last_epoch).withColumn("batch_id", F.lit(previous + 1)))
        deltas = deltas.groupBy("batch_id", "city").agg(F.sum("delta").alias("delta"))
    counter_store.write_deltas(deltas, _folded_dir(store_dir))
    spark.range(1).select(F.lit(last_epoch).cast("bigint").alias("last_epoch")).write.mode("overwrite").parquet(
        f"{_folded_dir(store_dir)}/epochs/upto={before_batch - 1}")
    counter_store.compact(spark, _folded_dir(store_dir), before_batch - 1)


def _late_changes(spark: SparkSession, store_dir: str, cutoff: int, upto_epoch: int | None = None) -> DataFrame:
    """Per city, what records that came after the last fold change in the folded windows."""
    folded = spark.read.parquet(f"{_folded_dir(store_dir)}/epochs").where(F.col("upto") == F.lit(cutoff)).first()["last_epoch"]
    keys = _keys_between(spark, store_dir, None, cutoff + 1)
    if upto_epoch is not None:
        keys = keys.where(F.col("epoch") <= F.lit(upto_epoch))
    touched = keys.where(F.col("epoch") > F.lit(folded)).select("batch_id").distinct()
    again = keys.join(touched, "batch_id")
    before = _deltas_of(again.where(F.col("epoch") <= F.lit(folded))).withColumn("delta", -F.col("delta"))
    return _deltas_of(again).unionByName(before).groupBy("city").agg(F.sum("delta").alias("delta"))


def city_counters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current counter of every city with a count above 0: folded snapshot plus later windows."""
    cutoff = folded_cutoff(spark, store_dir)
    live = window_deltas(spark, store_dir, after_batch=cutoff).select("city", "delta")
    if cutoff is not None:
        live = live.unionByName(_late_changes(spark, store_dir, cutoff))
    live = live.groupBy("city").agg(
        F.sum("delta").cast("bigint").alias("user_count"))
    if cutoff is None:
        return live
    snap = counter_store.totals(spark, _folded_dir(store_dir)).select(
        "city", F.col("snapshot_count").alias("user_count"))
    both = snap.unionByName(live).groupBy("city").agg(F.sum("user_count").cast("bigint").alias("user_count"))
    return both.where(F.col("user_count") > 0)


def offset_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Consumed offsets per arrival window and partition, merged over micro-batches."""
    rows = read_store(spark, store_dir, "ledger")
    return rows.groupBy("batch_id", "topic", "kafka_partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.sum("records").cast("bigint").alias("records"))


def quarantined(spark: SparkSession, store_dir: str) -> DataFrame:
    """Quarantined startup candidates, one row per record."""
    return read_store(spark, store_dir, "quarantine").select(*QUARANTINE_COLUMNS).distinct()
