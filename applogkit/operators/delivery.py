"""Delivery accounting over bus records: duplicates, offsets, lag, resume points.

Bus records carry ``topic``, ``kafka_partition``, ``kafka_offset`` and
``arrival_ts``. Per-partition lookups (resume positions, end offsets) have one
row per topic partition; Spark picks the join from their size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applogkit.config import BATCH_MS, DEFAULT_TZ, MAX_RECORDS_PER_PARTITION_BATCH
from applogkit.functions import timecols as T
from applogkit.operators.activity import number_in_order

PARTITION = ["topic", "kafka_partition"]

def duplicate_delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic: deliveries, distinct records, records delivered more than once,
    and records whose exact payload an earlier record of the topic already carried."""
    per_record = messages.groupBy("topic", "msg_id").agg(F.count(F.lit(1)).alias("n"))
    delivery = per_record.groupBy("topic").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("n") > 1).cast("bigint")).alias("redelivered"))
    per_payload = (messages.where(F.col("message").isNotNull())
                   .groupBy("topic", "message").agg(F.count_distinct("msg_id").alias("ids")))
    repeats = per_payload.groupBy("topic").agg(F.sum(F.col("ids") - F.lit(1)).alias("repeated_payloads"))
    out = delivery.join(repeats, "topic", "left")
    return out.select("topic", F.col("deliveries").cast("bigint"), "records", F.col("redelivered").cast("bigint"),
                      F.coalesce(F.col("repeated_payloads"), F.lit(0)).cast("bigint").alias("repeated_payloads"))


def hot_user_share(records_with_user: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most records and their share of all records.

    Input: (msg_id, user_id) of records with a user, copies allowed. The top-k
    is distributed; the total is one more row, so numbering and the share are
    computed over k + 1 rows.
    """
    per_user = records_with_user.groupBy("user_id").agg(F.count_distinct("msg_id").alias("records"))
    order = [F.col("records").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k).withColumn("_total", F.lit(None).cast("bigint"))
    total = per_user.agg(F.sum("records").cast("bigint").alias("_total")).select(
        F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("bigint").alias("records"), "_total")
    both = top.unionByName(total)
    everything = Window.partitionBy()
    with_total = both.select("user_id", "records", F.max("_total").over(everything).alias("total"))
    ranked = with_total.where(F.col("records").isNotNull()).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "records",
        (F.col("records") / F.col("total")).alias("share"))
    return ranked


def consumer_lag_report(spark: SparkSession, commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and partition: last committed position, end offset, lag,
    number of commits and number of commits that moved backwards."""
    group = ["group_id", *PARTITION]
    order = Window.partitionBy(*group).orderBy("committed_at", "commit_id")
    stepped = commits.select(*group, "commit_id", "committed_at", "next_offset",
                             F.lag("next_offset").over(order).alias("_prev"))
    per_group = stepped.groupBy(*group).agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("committed"),
        F.count(F.lit(1)).alias("commits"),
        F.sum((F.col("next_offset") < F.col("_prev")).cast("bigint")).alias("resets"))
    ends = messages.groupBy(*PARTITION).agg((F.max("kafka_offset") + F.lit(1)).alias("end_offset"))
    joined = per_group.join(ends, PARTITION, "left")
    return joined.select(*group, "committed", "end_offset", (F.col("end_offset") - F.col("committed")).alias("lag"),
                         "commits", F.coalesce(F.col("resets"), F.lit(0)).cast("bigint").alias("resets"))


def resume_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """Latest committed position per partition of one consumer group (moves back included)."""
    return commits.where(F.col("group_id") == group_id).groupBy(*PARTITION).agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("resume_offset"))


def stream_resume(spark: SparkSession, messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records a consumer group still has to process: offsets at or after its resume position.

    A partition with no commit resumes at its earliest retained offset, so all
    of its records are pending.
    """
    positions = resume_positions(commits, group_id)
    recs = messages.select("msg_id", *PARTITION, "kafka_offset")
    joined = recs.join(positions, PARTITION, "left")
    pending = joined.where(F.col("resume_offset").isNull() | (F.col("kafka_offset") >= F.col("resume_offset")))
    return pending.select("msg_id", *PARTITION, "kafka_offset").distinct()


def offset_ledger(messages: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Per arrival batch and partition: first offset, offset after the last, distinct records."""
    batch = F.floor(T.ts_to_ms("arrival_ts") / F.lit(batch_ms)).cast("bigint")
    return messages.groupBy(batch.alias("batch_id"), *PARTITION).agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + F.lit(1)).alias("until_offset"),
        F.count_distinct("kafka_offset").alias("records"))


def bounded_backfill(spark: SparkSession, messages: DataFrame,
                     cap: int = MAX_RECORDS_PER_PARTITION_BATCH) -> DataFrame:
    """Split each partition's backlog, in offset order, into batches of ``cap`` records.

    Offsets are numbered over the whole table with a range-partitioned sort
    (no single task holds a whole partition's backlog); a record's index inside
    its partition is its global position minus the partition's first position.
    """
    offsets = messages.select(*PARTITION, "kafka_offset").distinct()
    numbered = number_in_order(spark, offsets, [*PARTITION, "kafka_offset"], "_pos")
    firsts = numbered.groupBy(*PARTITION).agg(F.min("_pos").alias("_first"))
    indexed = numbered.join(firsts, PARTITION)
    batch_no = F.floor((F.col("_pos") - F.col("_first")) / F.lit(cap)).cast("bigint")
    return indexed.groupBy(batch_no.alias("batch_no"), *PARTITION).agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + F.lit(1)).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def archive_folders(arrival_ms: F.Column, tz: str = DEFAULT_TZ) -> list[F.Column]:
    """ym, dd and hm folder names of a record's local arrival minute."""
    wall = T.local_time(arrival_ms, tz)
    return [F.date_format(wall, "yyyyMM").alias("ym"), F.date_format(wall, "dd").alias("dd"),
            F.date_format(wall, "HHmm").alias("hm")]


def archive_partitions(messages: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Archive folder of every record from its local arrival minute; one row per msg_id."""
    return messages.select("msg_id", *archive_folders(T.ts_to_ms("arrival_ts"), tz)).distinct()


def late_arrival_report(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Records per local arrival hour and kind, with those an hour late, a day late or early.

    Input: (msg_id, kind, arrival_ms, event_ms), copies allowed.
    """
    once = events.distinct()
    lag = F.col("arrival_ms") - F.col("event_ms")
    return once.groupBy(T.hour_key(F.col("arrival_ms"), tz).alias("arrival_hour"), "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((lag > F.lit(3_600_000)).cast("bigint")).alias("late_1h"),
        F.sum((lag > F.lit(86_400_000)).cast("bigint")).alias("late_1d"),
        F.sum((lag < F.lit(0)).cast("bigint")).alias("early"),
        F.max(lag).alias("max_lag_ms"))
