"""Durable per-batch city counter store with snapshot compaction.

Layout under the store folder:

* ``deltas/write=<n>/`` - rows (batch_id, city, delta) of one write call.
  Every row carries the write number; for each batch only the rows of its
  latest write count, so writing a batch again replaces its earlier rows and
  never adds to them. A write is one Spark job commit; a failed write raises.
* ``snapshots/upto=<b>/`` - per-city totals of every batch up to ``b``. Once a
  snapshot is committed, deltas of batches up to ``b`` are folded: readers
  ignore them, so the delta folders can be retired by retention.

Totals = latest snapshot + current deltas after its cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applogkit.sources.tables import path_exists

DELTA_SCHEMA = "write BIGINT, batch_id BIGINT, city STRING, delta BIGINT"
SNAPSHOT_SCHEMA = "upto BIGINT, city STRING, snapshot_count BIGINT"


def _writes(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(DELTA_SCHEMA).parquet(f"{store_dir}/deltas")


def next_write_number(spark: SparkSession, store_dir: str) -> int:
    """One more than the largest number in the store."""
    if not path_exists(spark, f"{store_dir}/deltas"):
        return 1
    return (_writes(spark, store_dir).agg(F.max("write")).first()[0] or 0) + 1


def write_deltas(deltas: DataFrame, store_dir: str, write_number: int | None = None,
                 replaces: tuple[int, int] | None = None) -> int:
    """Store (batch_id, city, delta) rows as one write; returns its number.

    ``replaces`` names the first and last batch that the write covers: those without
    rows in it lose their earlier ones. An entry without a city marks such a batch.
    """
    spark = deltas.sparkSession
    n = next_write_number(spark, store_dir) if write_number is None else write_number
    rows = deltas.select("batch_id", "city", F.col("delta").cast("bigint"))
    if replaces and path_exists(spark, f"{store_dir}/deltas"):
        covered = _writes(spark, store_dir).where(F.col("batch_id").between(*replaces)).select("batch_id").distinct()
        rows = rows.unionByName(covered.select("batch_id", F.lit(None).cast("string").alias("city"), F.lit(0).cast("bigint").alias("delta")))
    rows.write.mode("overwrite").parquet(f"{store_dir}/deltas/write={n}")
    return n


def latest_snapshot_cutoff(spark: SparkSession, store_dir: str) -> int | None:
    """Last folded batch of the newest committed snapshot, or None."""
    path = f"{store_dir}/snapshots"
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).agg(F.max("upto")).first()
    return None if row is None else row[0]


def current_deltas(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each batch's rows from its latest write (batch_id, city, delta)."""
    rows = _writes(spark, store_dir)
    latest = F.max("write").over(Window.partitionBy("batch_id"))
    return rows.withColumn("_latest", latest).where((F.col("write") == F.col("_latest")) & F.col("city").isNotNull()).select(
        "batch_id", "city", "delta")


def compact(spark: SparkSession, store_dir: str, cutoff_batch: int) -> None:
    """Fold current deltas of batches up to ``cutoff_batch`` (and any earlier snapshot) into a snapshot."""
    previous = latest_snapshot_cutoff(spark, store_dir)
    deltas = current_deltas(spark, store_dir)
    low = F.col("batch_id") <= F.lit(cutoff_batch)
    if previous is not None:
        low = low & (F.col("batch_id") > F.lit(previous))
    folded = deltas.where(low).groupBy("city").agg(F.sum("delta").cast("bigint").alias("snapshot_count"))
    if previous is not None:
        old = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store_dir}/snapshots").where(
            (F.col("upto") == F.lit(previous)) & F.col("city").isNotNull()).select("city", "snapshot_count")
        folded = old.unionByName(folded).groupBy("city").agg(
            F.sum("snapshot_count").cast("bigint").alias("snapshot_count"))
    # An entry without a city keeps the cut-off when nothing lies before it.
    folded = folded.unionByName(spark.createDataFrame([(None, 0)], "city string, snapshot_count bigint"))
    folded.write.mode("overwrite").parquet(f"{store_dir}/snapshots/upto={cutoff_batch}")


def totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per city: snapshot_count, last_batch_id, later_count and user_count (cities with any delta)."""
    cutoff = latest_snapshot_cutoff(spark, store_dir)
    deltas = current_deltas(spark, store_dir)
    if cutoff is None:
        later = deltas
        snap = None
    else:
        later = deltas.where(F.col("batch_id") > F.lit(cutoff))
        snap = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store_dir}/snapshots").where(
            (F.col("upto") == F.lit(cutoff)) & F.col("city").isNotNull()).select("city", "snapshot_count")
    later_per_city = later.groupBy("city").agg(F.sum("delta").cast("bigint").alias("later_count"))
    if snap is None:
        joined = later_per_city.withColumn("snapshot_count", F.lit(0).cast("bigint"))
    else:
        joined = snap.join(later_per_city, "city", "full_outer")
    return joined.select(
        "city",
        F.coalesce("snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"),
        F.lit(cutoff).cast("bigint").alias("last_batch_id"),
        F.coalesce("later_count", F.lit(0)).cast("bigint").alias("later_count"),
    ).withColumn("user_count", F.col("snapshot_count") + F.col("later_count"))


def batch_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per city with a total above 0: user_count and the number of batches with a stored delta."""
    deltas = current_deltas(spark, store_dir)
    per_city = deltas.groupBy("city").agg(F.sum("delta").cast("bigint").alias("user_count"),
                                         F.count_distinct("batch_id").alias("batches"))
    return per_city.where(F.col("user_count") > 0)
