"""Warehouse tables stored as Parquet, one dataset per table under a base folder.

Readers return lazily evaluated DataFrames; column pruning and filters reach the
Parquet scan through Catalyst, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables this package reads and the columns it relies on.
TABLE_COLUMNS = {
    "log_messages": ["msg_id", "topic", "kafka_partition", "kafka_offset", "arrival_ts", "message"],
    "offset_commits": ["commit_id", "group_id", "topic", "kafka_partition", "next_offset", "committed_at"],
    "startup_history": ["log_id", "user_id", "app_id", "app_platform", "app_version", "start_time_ms",
                        "active_time_ms", "city"],
    "page_visits": ["visit_id", "user_id", "app_id", "app_platform", "page_view_cnt_in_session", "current_page",
                    "page_visit_index", "next_page", "stay_duration_secs", "create_time_ms"],
    "minute_counters": ["counter_id", "minute_key", "app_id", "city", "launches", "users", "active_ms"],
    "device_reports": ["report_id", "device_ref", "report_day", "reported_at", "battery_text", "installed_apps",
                       "settings"],
    "app_releases": ["release_id", "app_id", "app_version", "app_platform", "released_at"],
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system names it, if it lies on a mounted disk; None on HDFS, object stores and the like."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    scheme = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return hpath.toUri().getPath() if scheme == "file" else None


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the warehouse folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer input splits than slots.

    A table stored as a few large Parquet row groups reads in a few tasks; the
    per-row work after it (JSON parsing) would then run on a few cores. A
    round-robin exchange fixes that; filters and column pruning still move below
    it to the scan. A large table already has more splits than slots and is left
    as it is.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_distinct(spark: SparkSession, base_dir: str, name: str, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key`` of a table whose rows equal in ``key`` are copies.

    Only ``columns`` are read and shuffled. Since copies are equal in every
    column, ``distinct`` over the projection keeps one row per key; it plans as a
    hash aggregation combined map-side, and filters on its columns move below it
    to the scan.
    """
    cols = columns if key in columns else [key] + columns
    return read_table(spark, base_dir, name).select(*cols).distinct()
