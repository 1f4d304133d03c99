"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write durable state (streaming checkpoints, counter stores, archives)
put it under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local-mode session
without it gets a fresh private folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "applogkit",
                  extra: dict[str, str] | None = None, large_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE is on so shuffle partitions coalesce and skewed partitions split at run
    time; the UI is off because batch jobs need no web server. With
    ``large_state`` streaming state lives in RocksDB (off-heap, spills to local
    disk, changelog checkpoints), for long-running streams whose exact distinct
    counts keep growing state; the default in-memory store is faster while the
    state fits in executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if large_state:
        builder = (builder
                   .config("spark.sql.streaming.stateStore.providerClass",
                           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
                   .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``.

    When the setting is unset and the session runs in local mode, a fresh folder
    is created and recorded in the session (tests and single-machine runs). On a
    cluster an unset setting is an error: a machine-local folder would be lost
    with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running durable jobs")
        root = tempfile.mkdtemp(prefix="applogkit-")
        spark.conf.set(CHECKPOINT_CONF, root)
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
