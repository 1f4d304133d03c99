"""City counters pushed into an external key-value store, one row per city.

The store is reached through a client the caller supplies (for example an HBase
or Redis client built on each executor). Per micro-batch the increments are
first aggregated to one row per city in Spark, so the store sees one call per
city per batch, however many keys the batch holds. Each call carries the batch
id; a client that applies an increment only when the row's last applied batch
is older makes a replayed batch a no-op. A failing call raises, failing the
batch instead of losing the increment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applogkit.functions.timecols import ts_to_ms
from applogkit.operators import logs
from applogkit.operators.activity import batch_city_deltas
from applogkit.sources.streams import once_per_record


class CounterClient(Protocol):
    """What the sink needs from a key-value store."""

    def increment(self, row_key: str, amount: int, batch_id: int) -> None:
        """Add ``amount`` to the counter of ``row_key`` unless ``batch_id`` was applied already."""

    def close(self) -> None:
        """Release the connection."""


def _push_partition(rows: Iterable, make_client: Callable[[], CounterClient]) -> None:
    client = make_client()
    try:
        for row in rows:
            client.increment(row["city"], int(row["delta"]), int(row["batch_id"]))
    finally:
        client.close()


def push_city_increments(keyed: DataFrame, batch_id: int, make_client: Callable[[], CounterClient]) -> None:
    """Push one batch's per-city increments: keys credited to each city in this batch.

    ``keyed`` holds the batch's keyed startups (msg_id, arrival_ms, user_num,
    hour, app_id, city). One client is made per partition on the executors.
    """
    deltas = batch_city_deltas(keyed.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    deltas.foreachPartition(lambda rows: _push_partition(rows, make_client))


def start_kv_counter(bus_stream: DataFrame, make_client: Callable[[], CounterClient], checkpoint_dir: str,
                     trigger: dict | None = None):
    """Stream the live counter into a key-value store: each micro-batch is one counter batch.

    Per micro-batch the keyed startups are reduced to one increment per city and
    pushed with the micro-batch id, so a replayed micro-batch is skipped by a
    client that applies each batch id once. A record delivered again later counts once.
    """
    def push(df: DataFrame, epoch_id: int) -> None:
        recs = df.select("msg_id", ts_to_ms("arrival_ts").alias("arrival_ms"), "message")
        push_city_increments(logs.keyed_startups(recs), epoch_id, make_client)

    return (once_per_record(bus_stream).writeStream.foreachBatch(push)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())
