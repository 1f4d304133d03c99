"""Streaming jobs over landed files: several micro-batches, restarts, replays and failures.

Bus records are made up for the tests and landed as Parquet files one after the
other; each job reads them one file per trigger.
"""

from __future__ import annotations

import os

import pytest
from applogkit.sources import counter_store

W = 5000  # one arrival window
DRAIN = {"availableNow": True}


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_counter_store_rewrite_replaces_and_compaction_keeps_totals(spark, scratch):
    store = f"{scratch}/store"
    rows = spark.createDataFrame([(1, "A", 2), (1, "B", 1), (2, "A", 1), (3, "B", 4)], "batch_id bigint, city string, delta bigint")
    counter_store.write_deltas(rows, store)
    counter_store.write_deltas(spark.createDataFrame([(1, "A", 1)], "batch_id bigint, city string, delta bigint"), store)
    totals = {r.city: (r.user_count, r.batches) for r in counter_store.batch_totals(spark, store).collect()}
    assert totals == {"A": (2, 2), "B": (4, 1)}
    counter_store.compact(spark, store, 2)
    after = {r.city: (r.snapshot_count, r.later_count, r.user_count, r.last_batch_id)
             for r in counter_store.totals(spark, store).collect()}
    assert after == {"A": (2, 0, 2, 2), "B": (0, 4, 4, 2)}


class FileCounterClient:
    """A stand-in for a key-value store client, made up for the test: appends calls to a file."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, f"calls-{uuid.uuid4().hex}.jsonl")
        self.fh = open(self.path, "a")

    def increment(self, row_key, amount, batch_id):
        import json

        self.fh.write(json.dumps([row_key, amount, batch_id]) + "\n")

    def close(self):
        self.fh.close()


def test_an_empty_rewrite_replaces_and_an_empty_fold_keeps_its_cutoff(spark, scratch):
    kinds, store = "batch_id bigint, city string, delta bigint", f"{scratch}/store"
    counter_store.write_deltas(spark.createDataFrame([(5, "A", 2), (6, "A", 1)], kinds), store)
    counter_store.write_deltas(spark.createDataFrame([], kinds), store, replaces=(5, 5))
    assert [tuple(r) for r in counter_store.batch_totals(spark, store).collect()] == [("A", 1, 1)]
    counter_store.compact(spark, store, 3)
    assert [(r.city, r.last_batch_id, r.user_count) for r in counter_store.totals(spark, store).collect()] == [("A", 3, 1)]
