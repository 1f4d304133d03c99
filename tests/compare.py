"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["log_messages", "offset_commits", "startup_history", "page_visits", "minute_counters",
          "device_reports", "app_releases"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, base_dir: str, sql: str, float_cols: tuple[str, ...] = ()) -> None:
    """The Spark frame and the SQL give the same multiset of rows, column by column."""
    cols, expected = duckdb_rows(base_dir, sql)
    got = spark_df.select(*cols).collect()
    exp_c, got_c = normalise(expected), normalise([tuple(r) for r in got])
    if exp_c != got_c:
        missing = list((exp_c - got_c).elements())[:5]
        extra = list((got_c - exp_c).elements())[:5]
        raise AssertionError(
            f"rows differ: expected {len(expected)}, got {len(got)}; "
            f"missing from Spark {missing}; unexpected in Spark {extra}")
