"""Reports without reference SQL, checked against brute-force Python over the same tables."""

from __future__ import annotations

import ast
import json
import os
from collections import Counter

import pandas as pd
import pytest

from applogkit.plans import history, messages, tables, streams

FOLDERS = ["sf0.001", "odd"]


def _base(data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    return base


def _lenient(text):
    """A JSON value that may use single quotes, or None when it is not readable."""
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))
    except ValueError:
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None


def _as_text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_json_arrays(spark, data_root, folder):
    base = _base(data_root, folder)
    reports = pd.read_parquet(os.path.join(base, "device_reports.parquet"))
    expected = Counter()
    for rid, text in zip(reports.report_id, reports.installed_apps):
        value = _lenient(text)
        if isinstance(value, list):
            for pos, item in enumerate(value):
                expected[(int(rid), pos, None if item is None else _as_text(item))] += 1
    got = Counter((r.report_id, r.pos, r.app_id) for r in tables.explode_json_arrays(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_and_lift_settings(spark, data_root, folder):
    base = _base(data_root, folder)
    reports = pd.read_parquet(os.path.join(base, "device_reports.parquet"))
    expected = {}
    for rid, text in zip(reports.report_id, reports.settings):
        value = _lenient(text)
        if isinstance(value, dict):
            for k, v in value.items():
                expected[(int(rid), k)] = None if v is None else _as_text(v)
    rows = tables.flatten_json_objects(spark, base).collect()
    assert len(rows) == len(expected)
    assert {(r.report_id, r.name): r.value for r in rows} == expected
    lifted = {r.report_id: r for r in tables.settings_columns(spark, base).collect()}
    assert len(lifted) == len(reports)
    for (rid, name), value in expected.items():
        col = {"theme": "theme", "lang": "lang", "data.saver": "data_saver", "push": "push"}.get(name)
        if col:
            assert lifted[rid][col] == value


def _strict_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_user_share(spark, data_root, folder):
    base = _base(data_root, folder)
    msgs = pd.read_parquet(os.path.join(base, "log_messages.parquet")).drop_duplicates("msg_id")
    per_user = Counter()
    for text in msgs.message:
        obj = _strict_object(text)
        if obj is not None and isinstance(obj.get("userId"), str):
            per_user[obj["userId"]] += 1
    total = sum(per_user.values())
    ranked = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = sorted(messages.hot_user_share(spark, base).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.user_id, r.records) for r in got] == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]
    for r in got:
        assert r.share == pytest.approx(r.records / total)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_json_lines_round_trip(spark, data_root, folder):
    base = _base(data_root, folder)
    hist = pd.read_parquet(os.path.join(base, "startup_history.parquet")).drop_duplicates("log_id")
    out = {r.log_id: r.json for r in history.export_json_lines(spark, base).collect()}
    assert len(out) == len(hist)
    cols = ["log_id", "user_id", "app_id", "app_platform", "app_version", "start_time_ms", "active_time_ms", "city"]
    for row in hist.itertuples(index=False):
        parsed = json.loads(out[row.log_id])
        assert list(parsed) == cols
        for c in cols:
            v = getattr(row, c)
            assert parsed[c] == (None if pd.isna(v) else (int(v) if c.endswith("_ms") or c == "log_id" else v))


def _exact_groups(base):
    hist = pd.read_parquet(os.path.join(base, "startup_history.parquet")).drop_duplicates("log_id")
    hist = hist[hist.start_time_ms.notna()].copy()
    local = pd.to_datetime(hist.start_time_ms.astype("int64") + 8 * 3600 * 1000, unit="ms")
    hist["day"] = local.dt.strftime("%Y-%m-%d")
    return hist


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_users_within_bounds(spark, data_root, folder):
    base = _base(data_root, folder)
    hist = _exact_groups(base)
    exact = {}
    for (day, city), g in hist.groupby(["day", "city"], dropna=False):
        exact[(day, None if pd.isna(city) else city)] = (g.user_id.dropna().nunique(), len(g))
    got = {(r.day, r.city): (r.users_est, r.launches) for r in history.approx_distinct_users_by_city_day(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (users, launches) in exact.items():
        est, n = got[key]
        assert n == launches
        if users < 100:
            assert est == users
        else:
            assert abs(est - users) <= 0.05 * users


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_error(spark, data_root, folder):
    base = _base(data_root, folder)
    hist = pd.read_parquet(os.path.join(base, "startup_history.parquet")).drop_duplicates("log_id")
    hist = hist[hist.active_time_ms.notna() & (hist.active_time_ms >= 0)]
    got = {r.app_id: r for r in history.approx_active_time_quantiles(spark, base).collect()}
    for app, g in hist.groupby("app_id", dropna=False):
        values = sorted(g.active_time_ms.astype("int64"))
        r = got[None if pd.isna(app) else app]
        assert r.rows == len(values) and r.p50_ms <= r.p95_ms
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_streaming_user_estimate(spark, data_root):
    base = _base(data_root, "sf0.001")
    keys = messages.activity_keys(spark, base).toPandas()
    got = {r.hour: r for r in streams.approx_hourly_users_stream(spark, base).collect()}
    assert set(got) == set(keys.hour)
    for hour, g in keys.groupby("hour"):
        assert got[hour].launches == len(g)
        users = g.user_num.nunique()
        assert got[hour].users_est == users if users < 100 else abs(got[hour].users_est - users) <= 0.05 * users
