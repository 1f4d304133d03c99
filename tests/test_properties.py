"""Property tests: column expressions against plain-Python references on generated values,
and report laws that must hold on the tables whatever the partitioning."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from applogkit.functions import timecols as T
from applogkit.functions.text import strict_long, truncated_long, zero_pad
from applogkit.plans import messages

SHANGHAI = ZoneInfo("Asia/Shanghai")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
FEW = settings(max_examples=5, deadline=None)


def py_strict_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def py_truncated(text):
    if text is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", text):
        return py_strict_long(text)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    try:
        value = int(Decimal(text))
    except (InvalidOperation, ValueError):
        return None
    return value if -(2 ** 63) <= value < 2 ** 63 and abs(Decimal(text)) < Decimal(10) ** 29 else None


def py_local(ms):
    return (EPOCH + dt.timedelta(milliseconds=ms)).astimezone(SHANGHAI)


def py_midnight_ms(day):
    local = dt.datetime(day.year, day.month, day.day, tzinfo=SHANGHAI)
    return int((local - EPOCH) / dt.timedelta(milliseconds=1))


texts = st.one_of(
    st.none(),
    st.from_regex(r"[+-]?[0-9]{1,22}", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{0,6}\.[0-9]{0,4}", fullmatch=True),
    st.text(alphabet=" +-0123456789.eE\n\tx", max_size=8),
)


@FEW
@given(st.lists(texts, min_size=1, max_size=60))
def test_number_text_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select("i", strict_long(F.col("v")).alias("s"), truncated_long(F.col("v")).alias("t")).collect()
    for r in got:
        assert r.s == py_strict_long(values[r.i])
        assert r.t == py_truncated(values[r.i])


@FEW
@given(st.lists(st.text(alphabet="0123456789 ab", max_size=14), min_size=1, max_size=40))
def test_zero_pad_law(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for r in df.select("i", zero_pad(F.col("v"), 10).alias("p")).collect():
        v = values[r.i]
        assert r.p == v.rjust(10, "0") and len(r.p) == max(10, len(v))


# Instants from 1992 to 2040, where Shanghai has had no daylight saving.
instants = st.integers(min_value=694_224_000_000, max_value=2_208_988_800_000)


@FEW
@given(st.lists(instants, min_size=1, max_size=60), st.integers(min_value=-3, max_value=3))
def test_calendar_rules_match_zoneinfo(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    ms = F.col("ms")
    rows = df.select("ms", T.day_begin(ms, n).alias("d"), T.week_begin(ms, n).alias("w"),
                     T.month_begin(ms, n).alias("m"), T.hour_key(ms).alias("h"),
                     T.week_number_label(T.local_date(ms)).alias("wk")).collect()
    for r in rows:
        local = py_local(r.ms)
        day = local.date()
        assert r.h == local.strftime("%Y%m%d%H")
        assert r.d == py_midnight_ms(day + dt.timedelta(days=n))
        sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        assert r.w == py_midnight_ms(sunday + dt.timedelta(weeks=n))
        month_index = day.year * 12 + day.month - 1 + n
        assert r.m == py_midnight_ms(dt.date(month_index // 12, month_index % 12 + 1, 1))
        closing_sunday = day + dt.timedelta(days=6 - day.weekday())
        assert r.wk == f"{closing_sunday.year}_{(closing_sunday.timetuple().tm_yday + 6) // 7:02d}"


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_city_counts_do_not_depend_on_partitioning(spark, data_root, partitions):
    base = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        counts = {r.city: r.user_count for r in messages.city_activation_counts(spark, base).collect()}
        keys = messages.user_hour_app_counts(spark, base).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(counts.values()) == keys
    reference = {r.city: r.user_count for r in messages.city_activation_counts(spark, base).collect()}
    assert counts == reference


def test_batch_counter_laws(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    by_batch = messages.city_users_by_batch(spark, base)
    last = {r.city: r.n for r in by_batch.groupBy("city").agg(F.max_by("user_count", "batch_id").alias("n")).collect()}
    assert sum(last.values()) == by_batch.agg(F.sum("delta")).first()[0]
    whole = {r.city: r.user_count for r in messages.city_activation_counts(spark, base).collect()}
    assert all(last[c] >= n for c, n in whole.items() if c in last)
    assert sum(last.values()) >= sum(whole.values())
