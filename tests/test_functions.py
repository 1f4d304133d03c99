"""Literal checks of the time, text and SQL period functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from applogkit.functions import sqlfuncs
from applogkit.functions import timecols as T
from applogkit.functions.text import strict_long, zero_pad

MS = 1488326400000  # 2017-03-01 08:00 local


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.fixture(scope="module", autouse=True)
def utc(spark):
    T.use_utc_session(spark)


def test_hour_and_day_keys(spark):
    assert one(spark, T.hour_key(F.lit(MS))) == "2017030108"
    assert one(spark, T.format_local(F.lit(MS), "yyyyMMdd")) == "20170301"


def test_day_begin_zone_and_offset(spark):
    assert one(spark, T.day_begin(F.lit(MS))) == 1488297600000
    assert one(spark, T.day_begin(F.lit(MS), -1)) == 1488211200000
    assert one(spark, T.day_begin(F.lit(MS), 0, "UTC")) == 1488326400000


def test_week_begin_is_sunday_plus_weeks(spark):
    assert one(spark, T.week_begin(F.lit(MS))) == 1488038400000
    assert one(spark, T.week_begin(F.lit(MS), 1)) == 1488643200000


def test_month_begin_twelve_months_ahead(spark):
    assert one(spark, T.month_begin(F.lit(MS), 12)) == 1519833600000


@pytest.mark.parametrize("day,label", [
    ("2014-12-28", "2014_52"), ("2014-12-29", "2015_01"), ("2017-01-01", "2017_01"),
    ("2017-01-02", "2017_02"), ("2021-01-01", "2021_01"),
])
def test_week_number_labels(spark, day, label):
    assert one(spark, T.week_number_label(F.to_date(F.lit(day)))) == label


def test_zero_pad_never_cuts(spark):
    assert one(spark, zero_pad(F.lit("123"), 20)) == "00000000000000000123"
    assert one(spark, zero_pad(F.lit("12345678901"), 10)) == "12345678901"
    assert one(spark, zero_pad(F.replace(F.lit("1 2"), F.lit(" "), F.lit("")), 4)) == "0012"


@pytest.mark.parametrize("text,value", [("+12", 12), ("-7", -7), ("007", 7), ("1.5", None), (" 12 ", None),
                                        ("12\n", None), ("99999999999999999999", None), ("", None)])
def test_strict_long(spark, text, value):
    assert one(spark, strict_long(F.lit(text))) == value


def test_sql_period_functions(spark):
    sqlfuncs.register_period_functions(spark)
    r = spark.sql(f"""
        SELECT day_begin({MS}L) AS d, day_begin({MS}L, -1) AS d1, day_begin({MS}L, 0, 'UTC') AS du,
               week_begin({MS}L) AS w, week_begin({MS}L, 1) AS w1, month_begin({MS}L, 12) AS m,
               format_time({MS}L, 'yyyy-MM-dd HH:mm') AS f, parse_time('2017-03-01', 'yyyy-MM-dd') AS p,
               parse_time('2017-02-30', 'yyyy-MM-dd') AS bad
    """).first()
    assert (r.d, r.d1, r.du) == (1488297600000, 1488211200000, 1488326400000)
    assert (r.w, r.w1, r.m) == (1488038400000, 1488643200000, 1519833600000)
    assert r.f == "2017-03-01 08:00" and r.p == 1488297600000 and r.bad is None


def test_sql_functions_in_where_and_group_by(spark):
    sqlfuncs.register_period_functions(spark)
    spark.createDataFrame([(MS,), (MS + 1,), (MS + 86_400_000,)], "ms bigint").createOrReplaceTempView("sql_fn_rows")
    rows = spark.sql("""
        SELECT day_begin(ms) AS day, count(*) AS n FROM sql_fn_rows
        WHERE ms >= day_begin(1488326400000L) GROUP BY day_begin(ms)
    """).collect()
    assert sorted((r.day, r.n) for r in rows) == [(1488297600000, 2), (1488384000000, 1)]


def test_local_date_before_1970(spark):
    assert one(spark, T.local_date(F.lit(-1).cast("bigint"))) == dt.date(1970, 1, 1)
