"""Local-time arithmetic on epoch-millisecond columns.

Every calendar rule here works on a local wall-clock time: the epoch-ms value
is turned into a ``TIMESTAMP_NTZ`` in the target zone, truncated or shifted as a
date, and turned back into epoch ms. All steps are native Catalyst expressions,
so they stay inside whole-stage code generation and fold to constants when their
input is a literal (a filter on ``day_begin(<literal>)`` becomes a Parquet
pushed filter).

Formatting a wall-clock time with ``date_format`` passes through the session
zone, which is harmless when that zone has no daylight-saving gaps; the jobs pin
the session zone to UTC (see ``use_utc_session``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from applogkit.config import DEFAULT_TZ

# Epoch ms of the years 1 to 9999, a day in from either end so that every zone's time fits.
FIRST_MS, LAST_MS = -62135510400000, 253402214399999


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def use_utc_session(spark: SparkSession) -> None:
    """Pin the session zone to UTC so formatting of wall-clock times is exact."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` of an epoch-ms column, as TIMESTAMP_NTZ.

    Values outside the years 1 to 9999, such as nanoseconds, have none: null.
    """
    known = F.when(_col(ms).between(FIRST_MS, LAST_MS), _col(ms))
    utc = F.timestamp_add("MILLISECOND", known, _epoch_ntz())
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of an epoch-ms column."""
    return local_time(ms, tz).cast("date")


def wall_to_ms(wall: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch ms of a local wall-clock time (TIMESTAMP_NTZ or DATE) in ``tz``."""
    ntz = wall.cast("timestamp_ntz")
    utc = ntz if tz == "UTC" else F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc)


def date_to_ms(d: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch ms of 00:00:00.000 local on date ``d``."""
    return wall_to_ms(d, tz)


def ts_to_ms(ts: Column | str) -> Column:
    """Epoch ms of a TIMESTAMP column (zone-free)."""
    return F.unix_millis(_col(ts))


# --- calendar period starts: date -> date ---------------------------------

def day_shift(d: Column, n: int | Column = 0) -> Column:
    return F.date_add(d, n if isinstance(n, Column) else F.lit(n))


def sunday_week_start(d: Column, n: int | Column = 0) -> Column:
    """Sunday on or before ``d``, moved by ``n`` weeks (weeks start on Sunday)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.date_add(d, F.lit(1) - F.dayofweek(d) + F.lit(7) * n_col)


def month_start(d: Column, n: int | Column = 0) -> Column:
    return F.add_months(F.trunc(d, "month"), n if isinstance(n, Column) else F.lit(n))


def year_start(d: Column, n: int | Column = 0) -> Column:
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.add_months(F.trunc(d, "year"), F.lit(12) * n_col)


def monday_week_end(d: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ``d``."""
    return F.date_add(d, F.lit(6) - F.weekday(d))


def week_number_label(d: Column) -> Column:
    """``year_week`` of a Monday-first week, week 1 being the week holding 1 January.

    The week is named by the year of its closing Sunday ``s`` and numbered
    ``(dayofyear(s) + 6) div 7``, two digits.
    """
    s = monday_week_end(d)
    return F.format_string("%d_%02d", F.year(s), F.floor((F.dayofyear(s) + F.lit(6)) / F.lit(7)).cast("int"))


# --- epoch ms -> epoch ms period starts --------------------------------------

def day_begin(ms: Column | str, n: int | Column = 0, tz: str = DEFAULT_TZ) -> Column:
    """Local midnight of the row's date plus ``n`` days, as epoch ms."""
    return date_to_ms(day_shift(local_date(ms, tz), n), tz)


def week_begin(ms: Column | str, n: int | Column = 0, tz: str = DEFAULT_TZ) -> Column:
    """Sunday 00:00 local of the row's week plus ``n`` weeks, as epoch ms."""
    return date_to_ms(sunday_week_start(local_date(ms, tz), n), tz)


def month_begin(ms: Column | str, n: int | Column = 0, tz: str = DEFAULT_TZ) -> Column:
    """First of the row's local month plus ``n`` months, 00:00, as epoch ms."""
    return date_to_ms(month_start(local_date(ms, tz), n), tz)


def year_begin(ms: Column | str, n: int | Column = 0, tz: str = DEFAULT_TZ) -> Column:
    """1 January of the row's local year plus ``n`` years, 00:00, as epoch ms."""
    return date_to_ms(year_start(local_date(ms, tz), n), tz)


def format_local(ms: Column | str, fmt: str, tz: str = DEFAULT_TZ) -> Column:
    """Local time of an epoch-ms column as text in a datetime pattern."""
    return F.date_format(local_time(ms, tz), fmt)


def hour_key(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local ``yyyyMMddHH`` key of an epoch-ms column."""
    return format_local(ms, "yyyyMMddHH", tz)


def day_label(ms: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local ``yyyy-MM-dd`` of an epoch-ms column."""
    return F.date_format(local_date(ms, tz), "yyyy-MM-dd")
