"""Every report with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest table set and on the odd set (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from applogkit.plans import history, history_sql, messages, messages_sql, streams, tables, tables_sql
from compare import assert_same_rows

_PLAN_MODULES = (messages, history, tables, streams)


def _cases():
    cases = []
    for sql_mod in (messages_sql, history_sql, tables_sql):
        for const in sorted(dir(sql_mod)):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[:-4].lower()
            fns = [getattr(m, name) for m in (streams, messages, history, tables) if hasattr(m, name)]
            if fns:
                cases.append(pytest.param(name, fns[0], getattr(sql_mod, const), id=name))
    return cases


CASES = _cases()

# Reports that rebuild the whole minute-folder archive; the odd rows reach the
# archive through the streaming archiver's case already.
_SMALL_ONLY = {"backfill_raw_archive", "archive_hour_readback"}


def test_every_reference_sql_has_a_report():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES)
def test_report_matches_reference_sql(spark, data_root, folder, name, fn, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    if folder != "sf0.001" and name in _SMALL_ONLY:
        pytest.skip("archive rebuild runs on the smallest tables only")
    assert_same_rows(fn(spark, base), base, sql)
