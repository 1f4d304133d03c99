"""Device-report cleaning and JSON reshaping on hand-made rows (all made up for the tests)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from applogkit.operators import devices

REPORT_SCHEMA = ("report_id bigint, device_ref string, report_day string, reported_at string, "
                 "battery_text string, installed_apps string, settings string")


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        (1, "123", None, None, "+12", '["a","b","a"]', '{"theme":"v1","theme":"v2","data.saver":"on"}'),
        (2, "1000 0123", None, None, "1.5", "['x','y']", "{'lang':'fr','push':'v1'}"),
        (3, "12345678901", None, None, None, '["cut', '{"nested":{"on":true,"hours":[8, 22]},"n":3}'),
        (4, None, None, None, "n/a", '{"not":"a list"}', '["not","an object"]'),
        (5, "", None, None, "99999999999999999999", "[]", '{"cut":'),
        (6, " 7 ", None, None, "-7", None, None),
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_normalize_ids(reports):
    keys = {r.report_id: r.device_key for r in devices.normalize_ids(reports).collect()}
    assert keys == {1: "0000000123", 2: "0010000123", 3: "12345678901", 4: "0000000000",
                    5: "0000000000", 6: "0000000007"}


def test_coerce_numeric(reports):
    got = {r.report_id: r.battery for r in devices.coerce_numeric_columns(reports, {"battery_text": "battery"}).collect()}
    assert got == {1: 12, 2: 0, 3: 0, 4: 0, 5: 0, 6: -7}


def test_explode_json_arrays(reports):
    got = sorted((r.report_id, r.pos, r.app_id) for r in devices.explode_json_arrays(reports).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (2, 0, "x"), (2, 1, "y")]


def test_flatten_json_objects(spark, reports):
    rows = devices.flatten_json_objects(reports).collect()
    assert len(rows) == len({(r.report_id, r.name) for r in rows})
    got = {(r.report_id, r.name): r.value for r in rows}
    assert got[(1, "theme")] == "v2"              # the last repeated name wins
    assert got[(1, "data.saver")] == "on"         # a dotted name is one plain name
    assert got[(2, "lang")] == "fr"               # single quotes accepted
    assert got[(3, "nested")] == '{"on":true,"hours":[8,22]}'
    assert got[(3, "n")] == "3"
    assert not any(k[0] in (4, 5, 6) for k in got)


def test_settings_columns(spark, reports):
    got = {r.report_id: r for r in devices.lift_json_fields(
        reports, {"theme": "theme", "lang": "lang", "data.saver": "data_saver", "push": "push"}).collect()}
    assert got[1].theme == "v2" and got[1].data_saver == "on" and got[1].lang is None
    assert got[2].push == "v1"
    assert got[5].theme is None and got[6].theme is None


def test_export_json_lines_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, "u/1", None, "Zürich \"q\"", 5), (2, None, "x", None, None)],
        "log_id bigint, user_id string, app_id string, city string, start_time_ms bigint")
    cols = ["log_id", "user_id", "app_id", "city", "start_time_ms"]
    out = {r.log_id: r.json for r in devices.export_json_lines(rows, cols, "log_id").collect()}
    assert out[2] == '{"log_id":2,"user_id":null,"app_id":"x","city":null,"start_time_ms":null}'
    assert "u/1" in out[1] and "Zürich" in out[1]
    for r in rows.collect():
        assert json.loads(out[r.log_id]) == r.asDict()
        assert list(json.loads(out[r.log_id])) == cols


def test_export_json_envelopes_order(spark):
    rows = spark.createDataFrame(
        [(3, "u", 20, 1, "p3"), (1, "u", 10, 1, "p1"), (2, "u", 10, 0, "p2"), (4, "v", 5, 0, None)],
        "visit_id bigint, user_id string, create_time_ms bigint, page_visit_index int, current_page string")
    out = devices.export_json_envelopes(rows, [F.col("user_id")], ["create_time_ms", "page_visit_index", "visit_id"],
                                        ["visit_id", "current_page"])
    got = {r.user_id: (r.envelope, r.visits) for r in out.collect()}
    assert got["u"] == ('{data:[{"visit_id":2,"current_page":"p2"},{"visit_id":1,"current_page":"p1"},'
                        '{"visit_id":3,"current_page":"p3"}]}', 3)
    assert got["v"] == ('{data:[{"visit_id":4,"current_page":null}]}', 1)


def test_coerce_dispatches_on_type(spark):
    rows = spark.createDataFrame([(1, 5, 2.0, "7"), (2, None, 2.5, None)], "report_id bigint, a int, b double, c string")
    got = {r.report_id: (r.a, r.b, r.c) for r in devices.coerce_numeric_columns(rows, {"a": "a", "b": "b", "c": "c"}).collect()}
    assert got == {1: (5, 0, 7), 2: (0, 0, 0)}


def test_text_after_a_payload_makes_it_malformed(spark):
    from applogkit.functions.payloads import STARTUP_FIELDS, decode_payload

    # Deliberately odd payloads, made up for this test.
    good = '{"userId":"u","startTimeInMs":%s}'
    texts = [good % "1487520686542.999", good % "-0.5", good % "1" + " junk", good % "1" + good % "2",
             good % "1" + "],[" + good % "2", good % "1" + "," + good % "2", good % "NaN",
             good % "1" + ',"x":' + good % "2", good % "1" + '],"x":[' + good % "2", good % "1" + '],"value":[' + good % "2",
             good % "1" + "]}" + good % "2", "[" + good % "1" + "]", '"{}"', "null", ""]
    rows = decode_payload(spark.createDataFrame(list(enumerate(texts)), "n int, message string"), STARTUP_FIELDS).orderBy("n").collect()
    assert [bool(r.object_ok and r.numbers_ok) for r in rows] == [True, True] + [False] * (len(texts) - 2)
    assert [r.start_time_ms for r in rows[:2]] == [1487520686542, 0]


def test_text_after_report_json_gives_no_rows(spark):
    from applogkit.operators.devices import explode_json_arrays, flatten_json_objects

    reports = spark.createDataFrame([(1, "['x','y'] junk", '{"a":1} junk'), (2, "['x']", "{'a':1}")],
                                    "report_id long, installed_apps string, settings string")
    assert [tuple(r) for r in explode_json_arrays(reports).collect()] == [(2, 0, "x")]
    assert [tuple(r) for r in flatten_json_objects(reports).collect()] == [(2, "a", "1")]


def test_numbers_in_report_json_keep_their_digits(spark):
    from applogkit.operators.devices import flatten_json_objects

    # Odd settings, made up for this test.
    texts = ['{"a":1.50,"b":-0,"c":1E+05,"d":{"x":[1.0, 20, "3.0"]},"e":"1.50","f":12345678901234567890.10}',
             "{'it\\'s 5.0, 6.0':7.0, 'b':'2.0,'}", '{1:2}', '{"a":01}', '{"a":1.}', '{"a":2.0},"x":{"b":1}', '{"a":NaN}']
    reports = spark.createDataFrame(list(enumerate(texts)), "report_id long, settings string")
    got = {(r.report_id, r.name): r.value for r in flatten_json_objects(reports).collect()}
    assert got == {(0, "a"): "1.50", (0, "b"): "-0", (0, "c"): "1E+05", (0, "d"): '{"x":[1.0,20,"3.0"]}', (0, "e"): "1.50",
                   (0, "f"): "12345678901234567890.10", (1, "it's 5.0, 6.0"): "7.0", (1, "b"): "2.0,"}


def test_every_route_agrees_with_the_job_for_its_kind(spark):
    from applogkit.operators import logs, routing

    # Startups with odd start times and trailing objects, made up for this test.
    good = '{"userId":"user12","appId":"a","appVersion":"1","activeTimeInMs":5,"startTimeInMs":%s}'
    texts = [good % "1487520686542", good % "1487520686542000000", good % "9223372036854775807", good % "null", good % '"soon"',
             good % "1" + ',"x":' + good % "2", good.replace("user12", "user") % "1", good.replace('"a"', '" "') % "1", None,
             '{"currentPage":"p","pageViewCntInSession":1}', '{"currentPage":"p","pageViewCntInSession":1},"x":{"y":1}',
             '{"errorMajor":"e","errorInDetail":"d"}', '{"errorMajor":"e","errorInDetail":"d"},"x":{"y":1}']
    records = spark.createDataFrame([(n, 1487520686542, t) for n, t in enumerate(texts)], "msg_id long, arrival_ms long, message string")
    routes = {r.msg_id: r.route for r in routing.route_records(records).collect()}
    expected = dict.fromkeys(range(len(texts)), "dropped")
    for route, job in (("startup", logs.activity_keys), ("quarantine", logs.quarantine_bad_logs),
                       ("page", logs.decode_page_logs), ("error", logs.decode_error_logs)):
        expected |= {r.msg_id: route for r in job(records).collect()}
    assert routes == expected
    assert [n for n, route in routes.items() if route == "startup"] == [0]
    assert set(routes.values()) == set(routing.ROUTES)
