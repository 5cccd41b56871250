"""Decoding, quarantine and log split on hand-written records."""

from __future__ import annotations

import datetime as dt
import json

from emporia.operators import cdc, logs, summaries

TS = dt.datetime(2026, 3, 1)


def _topic(spark, values):
    return spark.createDataFrame([(i, v, TS) for i, v in enumerate(values)],
                                 "offset long, value string, kafka_ts timestamp")


def _env(table="order_info", op="r", after=None, before=None, db="retail"):
    return json.dumps({"before": before, "after": after, "source": {"db": db, "table": table},
                       "op": op, "ts_ms": 1000})


def test_every_row_is_either_decoded_or_quarantined_with_its_reason(spark):
    # Made-up change records, several of them deliberately broken.
    values = [
        _env(after={"id": 1, "total_amount": 12.50}),
        None,
        '{"before":nul',
        json.dumps([{"a": 1}]),
        _env(after={"id": 2}, db="retail_audit"),
        _env(after={}, op="t"),
        _env(after={}),
        _env(op="d", before={"id": 3}),
        _env(op="d", before=None, after={"id": 4}),
        '"text"',
    ]
    raw = _topic(spark, values)
    ok = {r.offset: r for r in cdc.decode_change_records(raw).collect()}
    bad = {r.offset: r.reason for r in cdc.quarantine_bad_changes(raw).collect()}
    assert set(ok) | set(bad) == set(range(len(values))) and not set(ok) & set(bad)
    assert bad == {1: "null", 2: "not_json", 3: "not_json", 4: "other_db", 5: "bad_op", 6: "empty_image",
                   8: "empty_image", 9: "not_json"}
    assert ok[0].after == {"id": "1", "total_amount": "12.5"}
    assert ok[7].before == {"id": "3"} and ok[7].after is None


def test_log_split_streams(spark):
    common = {"mid": "m1", "uid": "7"}
    page = {"page_id": "home", "during_time": 5}
    # Made-up behaviour records.
    values = [
        json.dumps({"common": common, "page": page, "err": {"code": 1}, "ts": 10,
                    "displays": [{"item": "a"}, {"item": "b"}], "actions": [{"id": "x", "ts": 11}]}),
        json.dumps({"common": common, "start": {"entry": "icon"}, "err": {"code": 2}, "ts": 20,
                    "displays": [{"item": "c"}]}),
        json.dumps({"common": common, "page": page, "displays": [], "actions": [], "ts": 30}),
        json.dumps({"common": common, "err": {"code": 3}, "ts": 40}),
        "{}",
        "[1]",
    ]
    out = logs.app_log_split(_topic(spark, values)).collect()
    got = sorted((r.offset, r.stream, r.item_no) for r in out)
    assert got == [(0, "action", 1), (0, "display", 1), (0, "display", 2), (0, "err", 0), (0, "page", 0),
                   (1, "err", 0), (1, "start", 0), (2, "page", 0), (3, "err", 0)]
    rec = {(r.offset, r.stream, r.item_no): json.loads(r.record) for r in out}
    assert rec[(0, "err", 0)] == json.loads(values[0])
    assert rec[(0, "page", 0)] == {"common": common, "page": page, "ts": 10}
    assert rec[(1, "start", 0)] == {"common": common, "start": {"entry": "icon"}, "ts": 20,
                                    "displays": [{"item": "c"}]}
    assert rec[(0, "display", 2)] == {"common": common, "page": page, "display": {"item": "b"}, "ts": 10}
    assert rec[(0, "action", 1)] == {"common": common, "page": page, "action": {"id": "x", "ts": 11}}
    q = {r.offset: r.reason for r in logs.app_log_quarantine(_topic(spark, values)).collect()}
    assert q == {5: "not_json"}


def test_device_events_anonymous_and_os_word(spark):
    values = [json.dumps({"common": {"uid": "", "os": "iOS 16.5", "ch": "web"},
                          "page": {"item": "Ring", "item_type": "keyword"}, "ts": 5}),
              json.dumps({"common": {"ba": "X"}, "ts": "bad"})]
    out = logs.device_search_events(logs.parse_logs(_topic(spark, values))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.uid, r.os, r.search_item, r.device) == ("-1", "iOS", "Ring", {"ch": "web", "os": "iOS"})


def test_log_split_keeps_unknown_fields(spark):
    value = '{"common":{"mid":"a"},"page":{"page_id":"home"},"trace":{"id":"7","n":1.5},"ts":5,"displays":[{"item":"1"}]}'
    out = {r.stream: json.loads(r.record) for r in logs.app_log_split(_topic(spark, [value])).collect()}
    assert out["page"] == {"common": {"mid": "a"}, "page": {"page_id": "home"}, "ts": 5, "trace": {"id": "7", "n": 1.5}}
    assert "trace" not in out["display"]


def test_log_values_of_any_json_form(spark):
    page = '"common":{"mid":"m","vc":"1"},"page":{"page_id":"home","during_time":%s}'
    values = ["{%s,\"ts\":%s}" % (page % dur, ts) for dur, ts in (("12.7", "1000.0"), ('"5"', "1e3"), ("1e1", '"1000"'), ('"x"', "1000"))]
    values += ['{%s,"ts":"1000","displays":["x","1",1,{"b":2,"a":"}"},true,[3]],"actions":["a\\"b"]}' % (page % 1), '{%s,"ts":"soon"}' % (page % 1)]
    raw = spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], "offset long, value string, kafka_ts timestamp")
    assert [r.ts for r in logs.parse_logs(raw).orderBy("offset").collect()] == [1000] * 5 + [None]
    pages = logs.with_page_fields(logs.page_records(logs.parse_logs(raw)))
    assert [(r.pv_ct, r.dur_sum) for r in summaries.traffic_window(pages).collect()] == [(5, 12 + 5 + 10 + 0 + 1)]
    records = {(r.offset, r.stream, r.item_no): json.loads(r.record) for r in logs.app_log_split(raw).collect()}
    assert [records[4, "display", i + 1]["display"] for i in range(6)] == ["x", "1", 1, {"b": 2, "a": "}"}, True, [3]]
    assert records[4, "action", 1]["action"] == 'a"b'
    assert [records[i, "page", 0]["ts"] for i in range(6)] == [1000, 1000, "1000", 1000, "1000", "soon"]
