"""Keyed upserts keep the last row per key, apply deletes and ignore replays."""

from __future__ import annotations

import tempfile

from emporia.sources.sinks import read_keyed, write_upsert


def test_upsert_last_row_wins_and_deletes(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    b1 = spark.createDataFrame([("1", 10, "a", False), ("2", 11, "b", False), ("1", 12, "c", False)],
                               "id string, o long, v string, gone boolean")
    assert write_upsert(b1, path, "id", "o", deleted="gone") == 0
    assert sorted(tuple(r) for r in read_keyed(spark, path).select("id", "v").collect()) == [("1", "c"), ("2", "b")]
    b2 = spark.createDataFrame([("2", 20, None, True), ("3", 21, "d", False)],
                               "id string, o long, v string, gone boolean")
    assert write_upsert(b2, path, "id", "o", deleted="gone", version=5) == 5
    after = sorted(tuple(r) for r in read_keyed(spark, path).select("id", "v").collect())
    assert after == [("1", "c"), ("3", "d")]
    # Replaying batch 5 writes nothing new.
    write_upsert(b2, path, "id", "o", deleted="gone", version=5)
    assert sorted(tuple(r) for r in read_keyed(spark, path).select("id", "v").collect()) == after


def test_upsert_older_row_does_not_replace_newer(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    write_upsert(spark.createDataFrame([("1", 50, "new")], "id string, o long, v string"), path, "id", "o")
    write_upsert(spark.createDataFrame([("1", 40, "old")], "id string, o long, v string"), path, "id", "o")
    assert [tuple(r) for r in read_keyed(spark, path).select("v").collect()] == [("new",)]


def test_to_snake_json_renames_and_excludes(spark):
    from emporia.sources.sinks import to_snake_json
    df = spark.createDataFrame([("1", 2.5, "x")], "orderId string, orderAmount double, _helper string")
    assert to_snake_json(df, exclude=["_helper"]).first().value == '{"order_id":"1","order_amount":2.5}'
