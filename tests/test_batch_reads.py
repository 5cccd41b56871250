"""Batches read their rows back from files, which tasks share out by size, and compute them once."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from emporia.operators import summaries
from emporia.sources import sinks
from emporia.streaming import backfill, jobs, moderation, windows

RULE = "op string, seq long, ts_ms long, source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string"


def _topic(spark):
    # Made-up changes: an order with its line, a payment, a cart addition, a product, and a record that can't be used.
    cells = {"order_info": {"id": "1", "province_id": "7", "total_amount": "5", "create_time": "1772294400000"},
             "order_detail": {"id": "3", "order_id": "1", "sku_id": "4", "sku_num": "1", "create_time": "1772294400000"},
             "payment_info": {"id": "5", "order_id": "1", "total_amount": "5"},
             "cart_info": {"id": "6", "user_id": "8", "sku_id": "4", "sku_num": "1"}, "sku_info": {"id": "4", "sku_name": "pen"}}
    rows = [json.dumps({"before": None, "after": after, "source": {"db": "retail", "table": table}, "op": "r", "ts_ms": 1_772_294_400_000})
            for table, after in cells.items()]
    return spark.createDataFrame(list(enumerate([*rows, "no json"])), "offset long, value string").withColumn(
        "kafka_ts", F.timestamp_millis(F.lit(1_772_294_400_000)))


def _rules(spark):
    return spark.createDataFrame([("r", 1, 0, "sku_info", "dim_sku", "id,sku_name", "info", "id")], RULE)


def _backfill(spark, topic, out):
    backfill.backfill_batch(backfill.changes_and_rules(topic, _rules(spark)), 0, out)
    assert [r.cells for r in backfill.dimension_tables(spark, out).collect()] == [{"id": "4", "sku_name": "pen"}]


def _dimensions(spark, topic, out):
    jobs.dimension_batch(topic, 0, _rules(spark), f"{out}/cells", f"{out}/quarantine")
    assert sinks.read_keyed(spark, f"{out}/cells").count() == 2


def _staged(spark, topic, out):
    jobs.stage_changes(topic, 0, f"{out}/staged", f"{out}/quarantine")
    assert sinks.read_parts(spark, f"{out}/staged", "batch").count() == 5


def _trade(spark, topic, out):
    names = ", ".join(f"{c} string" for c in ("sku_id", *summaries.SKU_NAMES))
    jobs.trade_batch(topic, 0, out, spark.createDataFrame([(7, "x")], "id long, name string"), spark.createDataFrame([], names))
    assert [r.order_count for r in sinks.read_keyed(spark, f"{out}/province_order_window").collect()] == [1]


def _net_sales(spark, topic, out):
    jobs.net_sales_batch(topic, 0, out)
    assert [r.order_ct for r in sinks.read_keyed(spark, f"{out}/groups").collect()] == [1]


def _cached(df):
    return "InMemoryRelation" in df._jdf.queryExecution().withCachedData().toString()


@pytest.mark.parametrize("batch", [_backfill, _dimensions, _staged, _trade, _net_sales])
def test_batches_hold_no_parsed_topic_in_memory(spark, monkeypatch, batch):
    written = []

    def write_part(df, path, *args, **kwargs):
        written.append((path, _cached(df)))
        sinks.write_part(df, path, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_part", write_part)
    monkeypatch.setattr(backfill, "write_part", write_part)
    batch(spark, _topic(spark), tempfile.mkdtemp(prefix="batch-"))
    assert written and not [path for path, cached in written if cached]


def test_keyed_tables_merge_rows_from_files_that_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return x

    rows = spark.range(20).select("id", F.udf(count, "long")("id").alias("v"))
    merged = []
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    sinks.merge_keyed(rows, path, ["id"], lambda known: merged.append(_cached(known)) or known)
    assert merged == [False] and computed.value == 20
    assert sinks.read_keyed(spark, path).filter("id = v").count() == 20


def test_moderation_computes_the_joined_comments_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return x

    # Made-up comments, one of them with a listed word.
    pairs = spark.createDataFrame([(i, i, str(i), "u", txt, "good", "c", 1.0, "20260228", i) for i, txt in enumerate(["fine", "so,bad", "ok"])],
                                  "comment_offset long, order_offset long, order_id string, user_id string, comment_txt string, dic_name string, "
                                  "info_consignee string, info_total_amount double, ds string, ts_ms long")
    counted = pairs.withColumn("comment_txt", F.udf(count, "string")("comment_txt"))
    out = tempfile.mkdtemp(prefix="moderation-")
    moderation.moderation_batch(counted, 0, out, spark.createDataFrame([(1, "bad")], "line_no long, word string"))
    assert computed.value == 3
    assert sorted(r.is_violation for r in sinks.read_keyed(spark, f"{out}/graded").collect()) == [0, 0, 1]


def test_closing_windows_computes_each_page_record_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return x

    texts = ["mid", "uid", "vc", "ch", "ar", "is_new", "page_id", "last_page_id", "item", "item_type", "during_time"]

    def batch(*rows):
        # Made-up page records: offset, seconds of the visit and of its arrival, device.
        visits = spark.createDataFrame(list(rows), "offset long, at long, arrived long, mid string")
        parsed = F.udf(count, "long").asNondeterministic()  # filters stay above it, as above a parse
        return visits.select("offset", F.timestamp_millis(F.col("arrived") * 1000).alias("kafka_ts"), parsed(F.col("at") * 1000).alias("ts"), "mid",
                             *[F.lit("5").alias(c) for c in texts[1:]])

    out = tempfile.mkdtemp(prefix="closed-")
    windows.close_windows(batch((0, 1, 1, "a"), (1, 2, 2, None), (2, 3, 14, "b"), (3, 14, 14, "a")), 0, out)
    windows.close_windows(batch((4, 15, 15, None), (5, 16, 30, "b"), (6, 31, 31, "a")), 1, out)
    assert computed.value == 7
    rows = windows.window_report(spark, out).orderBy("stt").collect()
    assert [(r.pv_ct, r.uv_ct, r.late_ct) for r in rows] == [(2, 2, 1), (2, 0, 1), (1, 0, 0)]
