"""Joins of two streams and windows that close, in any cut into batches."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from emporia.operators import cdc, summaries, text
from emporia.plans import moderation as batch_moderation
from emporia.sources import sinks
from emporia.sources.tables import Tables
from emporia.streaming import jobs, moderation, windows


def _rows(df, columns):
    return sorted(map(str, df.select(columns).collect()))


def _arrivals(spark, raw, parts):
    """The topic as a folder with one file for each condition, to be read file by file."""
    folder = tempfile.mkdtemp(prefix="topic-")
    for i, part in enumerate(parts):
        raw.filter(part).coalesce(1).write.parquet(f"{folder}/part{i}")
    return jobs.read_topic_stream(spark, f"{folder}/*", max_files=1)


@pytest.mark.parametrize("table_first", ["comment_info", "order_info"])
def test_streamed_comments_meet_orders_of_other_batches(spark, data_dir, table_first):
    t = Tables(spark, f"{data_dir}/sf0.001")
    raw = t.db_changes
    first = F.coalesce(F.col("value").contains(table_first), F.lit(False))
    work = tempfile.mkdtemp(prefix="moderation-")
    changes = cdc.valid_changes(cdc.parse_changes(_arrivals(spark, raw, [first, ~first])))
    for _ in range(2):  # the second start finds nothing new
        for query in moderation.start_moderation(changes, t.code_dict, t.word_list, work, {"availableNow": True}):
            query.awaitTermination()
    timely = cdc.valid_changes(cdc.parse_changes(raw)).filter(~moderation.is_late(24))
    want = text.moderate_contains(text.moderate_exact(batch_moderation.comment_order_pairs(timely, t.code_dict), t.word_list), t.word_list)
    got = moderation.moderated(sinks.read_keyed(spark, f"{work}/graded"))
    assert _rows(got, want.columns) == _rows(want, want.columns) != []


def test_rows_without_a_partner_leave_the_state(spark):
    # Made-up comments and orders, five days apart.
    def record(offset, day, table, **cells):
        ms = 1_772_294_400_000 + day * 86_400_000
        value = {"before": None, "after": {"id": offset, **cells}, "source": {"db": "retail", "table": table}, "op": "c", "ts_ms": ms}
        return offset, json.dumps(value), ms
    rows = [record(i, 5 * i, table, order_id=i, comment_txt="x", appraise="1") for i in range(4) for table in ("comment_info",)]
    rows += [record(10 + i, 5 * i, "order_info") for i in range(4)]
    raw = spark.createDataFrame(rows, "offset long, value string, ms long").select("offset", "value", F.timestamp_millis("ms").alias("kafka_ts"))
    stream = _arrivals(spark, raw, [F.col("offset") % 10 == i for i in range(4)])
    codes = spark.createDataFrame([], "dic_code string, dic_name string, parent_code string")
    pairs = moderation.comment_order_pairs(cdc.valid_changes(cdc.parse_changes(stream)), codes)
    query = jobs.start_batches(pairs, lambda b, i: b.count(), tempfile.mkdtemp(prefix="ckpt-"), {"availableNow": True})
    query.awaitTermination()
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert held and held[-1] <= 4 < len(rows)


def _want(pages, delay_ms=3000):
    """The windows as one job over all records: late ones only counted."""
    timed = summaries.with_window(pages.filter("ts IS NOT NULL"), "ts", "10 seconds")
    late = F.unix_millis("kafka_ts") >= F.col("window_end") + delay_ms
    counts = summaries.traffic_window(timed.filter(~late).drop("window_start", "window_end"))
    key = ["stt", "edt", "cur_date", *summaries.TRAFFIC_GROUP]
    missed = summaries.labelled(timed.filter(late), [], summaries.TRAFFIC_GROUP).groupBy(*key).agg(F.count("*").alias("late_ct"))
    both = counts.unionByName(missed, allowMissingColumns=True)
    return both.groupBy(*key).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("uv_ct", "sv_ct", "pv_ct", "dur_sum", "late_ct")])


@pytest.mark.parametrize("batches", [1, 4])
def test_closed_windows_do_not_depend_on_the_cut(spark, data_dir, batches):
    raw = Tables(spark, f"{data_dir}/sf0.001").app_logs
    pages = jobs.traffic_pages(raw).persist()
    last = raw.agg(F.max("offset")).first()[0] + 1
    work = tempfile.mkdtemp(prefix="windows-")
    for i in range(batches):
        part = pages.filter(F.floor(F.col("offset") * batches / last) == i)
        windows.close_windows(part, i, work)
        windows.close_windows(part, i, work)  # a repeated batch changes nothing
    want = _want(pages)
    assert _rows(windows.window_report(spark, work), want.columns) == _rows(want, want.columns) != []
    published = sinks.read_parts(spark, f"{work}/windows", "batch").drop("batch")
    assert published.groupBy("stt", *summaries.TRAFFIC_GROUP).count().filter("count > 1").count() == 0
