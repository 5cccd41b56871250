"""Streaming jobs equal the batch jobs over the same rows, and restarts add nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from emporia.operators import summaries
from emporia.sources.tables import Tables
from emporia.streaming import jobs
from emporia.plans import traffic


def _split_topic(spark, src, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="topic-")
    raw = spark.read.parquet(src)
    n = raw.count()
    step = n // parts + 1
    for i in range(parts):
        lo, hi = i * step, (i + 1) * step
        raw.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}"))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_traffic_stream_equals_batch_and_restart_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    source = _split_topic(spark, Tables(spark, root).path("app_logs"), 4)
    work = tempfile.mkdtemp(prefix="stream-")
    history, out, ckpt = (os.path.join(work, x) for x in ("history", "out", "ckpt"))

    def run():
        stream = jobs.read_topic_stream(spark, os.path.join(source, "*"), max_files=1)
        q = jobs.start_summary(stream, history, out, ckpt, jobs.traffic_pages,
                               summaries.traffic_window, "ts", trigger={"availableNow": True})
        q.awaitTermination(300)
        return q

    q = run()
    assert q.lastProgress is not None
    streamed = jobs.read_serving(spark, out)
    batch = traffic.traffic_channel_window(spark, root)
    cols = batch.columns
    assert _rows(streamed.select(*cols)) == _rows(batch)
    versions = spark.read.parquet(out).select("version").distinct().count()
    assert versions >= 2

    run()
    again = jobs.read_serving(spark, out)
    assert _rows(again.select(*cols)) == _rows(batch)
    assert spark.read.parquet(out).select("version").distinct().count() == versions


def test_with_event_time_prefers_first_present_field(spark):
    from emporia.streaming.jobs import with_event_time
    df = spark.createDataFrame([(1772294400000, None), (None, 1772294401000)], "ts_ms long, ts long")
    out = with_event_time(df, delay="3 seconds").select(F.unix_millis("event_time").alias("ms")).collect()
    assert [r.ms for r in out] == [1772294400000, 1772294401000]


def test_order_detail_stream_applies_deletes_and_survives_a_dead_write(spark, data_dir):
    from emporia.plans import warehouse
    from emporia.sources.sinks import read_keyed
    root = os.path.join(data_dir, "sf0.001")
    source = _split_topic(spark, Tables(spark, root).path("db_changes"), 3)
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(os.path.join(work, "fact", "version=1", "attempt=dead", "_temporary"))  # left by a write that died

    def run():
        stream = jobs.read_topic_stream(spark, os.path.join(source, "*"), max_files=1)
        jobs.start_order_detail(stream, f"{work}/images", f"{work}/fact", f"{work}/ckpt", {"availableNow": True}).awaitTermination()
        return read_keyed(spark, f"{work}/fact")

    want = warehouse.order_detail_upsert_replay(spark, root)
    assert sorted(map(str, run().select(*want.columns).collect())) == sorted(map(str, want.collect()))
    assert run().count() == want.count()


def test_streamed_jobs_equal_their_batch_forms(spark, data_dir):
    from emporia.plans import streams, warehouse
    root = os.path.join(data_dir, "sf0.001")
    for streamed, batch in ((streams.order_detail_fact_stream, warehouse.order_detail_upsert_replay),
                            (streams.traffic_channel_window_stream, traffic.traffic_channel_window)):
        want = batch(spark, root)
        assert sorted(map(str, streamed(spark, root).select(*want.columns).collect())) == sorted(map(str, want.collect()))


def _same(got, want):
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_late_dimension_changes_merge_as_in_one_batch(spark, data_dir):
    from emporia.operators import cdc, dimensions
    from emporia.sources.sinks import read_keyed
    root = os.path.join(data_dir, "sf0.01")
    raw, rules = Tables(spark, root).db_changes, Tables(spark, root).route_rules
    work = tempfile.mkdtemp(prefix="stream-")
    # The later half arrives first, and one batch is processed twice.
    middle = raw.agg(F.avg("offset")).first()[0]
    for number, part in ((0, F.col("offset") > middle), (1, F.col("offset") <= middle), (1, F.col("offset") <= middle)):
        jobs.dimension_batch(raw.filter(part), number, rules, f"{work}/cells", f"{work}/bad")
    want = dimensions.dimension_sync(cdc.valid_changes(cdc.parse_changes(raw)), rules)
    assert want.count() > 0
    _same(dimensions.dimension_rows(read_keyed(spark, f"{work}/cells"), rules), want)


def test_summaries_of_late_batches_equal_the_batch_jobs(spark, data_dir):
    from emporia.operators import dimensions, text
    from emporia.plans import sales
    from emporia.sources.sinks import read_keyed
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    pattern = text.tokenizer_pattern(text.category_dictionary(t.category_dim))
    snowflake = dimensions.sku_snowflake_ids(t.sku_dim, t.spu_dim, t.brand_dim, t.category_dim)
    for number, rest in enumerate((1, 0)):
        part = F.col("offset") % 2 == rest
        jobs.log_batch(t.app_logs.filter(part), number, f"{work}/log", lambda pages: traffic.page_tokens(pages, pattern))
        jobs.trade_batch(t.db_changes.filter(part), number, f"{work}/trade", t.province_dim, snowflake)
    for name in ("home_detail_uv_window", "user_login_window", "search_keyword_window"):
        _same(jobs.read_serving(spark, f"{work}/log/{name}"), getattr(traffic, name)(spark, root))
    _same(jobs.read_serving(spark, f"{work}/trade/cart_add_uu_window"), sales.cart_add_uu_window(spark, root))
    for name in ("province_order_window", "sku_order_window"):
        _same(read_keyed(spark, f"{work}/trade/{name}"), getattr(sales, name)(spark, root))


def test_running_jobs_return_every_summary_and_dimension(spark, data_dir):
    from emporia.plans import sales, streams
    root = os.path.join(data_dir, "sf0.001")
    logs_out = streams.log_summaries_stream(spark, root)
    assert logs_out.filter("measure = 'keyword_count'").count() == traffic.search_keyword_window(spark, root).count()
    trade = streams.trade_summaries_stream(spark, root)
    assert trade.filter("measure = 'order_count'").count() == sales.province_order_window(spark, root).count()
    rows = streams.dimension_load_and_sync(spark, root)
    brands = rows.filter("sink_table = 'dim_base_trademark'").count()
    assert brands >= Tables(spark, root).brand_dim.count() > 0
