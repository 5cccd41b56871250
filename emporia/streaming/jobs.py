"""Streaming jobs: staging, keyed facts and windowed summaries.

Summaries are exact under late data: each batch appends its parsed rows to
a history partitioned by local day, recomputes the summary of the days the
batch touched (partition-pruned reads of the history), and writes those
days as a new version of the serving table.  The serving view takes, per
day, the newest version, so its final content equals the batch job over
all rows, however late they arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.time import BUSINESS_TZ, local_date
from emporia.operators import cdc, dimensions, facts, logs, state, summaries
from emporia.schemas import TOPIC
from emporia.sources.sinks import merge_keyed, read_keyed, read_parts, write_dimensions, write_part, write_upsert
from emporia.sources.staging import stage


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      kafka: dict | None = None, max_files: int | None = None) -> DataFrame:
    """A topic as a stream of ``(offset, value, kafka_ts)`` rows, from the earliest offset."""
    if kafka:
        raw = (spark.readStream.format("kafka").options(**kafka)
               .option("startingOffsets", "earliest").load())
        return raw.select(F.col("offset"), F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("kafka_ts"))
    reader = spark.readStream.schema(TOPIC).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


def with_event_time(df: DataFrame, fields=("ts_ms", "ts"), delay: str = "5 seconds",
                    out: str = "event_time") -> DataFrame:
    """Adds an event-time timestamp from the first present epoch-ms field, with a watermark.

    Rows whose event time lies more than ``delay`` behind the greatest time
    seen are late; a streaming aggregate on ``out`` drops those whose
    window has already closed.
    """
    present = [f for f in fields if f in df.columns]
    if not present:
        raise ValueError(f"none of {list(fields)} is a column")
    ms = F.coalesce(*[F.col(f).try_cast("bigint") for f in present])
    return df.withColumn(out, F.timestamp_millis(ms)).withWatermark(out, delay)


def parsed_batch(batch: DataFrame) -> DataFrame:
    """A batch of the change topic, parsed once and stored, for jobs that read it several times.

    Parsed rows take many times the space of the compressed topic, so one file of
    it would fill the memory of a task.  Stored, they are read in pieces of
    limited size and only by the columns in use.  Only rejects keep their text.
    """
    parsed = cdc.parse_changes(batch)
    slim = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).drop("image")
    return cdc.changes_with_image(stage(slim, "parsed-batch")).select(parsed.columns)


def stage_changes(batch: DataFrame, batch_id: int, staged: str, quarantine: str) -> None:
    """One batch of the change topic: valid records by table, rejects to quarantine."""
    parsed = parsed_batch(batch)
    write_part(parsed.filter(F.col("reason").isNotNull()).select("offset", "value", "reason"), quarantine, batch_id, "batch")
    write_part(cdc.valid_changes(parsed), staged, batch_id, "batch", ["table_name"])


def order_detail_upsert(batch: DataFrame, batch_id: int, images: str, out: str) -> None:
    """One batch of decoded changes merged into current row images, then the fact rebuilt.

    The fact of a batch is whole: a line that is gone from the images is gone
    from it as well.
    """
    rows = cdc.changes_with_image(batch).filter(F.col("table_name").isin(
        "order_detail", "order_info", "order_detail_activity", "order_detail_coupon"))
    keyed = rows.select("table_name", F.col("image")["id"].alias("row_id"), "offset", "op", "ts_ms",
                        "before", "after", "image", (F.col("op") == "d").alias("deleted")).filter(
        F.col("row_id").isNotNull())
    write_upsert(keyed, images, ["table_name", "row_id"], "offset", deleted="deleted", version=batch_id)
    current = read_keyed(batch.sparkSession, images, batch_id)
    write_part(facts.order_detail_current(current.drop("row_id", "deleted")), out, batch_id)


def start_order_detail(stream: DataFrame, images: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Starts the job that keeps the order-line fact current from the change topic; returns the running query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: order_detail_upsert(cdc.valid_changes(cdc.parse_changes(b)), i, images, out))
    return (writer.trigger(**trigger) if trigger else writer).start()


def summary_batch(batch: DataFrame, batch_id: int, history: str, out: str,
                  parse: Callable[[DataFrame], DataFrame], summarize: Callable[[DataFrame], DataFrame],
                  ts: str, tz: str = BUSINESS_TZ, across_days: bool = False) -> None:
    """Appends a batch to the history and rewrites the summary of the days it touched.

    With ``across_days`` every day is rewritten: a late record can then change
    the summary of days after its own, as a login does for later returns.
    """
    spark = batch.sparkSession
    write_part(parse(batch).withColumn("day", local_date(F.col(ts), tz).cast("string")), history, batch_id, "batch", ["day"])
    stored = read_parts(spark, history, "batch").withColumn("day", F.col("day").cast("string"))
    days = [r.day for r in stored.filter(F.col("batch") == batch_id).select("day").distinct().collect() if r.day]
    if not days:
        return
    if across_days:
        write_part(summarize(stored.drop("batch", "day")), out, batch_id)
        return
    # Windows and first visits never span local midnight, so each day is recomputed on its own.
    summary = summarize(stored.filter(F.col("day").isin(days)).drop("batch", "day"))
    write_part(summary.filter(F.col("cur_date").isin(days)), out, batch_id)


def read_serving(spark: SparkSession, out: str) -> DataFrame:
    """The serving view of a streamed summary: each day from its newest version."""
    allv = read_parts(spark, out)
    newest = allv.groupBy("cur_date").agg(F.max("version").alias("version"))
    return allv.join(newest, ["cur_date", "version"], "left_semi").drop("version")


def traffic_pages(batch: DataFrame) -> DataFrame:
    """Page records of a log batch with their lifted fields."""
    return logs.with_page_fields(logs.page_records(logs.parse_logs(batch)))


def start_summary(stream: DataFrame, history: str, out: str, checkpoint: str,
                  parse: Callable[[DataFrame], DataFrame], summarize: Callable[[DataFrame], DataFrame],
                  ts: str, trigger: dict | None = None):
    """Starts a streaming summary job; returns the running query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: summary_batch(b, i, history, out, parse, summarize, ts))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_batches(stream: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None):
    """Starts a job that hands every micro-batch and its number to ``work``; returns the running query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(work)
    return (writer.trigger(**trigger) if trigger else writer).start()


def dimension_batch(batch: DataFrame, batch_id: int, rules: DataFrame, store: str, quarantine: str) -> None:
    """One batch of the change topic merged into the stored dimension cells; rejects go to quarantine."""
    parsed = parsed_batch(batch)
    write_part(parsed.filter(F.col("reason").isNotNull()).select("offset", "value", "reason"), quarantine, batch_id, "batch")
    write_dimensions(dimensions.route_dimensions(cdc.valid_changes(parsed), rules), store, batch_id)


def log_batch(batch: DataFrame, batch_id: int, out: str, tokens: Callable[[DataFrame], DataFrame]) -> None:
    """One batch of the log topic: quarantine, the five split outputs, and three summaries.

    ``tokens`` turns search pages into rows of ``offset, keyword, arrival_ms``.
    The history of a summary keeps only what can change it: of visits and
    logins, the first of each batch for each device or user and day.
    """
    write_part(logs.app_log_quarantine(batch), f"{out}/quarantine", batch_id, "batch")
    write_part(logs.app_log_split(batch), f"{out}/split", batch_id, "batch", ["stream"])
    pages = traffic_pages(batch).persist()

    def firsts(kind: str, key: list[str]):
        return lambda rows: state.daily_first(logs.page_filter(rows, kind).filter(F.col("ts").isNotNull()),
                                              key, "ts", ["ts", "offset"]).drop("day")

    for name, parse, summarize, ts, across in (
            ("home_detail_uv_window", firsts("home_detail", ["mid", "page_id"]), summaries.home_detail_uv_window, "ts", False),
            ("user_login_window", firsts("login", ["uid"]), summaries.user_login_window, "ts", True),
            ("search_keyword_window", tokens, summaries.keyword_window, "arrival_ms", False)):
        summary_batch(pages, batch_id, f"{out}/history/{name}", f"{out}/{name}", parse, summarize, ts, across_days=across)
    pages.unpersist()


# The field that names a row of each table behind the order-line fact.
LINE_KEYS = {"order_detail": "id", "order_info": "id", "order_detail_activity": "order_detail_id",
             "order_detail_coupon": "order_detail_id"}


def trade_batch(batch: DataFrame, batch_id: int, out: str, province: DataFrame, snowflake: DataFrame) -> None:
    """One batch of the change topic: the cart, province and sku summaries brought up to date.

    Order lines count in their latest version only, so the two order
    summaries are taken anew from the current rows.
    """
    valid = cdc.valid_changes(parsed_batch(batch))
    summary_batch(valid, batch_id, f"{out}/history/cart", f"{out}/cart_add_uu_window", facts.cart_add_fact,
                  summaries.cart_add_uu_window, "ts_ms")
    names = F.create_map(*[F.lit(x) for pair in LINE_KEYS.items() for x in pair])
    rows = valid.filter(F.col("table_name").isin(*LINE_KEYS) & F.col("op").isin(*facts.SNAPSHOT)).withColumn(
        "row_id", F.col("image")[names[F.col("table_name")]]).filter(F.col("row_id").isNotNull())
    write_upsert(rows.select("table_name", "row_id", "op", "ts_ms", "offset", "image"), f"{out}/rows",
                 ["table_name", "row_id"], "offset", version=batch_id)
    current = read_keyed(batch.sparkSession, f"{out}/rows", batch_id)
    detail = facts.order_detail_fact(current)
    write_part(summaries.province_order_window(detail, province), f"{out}/province_order_window", batch_id)
    write_part(summaries.sku_order_window(detail, snowflake), f"{out}/sku_order_window", batch_id)


# The fields that hold the order's id in each table behind an order's lifecycle.
ORDER_KEYS = {"order_info": "id", "payment_info": "order_id", "refund_payment": "order_id"}


def net_sales_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """One batch of the change topic: daily net sales per province, changed by differences.

    The records of each order are kept, so the orders of a batch are taken anew
    from all they ever had.  Where an order changed, its old amounts go out
    negated and the new ones follow; only the groups of these corrections are
    written again.
    """
    spark = batch.sparkSession
    names = F.create_map(*[F.lit(x) for pair in ORDER_KEYS.items() for x in pair])
    valid = cdc.valid_changes(cdc.parse_changes(batch)).filter(F.col("table_name").isin(*ORDER_KEYS))
    key = names[F.col("table_name")]
    # A payment that moves to another order concerns both.
    orders = F.array_distinct(F.filter(F.array(F.col("image")[key], F.col("before")[key]), lambda x: x.isNotNull()))
    rows = stage(valid.select("*", F.explode(orders).alias("order_id")), "order-records")
    merge_keyed(rows, f"{out}/records", ["order_id"], lambda known: known.dropDuplicates(["order_id", "offset"]), batch_id)
    touched = rows.select("order_id").distinct()
    records = read_keyed(spark, f"{out}/records", batch_id, touched, ["order_id"]).join(touched, "order_id", "left_semi")
    now = stage(facts.order_lifecycle(records.drop("order_id").dropDuplicates(["offset"])).join(touched, "order_id", "left_semi"), "order-states")
    before = read_keyed(spark, f"{out}/orders", batch_id - 1, touched, ["order_id"])
    old = before.join(touched, "order_id", "left_semi") if before is not None else now.limit(0)
    write_part(summaries.net_sales_corrections(old, now), f"{out}/corrections", batch_id, "batch")
    corrections = read_parts(spark, f"{out}/corrections", "batch").filter(F.col("batch") == batch_id).drop("batch")

    def latest(stored: DataFrame) -> DataFrame:
        return state.last_per_key(stored, "order_id", "written").select(stored.columns).filter("NOT gone")

    gone = touched.join(now, "order_id", "left_anti").join(now.limit(0), "order_id", "left").select(now.columns)
    merge_keyed(now.withColumn("gone", F.lit(False)).unionByName(gone.withColumn("gone", F.lit(True))).withColumn("written", F.lit(batch_id)),
                f"{out}/orders", ["order_id"], latest, batch_id)
    merge_keyed(corrections.drop("order_id"), f"{out}/groups", summaries.NET_SALES_GROUP, summaries.net_sales_sums, batch_id)
