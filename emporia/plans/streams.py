"""Running jobs over the two topics, read as streams up to their present end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import cdc, dimensions, summaries, text
from emporia.plans import sales
from emporia.plans.common import tables
from emporia.plans.traffic import page_tokens
from emporia.sources.sinks import read_keyed
from emporia.sources.staging import staging_path
from emporia.streaming import alerts, backfill, jobs, moderation, windows

PRESENT_END = {"availableNow": True}


def _topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored topic as a stream; it may be one file or a folder, which only a pattern allows both."""
    return jobs.read_topic_stream(spark, tables(spark, root).path(name).removesuffix("t") + "[t]")


def order_detail_fact_stream(spark: SparkSession, root: str) -> DataFrame:
    """The order-line fact kept current from the change topic, deletes included."""
    work = staging_path(spark, "order-detail-stream")
    stream = _topic(spark, root, "db_changes")
    jobs.start_order_detail(stream, f"{work}/images", f"{work}/fact", f"{work}/checkpoint", PRESENT_END).awaitTermination()
    return read_keyed(spark, f"{work}/fact")


def traffic_channel_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """The traffic summary kept current from the log topic, late records included."""
    work = staging_path(spark, "traffic-stream")
    stream = _topic(spark, root, "app_logs")
    jobs.start_summary(stream, f"{work}/history", f"{work}/summary", f"{work}/checkpoint", jobs.traffic_pages,
                       summaries.traffic_window, "ts", PRESENT_END).awaitTermination()
    return jobs.read_serving(spark, f"{work}/summary")


def dimension_load_and_sync(spark: SparkSession, root: str) -> DataFrame:
    """All dimension tables: loaded from a snapshot on the change topic, then kept current from it.

    The snapshot carries time zero, so it is older than every change.
    """
    work = staging_path(spark, "dimension-stream")
    snapshot = cdc.to_change_json(sales.snapshot_dimension_changes(spark, root, 0))
    snapshot.select(F.lit(-1).cast("bigint").alias("offset"), "value", F.timestamp_millis(F.lit(0)).alias("kafka_ts")
                    ).write.parquet(f"{work}/snapshot")
    stream = jobs.read_topic_stream(spark, f"{work}/snapshot").unionByName(_topic(spark, root, "db_changes"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Read anew for every batch, so that changed rules apply while the job runs.
        jobs.dimension_batch(batch, batch_id, tables(spark, root).route_rules, f"{work}/cells", f"{work}/quarantine")

    jobs.start_batches(stream, merge, f"{work}/checkpoint", PRESENT_END).awaitTermination()
    return dimensions.dimension_rows(read_keyed(spark, f"{work}/cells"), tables(spark, root).route_rules)


def _measures(summary: DataFrame, name: str, group: str, group_col: str | None, measures: list[str], kind: str) -> DataFrame:
    """A summary with one row per measure."""
    key = F.col(group_col) if group_col else F.lit("")
    wide = summary.select(F.lit(name).alias("summary"), "stt", "edt", "cur_date", key.alias(group),
                          *[F.col(m).cast(kind).alias(m) for m in measures])
    return wide.unpivot(["summary", "stt", "edt", "cur_date", group], measures, "measure", "value")


def log_summaries_stream(spark: SparkSession, root: str) -> DataFrame:
    """The log split into its outputs, with visit, login and keyword summaries kept current from its pages."""
    work = staging_path(spark, "log-stream")
    pattern = text.tokenizer_pattern(text.category_dictionary(tables(spark, root).category_dim))
    jobs.start_batches(_topic(spark, root, "app_logs"),
                       lambda b, i: jobs.log_batch(b, i, work, lambda pages: page_tokens(pages, pattern)),
                       f"{work}/checkpoint", PRESENT_END).awaitTermination()
    parts = [_measures(jobs.read_serving(spark, f"{work}/{name}"), name, "keyword", group, measures, "bigint")
             for name, group, measures in (
                 ("home_detail_uv_window", None, ["home_uv_ct", "good_detail_uv_ct"]),
                 ("user_login_window", None, ["uu_ct", "back_ct"]),
                 ("search_keyword_window", "keyword", ["keyword_count"]))]
    return reduce(DataFrame.unionByName, parts)


def trade_summaries_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cart, province and sku summaries kept current from the change topic read as a stream."""
    work = staging_path(spark, "trade-stream")
    t = tables(spark, root)
    snowflake = dimensions.sku_snowflake_ids(t.sku_dim, t.spu_dim, t.brand_dim, t.category_dim)
    jobs.start_batches(_topic(spark, root, "db_changes"),
                       lambda b, i: jobs.trade_batch(b, i, work, t.province_dim, snowflake),
                       f"{work}/checkpoint", PRESENT_END).awaitTermination()
    kind = "decimal(20,2)"
    return reduce(DataFrame.unionByName, [
        _measures(jobs.read_serving(spark, f"{work}/cart_add_uu_window"), "cart_add_uu_window", "group_id", None,
                  ["cart_add_uu_ct"], kind),
        _measures(read_keyed(spark, f"{work}/province_order_window"), "province_order_window", "group_id", "province_id",
                  ["order_count", "order_amount"], kind),
        _measures(read_keyed(spark, f"{work}/sku_order_window"), "sku_order_window", "group_id", "sku_id",
                  [name for _, name in summaries.SKU_AMOUNTS], kind)])


def province_net_sales(spark: SparkSession, root: str) -> DataFrame:
    """What each province earned per day, kept current from the change topic by corrections."""
    work = staging_path(spark, "net-sales")
    jobs.start_batches(_topic(spark, root, "db_changes"), lambda b, i: jobs.net_sales_batch(b, i, work),
                       f"{work}/checkpoint", PRESENT_END).awaitTermination()
    return summaries.province_net_sales(read_keyed(spark, f"{work}/groups"), tables(spark, root).province_dim)


def comment_moderation(spark: SparkSession, root: str) -> DataFrame:
    """Comments graded by the word list as they and their orders arrive."""
    work, t = staging_path(spark, "moderation"), tables(spark, root)
    changes = cdc.valid_changes(cdc.parse_changes(_topic(spark, root, "db_changes")))
    for query in moderation.start_moderation(changes, t.code_dict, t.word_list, work, PRESENT_END):
        query.awaitTermination()
    return moderation.moderated(read_keyed(spark, f"{work}/graded"))


def traffic_closed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every traffic window as published when it was over, with the number of records that came too late."""
    work = staging_path(spark, "closed-windows")
    jobs.start_batches(_topic(spark, root, "app_logs"), lambda b, i: windows.close_windows(jobs.traffic_pages(b), i, work),
                       f"{work}/checkpoint", PRESENT_END).awaitTermination()
    return windows.window_report(spark, work)


def dimension_backfill(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """All dimension tables, filled from past changes too when a rule comes late; ``database``, if named, lists them as tables."""
    work = staging_path(spark, "dimension-backfill")
    path = tables(spark, root).path("route_rules")
    rules = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path.removesuffix("t") + "[t]")
    jobs.start_batches(backfill.changes_and_rules(_topic(spark, root, "db_changes"), rules),
                       lambda b, i: backfill.backfill_batch(b, i, work), f"{work}/checkpoint", PRESENT_END).awaitTermination()
    if database:
        backfill.publish_tables(spark, work, database, 0)
    return backfill.dimension_tables(spark, work)


def unpaid_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders that were still unpaid when their payment time ran out, as the change topic tells it so far."""
    work = staging_path(spark, "unpaid-orders")
    jobs.start_batches(_topic(spark, root, "db_changes"), lambda b, i: alerts.alert_batch(b, i, work),
                       f"{work}/checkpoint", PRESENT_END).awaitTermination()
    return read_keyed(spark, f"{work}/alerts").select(alerts.ALERT)
