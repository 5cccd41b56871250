"""Jobs of the trade summaries and the dimension layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import attribution, cdc, dimensions, facts, profiling, state, summaries
from emporia.plans.common import changes, logs, tables

# Snapshot time of the dimension initial load: 2026-03-01 00:00 in UTC+8.
DEFAULT_SNAPSHOT_MS = 1_772_294_400_000


def cart_add_uu_window(spark: SparkSession, root: str, size: str = "2 seconds") -> DataFrame:
    return summaries.cart_add_uu_window(facts.cart_add_fact(changes(spark, root, staged=False)), size)


def province_order_window(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    detail = facts.order_detail_fact(changes(spark, root))
    return summaries.province_order_window(detail, tables(spark, root).province_dim, size)


def province_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    detail = facts.order_detail_fact(changes(spark, root))
    return summaries.province_daily_sales(detail, tables(spark, root).province_dim)


def _snowflake(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return dimensions.sku_snowflake_ids(t.sku_dim, t.spu_dim, t.brand_dim, t.category_dim)


def sku_order_window(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    detail = facts.order_detail_fact(changes(spark, root))
    return summaries.sku_order_window(detail, _snowflake(spark, root), size)


def segment_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales by customer segment: age band, gender, product group and price level."""
    ch = changes(spark, root)
    # Only birthday and gender are read from the labels, so their reference date has no effect.
    labels = profiling.user_base_labels(ch, "1970-01-01")
    return summaries.segment_sales(facts.order_detail_fact(ch), labels, _snowflake(spark, root))


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The channel, session and search phrase that last brought each order's buyer to the app."""
    return attribution.order_attribution(facts.order_lifecycle(changes(spark, root)), attribution.user_views(logs(spark, root, staged=True)))


def sku_latest_version(spark: SparkSession, root: str) -> DataFrame:
    versions = facts.order_line_versions(changes(spark, root))
    latest = state.latest_version(versions.select("id", "order_id", "sku_id", "split_total_amount",
                                                  "ts_ms", "offset"), "id", "ts_ms")
    return latest.drop("offset")


def sku_snowflake(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return dimensions.sku_snowflake(t.sku_dim, t.spu_dim, t.brand_dim, t.category_dim)


def category_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.category_hierarchy(tables(spark, root).category_dim)


def route_rules_current(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.route_rules_current(tables(spark, root).route_rules)


def dimension_table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dimension_table_lifecycle(tables(spark, root).route_rules)


def dimension_sync(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dimension_sync(changes(spark, root, staged=False), tables(spark, root).route_rules)


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the dimension rows, for joins as of a past time."""
    return dimensions.dimension_history(changes(spark, root, staged=False))


def snapshot_dimension_changes(spark: SparkSession, root: str,
                               snapshot_ms: int = DEFAULT_SNAPSHOT_MS) -> DataFrame:
    """The dimension tables as ``op='r'`` change records (initial load)."""
    t = tables(spark, root)
    cat = t.category_dim
    parts = [
        cdc.cdc_snapshot(t.sku_dim, "sku_info", "id", snapshot_ms),
        cdc.cdc_snapshot(t.spu_dim, "spu_info", "id", snapshot_ms),
        cdc.cdc_snapshot(t.brand_dim, "base_trademark", "id", snapshot_ms),
        cdc.cdc_snapshot(cat.filter(F.col("level") == 1), "base_category1", "id", snapshot_ms,
                         drop=["level", "parent_id"]),
        cdc.cdc_snapshot(cat.filter(F.col("level") == 2), "base_category2", "id", snapshot_ms,
                         rename={"parent_id": "category1_id"}, drop=["level"]),
        cdc.cdc_snapshot(cat.filter(F.col("level") == 3), "base_category3", "id", snapshot_ms,
                         rename={"parent_id": "category2_id"}, drop=["level"]),
        cdc.cdc_snapshot(t.province_dim, "base_province", "id", snapshot_ms),
        cdc.cdc_snapshot(t.code_dict, "base_dic", "dic_code", snapshot_ms),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
