"""Jobs of comment moderation: comments paired with orders, then graded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.money import money
from emporia.functions.time import BUSINESS_TZ, format_ms
from emporia.operators import facts, state, text
from emporia.operators.cdc import cdc_table, field
from emporia.operators.joins import interval_join
from emporia.plans.common import changes, tables


def comment_order_pairs(ch: DataFrame, code_dict: DataFrame, bound_ms: int = 60_000,
                        tz: str = BUSINESS_TZ) -> DataFrame:
    """Comments paired with every order-header record of their order within ``bound_ms``."""
    cm = facts.comment_dict_lookup(ch, code_dict).select(
        F.col("offset").alias("comment_offset"), "order_id", "user_id", "comment_txt", "dic_name", "ts_ms")
    hdr = cdc_table(ch, "order_info").select(
        F.col("offset").alias("order_offset"), field("id").alias("_hid"),
        field("consignee").alias("info_consignee"), money(field("total_amount")).alias("info_total_amount"),
        F.col("ts_ms").alias("_hts"))
    j = interval_join(cm, hdr, "order_id", "_hid", "ts_ms", "_hts", -bound_ms, bound_ms)
    return j.select("comment_offset", "order_offset", "order_id", "user_id", "comment_txt", "dic_name",
                    "info_consignee", "info_total_amount",
                    format_ms(F.col("ts_ms"), "yyyyMMdd", tz).alias("ds"), "ts_ms")


def comment_order_join(spark: SparkSession, root: str) -> DataFrame:
    return comment_order_pairs(changes(spark, root), tables(spark, root).code_dict)


def moderate_last_segment(spark: SparkSession, root: str) -> DataFrame:
    return text.moderate_exact(comment_order_join(spark, root), tables(spark, root).word_list)


def moderate_contains(spark: SparkSession, root: str) -> DataFrame:
    graded = moderate_last_segment(spark, root)
    return text.moderate_contains(graded, tables(spark, root).word_list)


def violating_users(spark: SparkSession, root: str) -> DataFrame:
    """The list of users to ban: those whose comments broke the word rules."""
    graded = moderate_last_segment(spark, root)
    return text.violating_users(text.with_hits(graded, tables(spark, root).word_list))


def approx_comment_dedup(spark: SparkSession, root: str) -> DataFrame:
    pairs = comment_order_join(spark, root)
    kept = state.bloom_dedup(pairs, ["order_id", "ts_ms"], ["comment_offset", "order_offset"])
    return kept.select("order_id", "ts_ms", "user_id", "comment_txt")
