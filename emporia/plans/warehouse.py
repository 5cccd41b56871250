"""Jobs of the warehouse layers: staging, detail facts.

Raw change records become a staging layer routed by table, a quarantine of
unusable rows, and the trade and interaction facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import cdc, facts
from emporia.plans.common import changes, raw_changes, tables


def decode_change_records(spark: SparkSession, root: str) -> DataFrame:
    return cdc.decode_change_records(raw_changes(spark, root))


def quarantine_bad_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc.quarantine_bad_changes(raw_changes(spark, root))


def split_changes_by_table(spark: SparkSession, root: str) -> DataFrame:
    return cdc.split_changes_by_table(raw_changes(spark, root))


def order_detail_fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.order_detail_fact(changes(spark, root))


def order_cancel_fact(spark: SparkSession, root: str) -> DataFrame:
    ch = changes(spark, root)
    return facts.order_cancel_fact(ch, facts.order_detail_fact(ch))


def payment_success_fact(spark: SparkSession, root: str) -> DataFrame:
    ch = changes(spark, root)
    return facts.payment_success_fact(ch, facts.order_detail_fact(ch))


def order_refund_fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.order_refund_fact(changes(spark, root))


def refund_payment_fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.refund_payment_fact(changes(spark, root))


def comment_fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.comment_fact(changes(spark, root, staged=False), tables(spark, root).code_dict)


def comment_dict_lookup(spark: SparkSession, root: str) -> DataFrame:
    return facts.comment_dict_lookup(changes(spark, root, staged=False), tables(spark, root).code_dict)


def cart_add_fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.cart_add_fact(changes(spark, root, staged=False))


def order_detail_upsert_replay(spark: SparkSession, root: str) -> DataFrame:
    return facts.order_detail_current(changes(spark, root))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its milestones and amounts."""
    return facts.order_lifecycle(changes(spark, root))
