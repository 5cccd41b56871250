"""Alerts on orders that are still unpaid when their payment time runs out.

The clock is the arrival time of the newest record.  An order's state is its last
record and the first time it left the unpaid status; both merge in any order and
any number of times, so late and repeated records end in the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.money import as_long, money
from emporia.operators import cdc
from emporia.operators.cdc import field
from emporia.sources.sinks import merge_keyed, read_keyed, read_parts, write_part, write_upsert

UNPAID = "1001"
ALERT = ["order_id", "user_id", "total_amount", "create_time", "expire_time"]


def order_states(changes: DataFrame) -> DataFrame:
    """Of every order header record, what its order's state needs."""
    left = (F.col("op") != "d") & (field("order_status") != UNPAID)
    return cdc.cdc_table(changes, "order_info").select(
        field("id").alias("order_id"), "offset", "op", field("user_id").alias("user_id"), money(field("total_amount")).alias("total_amount"),
        as_long(field("create_time")).alias("create_time"), as_long(field("expire_time")).alias("expire_time"),
        F.when(left, F.col("ts_ms")).alias("settled_ms")).filter("order_id IS NOT NULL")


def merged_states(rows: DataFrame) -> DataFrame:
    """One state for each order."""
    last = F.struct(*[c for c in rows.columns if c not in ("order_id", "settled_ms")])
    return rows.groupBy("order_id").agg(F.max_by(last, "offset").alias("last"), F.min("settled_ms").alias("settled_ms")).select(
        "order_id", "last.*", "settled_ms").select(rows.columns)


def unpaid_orders(states: DataFrame, now: DataFrame) -> DataFrame:
    """The orders whose time ran out, unpaid, by the one ``now_ms``."""
    open_then = F.col("settled_ms").isNull() | (F.col("settled_ms") > F.col("expire_time"))
    return states.filter((F.col("op") != "d") & open_then).join(now, F.col("expire_time") <= F.col("now_ms")).select(ALERT)


def alert_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """One batch of the change topic: alerts to raise and to withdraw, as events of their own.

    Only the orders of the batch are written again; those that ran out of time
    since the last batch are found in the stored states.
    """
    spark = batch.sparkSession
    write_part(batch.agg(F.max(F.unix_millis("kafka_ts")).alias("now_ms")), f"{out}/clock", batch_id, "batch")
    merge_keyed(order_states(cdc.valid_changes(cdc.parse_changes(batch))), f"{out}/orders", ["order_id"], merged_states, batch_id)
    now = read_parts(spark, f"{out}/clock", "batch").filter(F.col("batch") <= batch_id).agg(F.max("now_ms").alias("now_ms"))
    due = unpaid_orders(read_keyed(spark, f"{out}/orders", batch_id), now)
    before = read_keyed(spark, f"{out}/alerts", batch_id - 1)
    known = before.select(ALERT) if before is not None else due.limit(0)
    # An alert whose order changed since is written again, but not raised again.
    changed = due.exceptAll(known).join(known.select("order_id", F.lit(True).alias("raised")), "order_id", "left").select(
        *ALERT, F.when(F.col("raised"), "change").otherwise("raise").alias("event"))
    withdrawn = known.join(due, "order_id", "left_anti").withColumn("event", F.lit("withdraw"))
    write_part(changed.unionByName(withdrawn), f"{out}/events", batch_id, "batch")
    events = read_parts(spark, f"{out}/events", "batch").filter(F.col("batch") == batch_id)
    write_upsert(events.withColumn("gone", F.col("event") == "withdraw"), f"{out}/alerts", "order_id", "batch", "gone", batch_id)
