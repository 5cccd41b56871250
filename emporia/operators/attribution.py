"""Which visit brought the buyer of an order to the app.

The last view before an order is found in two steps: among the views of the same
user and hour, and otherwise among the last views of the user's earlier hours.
So a user with very many views is never sorted in one piece, and no order is
paired with all views of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.logs import page_records

HOUR_MS = 3_600_000


def user_views(logs: DataFrame) -> DataFrame:
    """Page views of known users: when, and what an order can be credited to."""
    c, p = F.col("common"), F.col("page")
    searched = (p["last_page_id"] == "search") & (p["item_type"] == "keyword") & p["item"].isNotNull()
    at = [F.col("ts"), F.col("offset")]
    return page_records(logs).filter(F.col("ts").isNotNull() & (c["uid"] != "")).select(
        c["uid"].alias("user_id"), F.col("ts").alias("at"), "offset",
        F.struct(*at, c["ch"].alias("ch"), c["mid"].alias("mid"), c["sid"].alias("sid")).alias("view"),
        F.when(searched, F.struct(*at, p["item"].alias("item"))).alias("search"))


def order_attribution(orders: DataFrame, views: DataFrame, within_ms: int = 24 * HOUR_MS) -> DataFrame:
    """Every order with the last view and the last search of its buyer in the time up to its creation.

    A view at the very time of the order counts.  Orders without a user, a time
    or such a view keep their row.
    """
    known = orders.filter("user_id IS NOT NULL AND create_time IS NOT NULL")
    events = views.unionByName(known.select("user_id", F.col("create_time").alias("at"), "order_id"), allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("at") / HOUR_MS))
    # At equal times an order follows the views.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("order_id").isNotNull(), "offset").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    kinds = ("view", "search")
    hours = events.groupBy("user_id", "hour").agg(*[F.max(k).alias(k) for k in kinds]).select(
        "user_id", "hour", *[F.last(k, ignorenulls=True).over(earlier).alias(f"earlier_{k}") for k in kinds])
    found = events.select("order_id", "user_id", "hour", "at", *[F.last(k, ignorenulls=True).over(so_far).alias(k) for k in kinds]).filter(
        "order_id IS NOT NULL").join(hours, ["user_id", "hour"])
    last = {k: F.coalesce(k, f"earlier_{k}") for k in kinds}
    credited = found.select("order_id", *[F.when(c["ts"] >= F.col("at") - within_ms, c).alias(k) for k, c in last.items()])
    return orders.select("order_id", "user_id", "create_time", "total_amount").join(credited, "order_id", "left").select(
        "order_id", "user_id", "create_time", "total_amount", F.col("view.ts").alias("view_ms"), "view.ch", "view.mid", "view.sid",
        F.col("search.item").alias("search_item"))
