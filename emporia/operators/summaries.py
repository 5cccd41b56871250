"""Windowed summaries of traffic, logins, carts and sales.

Windows are epoch-aligned tumbling windows on an epoch-millisecond time.
Every summary prints ``stt``, ``edt`` (``yyyy-MM-dd HH:mm:ss``) and
``cur_date`` (the start's date) in the business zone; an empty window emits
nothing.  Daily-first flags are computed as one ``min_by`` per key and day
rather than a sort of each key's rows, so a device or user with a large
share of the traffic adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.labels import age_band, age_years, category_group, price_level
from emporia.functions.time import BUSINESS_TZ, local_date, local_day_start, size_ms, window_labels
from emporia.operators import state
from emporia.operators.logs import page_filter
from emporia.operators.parsing import whole_number


def with_window(df: DataFrame, ts: str, size, out: str = "window_start") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` (epoch ms) of a tumbling window."""
    step = size_ms(size)
    t = F.col(ts)
    return (df.withColumn(out, t - F.pmod(t, F.lit(step)))
            .withColumn("window_end", F.col(out) + F.lit(step)))


def with_local_day_window(df: DataFrame, ts: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Adds the local calendar day holding ``ts`` as a window (epoch ms bounds)."""
    start = local_day_start(F.col(ts), tz)
    return (df.withColumn("window_start", start)
            .withColumn("window_end", local_day_start(start + F.lit(86_400_000 + 3_600_000 * 3), tz)))


def labelled(df: DataFrame, measures: list[str], keys: list[str] = (), tz: str = BUSINESS_TZ) -> DataFrame:
    """Final summary layout: window labels, then keys, then measures."""
    return df.select(*window_labels(F.col("window_start"), F.col("window_end"), tz), *keys, *measures)


def tumble(df: DataFrame, ts: str, size, keys=(), aggs=(), tz: str = BUSINESS_TZ) -> DataFrame:
    """A keyed (or, with no keys, global) tumbling-window aggregate in summary layout.

    ``ts`` is an epoch-ms event time (or a processing-time column made with
    ``F.unix_millis(F.current_timestamp())``); ``aggs`` are aggregate columns
    with aliases.  Rows without a time are left out; the result has
    ``stt, edt, cur_date``, the keys, then the aggregates.
    """
    keys = list(keys)
    aggs = list(aggs) or [F.count(F.lit(1)).alias("rows")]
    rows = with_window(df.filter(F.col(ts).isNotNull()), ts, size)
    out = rows.groupBy("window_start", "window_end", *keys).agg(*aggs)
    measures = [c for c in out.columns if c not in ("window_start", "window_end", *keys)]
    return labelled(out, measures, keys, tz)


TRAFFIC_GROUP = ["vc", "ch", "ar", "is_new"]


def traffic_window(pages: DataFrame, size="10 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Page views, sessions, daily unique devices and view time per channel group.

    Input: page records with lifted fields (``logs.with_page_fields``) and a
    numeric ``ts``.  Groups are ``(vc, ch, ar, is_new)``; nulls group too.
    """
    rows = with_window(pages.filter(F.col("ts").isNotNull()), "ts", size)
    firsts = state.daily_first(rows.select("mid", "ts", "offset", "window_start", "window_end", *TRAFFIC_GROUP),
                               "mid", "ts", ["ts", "offset"], tz)
    return traffic_counts(rows, firsts, tz)


def traffic_counts(rows: DataFrame, firsts: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The traffic summary of page records with their windows, given each device's first record of the day."""
    dims = TRAFFIC_GROUP
    views = rows.groupBy("window_start", "window_end", *dims).agg(
        F.count(F.lit(1)).alias("pv_ct"),
        F.count_if(F.col("last_page_id").isNull()).alias("sv_ct"),
        F.sum(F.coalesce(whole_number(F.col("during_time")), F.lit(0))).alias("dur_sum"),
        F.lit(0).cast("bigint").alias("uv_ct"))
    uniques = firsts.groupBy("window_start", "window_end", *dims).agg(
        F.lit(0).cast("bigint").alias("pv_ct"), F.lit(0).cast("bigint").alias("sv_ct"),
        F.lit(0).cast("bigint").alias("dur_sum"), F.count(F.lit(1)).alias("uv_ct"))
    merged = views.unionByName(uniques).groupBy("window_start", "window_end", *dims).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")])
    return labelled(merged, ["uv_ct", "sv_ct", "pv_ct", "dur_sum"], dims, tz)


def home_detail_uv_window(pages: DataFrame, size="10 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Devices making their first home and product-detail visit of the day."""
    rows = page_filter(pages, "home_detail").filter(F.col("ts").isNotNull())
    firsts = state.daily_first(rows.select("mid", "page_id", "ts", "offset"),
                               ["mid", "page_id"], "ts", ["ts", "offset"], tz)
    agg = with_window(firsts, "ts", size).groupBy("window_start", "window_end").agg(
        F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        F.count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct"))
    return labelled(agg, ["home_uv_ct", "good_detail_uv_ct"], tz=tz)


def keyword_window(tokens: DataFrame, size="5 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Search tokens counted per window of topic arrival time.

    Input: one row per token with ``keyword`` and ``arrival_ms``.
    """
    agg = with_window(tokens, "arrival_ms", size).groupBy("window_start", "window_end", "keyword").agg(
        F.count(F.lit(1)).alias("keyword_count"))
    return labelled(agg, ["keyword_count"], ["keyword"], tz)


def user_login_window(pages: DataFrame, size="10 seconds", gap_days: int = 8,
                      tz: str = BUSINESS_TZ) -> DataFrame:
    """Daily first logins (``uu_ct``) and returns after an idle gap (``back_ct``)."""
    rows = page_filter(pages, "login").filter(F.col("ts").isNotNull())
    firsts = state.daily_first(rows.select("uid", "ts", "offset"), "uid", "ts", ["ts", "offset"], tz)
    flagged = state.returning_user(firsts, "uid", "day", gap_days)
    agg = with_window(flagged, "ts", size).groupBy("window_start", "window_end").agg(
        F.sum("back").cast("bigint").alias("back_ct"), F.count(F.lit(1)).alias("uu_ct"))
    return labelled(agg.filter(F.col("uu_ct") > 0), ["back_ct", "uu_ct"], tz=tz)


def cart_add_uu_window(cart: DataFrame, size="2 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Users whose first cart addition of the day falls in each window."""
    timed = cart.filter(F.col("ts_ms").isNotNull())
    firsts = state.daily_first(timed.select("user_id", "ts_ms", "offset"), "user_id", "ts_ms",
                               ["ts_ms", "offset"], tz)
    agg = with_window(firsts, "ts_ms", size).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cart_add_uu_ct"))
    return labelled(agg, ["cart_add_uu_ct"], tz=tz)


def _province_agg(windowed: DataFrame, province: DataFrame, tz: str) -> DataFrame:
    agg = windowed.groupBy("window_start", "window_end", "province_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("split_total_amount").cast("decimal(20,2)").alias("order_amount"))
    names = province.select(F.col("id").cast("string").alias("province_id"),
                            F.col("name").alias("province_name"))
    # Aggregate first, then look up: the lookup sees one row per window and province.
    out = agg.join(names, "province_id", "left")
    return labelled(out, ["order_count", "order_amount"], ["province_id", "province_name"], tz)


def province_order_window(detail: DataFrame, province: DataFrame, size="10 seconds",
                          tz: str = BUSINESS_TZ) -> DataFrame:
    """Order amount and distinct orders per province and window, with its name."""
    rows = detail.select("order_id", "province_id", "split_total_amount", "ts_ms").filter(
        F.col("ts_ms").isNotNull())
    return _province_agg(with_window(rows, "ts_ms", size), province, tz)


def province_daily_sales(detail: DataFrame, province: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The province summary over local calendar days."""
    rows = detail.select("order_id", "province_id", "split_total_amount", "ts_ms").filter(
        F.col("ts_ms").isNotNull())
    return _province_agg(with_local_day_window(rows, "ts_ms", tz), province, tz)


SKU_AMOUNTS = [("split_original_amount", "original_amount"),
               ("split_activity_amount", "activity_reduce_amount"),
               ("split_coupon_amount", "coupon_reduce_amount"),
               ("split_total_amount", "order_amount")]

SKU_NAMES = ["sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name",
             "category1_id", "category1_name", "category2_id", "category2_name",
             "category3_id", "category3_name"]


def sku_order_window(detail: DataFrame, snowflake: DataFrame, size="10 seconds",
                     tz: str = BUSINESS_TZ) -> DataFrame:
    """Amounts per sku and window, then the sku's spu, brand and category names.

    ``snowflake`` is ``dimensions.sku_snowflake_ids``: one row per sku.  The
    sums are taken before the lookup, which then sees one row per sku and
    window.
    """
    rows = detail.filter(F.col("ts_ms").isNotNull())
    agg = with_window(rows, "ts_ms", size).groupBy("window_start", "window_end", "sku_id").agg(
        *[F.sum(src).cast("decimal(20,2)").alias(dst) for src, dst in SKU_AMOUNTS])
    out = agg.join(snowflake, "sku_id", "left")
    return labelled(out, [dst for _, dst in SKU_AMOUNTS], ["sku_id", *SKU_NAMES], tz)


def segment_sales(detail: DataFrame, labels: DataFrame, snowflake: DataFrame) -> DataFrame:
    """Sales by the buyer's age band and gender, product group and price level.

    Ages are those on the day of the order line.  Nulls form groups of their
    own: buyers without labels, without a birthday, or born after the order.
    """
    buyer = labels.select(F.col("uid").alias("user_id"), "gender", "birthday")
    lines = (detail.select("order_id", "user_id", "sku_id", "date_id", "split_total_amount")
             .join(buyer, "user_id", "left").join(snowflake.select("sku_id", "category1_name"), "sku_id", "left"))
    day = F.col("date_id").cast("date")
    age = F.when(F.col("birthday") <= day, age_years("birthday", day))
    return lines.groupBy(
        age_band(age).alias("age_band"), "gender", category_group("category1_name").alias("category_group"),
        price_level("split_total_amount", "vectors").alias("price_level")).agg(
        F.count(F.lit(1)).alias("line_ct"), F.count_distinct("order_id").alias("order_ct"),
        F.count_distinct("user_id").alias("buyer_ct"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))


NET_SALES_GROUP = ["cur_date", "province_id"]
NET_SALES = {"order_ct": "bigint", "order_amount": "decimal(20,2)", "cancelled_amount": "decimal(20,2)",
             "paid_amount": "decimal(24,2)", "refunded_amount": "decimal(24,2)"}


def _order_sales(orders: DataFrame, sign: int, tz: str) -> DataFrame:
    """What each order adds to its province and day, or takes from it."""
    amount = F.coalesce("total_amount", F.lit(0))
    values = {"order_ct": F.lit(1), "order_amount": amount, "cancelled_amount": F.when(F.col("cancelled_ms").isNotNull(), amount).otherwise(0),
              "paid_amount": F.col("paid_amount"), "refunded_amount": F.col("refunded_amount")}
    return orders.select("order_id", local_date(F.col("create_time"), tz).cast("string").alias("cur_date"), "province_id",
                         *[(v * sign).cast(NET_SALES[name]).alias(name) for name, v in values.items()])


def net_sales_corrections(old: DataFrame, new: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Old orders with their amounts negated, then the new ones; an order that did not change cancels itself out."""
    both = _order_sales(old, -1, tz).unionByName(_order_sales(new, 1, tz))
    return net_sales_sums(both, ["order_id", *NET_SALES_GROUP], [name for name in NET_SALES])


def net_sales_sums(rows: DataFrame, group: list[str] = NET_SALES_GROUP, any_of: list[str] = ("order_ct",)) -> DataFrame:
    """Sums per group; those without anything left in ``any_of`` disappear."""
    sums = rows.groupBy(*group).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in NET_SALES.items()])
    left = F.lit(False)
    for name in any_of:
        left = left | (F.col(name) != 0)
    return sums.filter(left)


def province_net_sales(groups: DataFrame, province: DataFrame) -> DataFrame:
    """The kept groups with the names of the provinces and what was earned."""
    names = province.select(F.col("id").cast("string").alias("province_id"), F.col("name").alias("province_name"))
    return groups.join(names, "province_id", "left").select(
        "cur_date", "province_id", "province_name", *NET_SALES,
        (F.col("paid_amount") - F.col("refunded_amount")).cast("decimal(24,2)").alias("net_amount"))
