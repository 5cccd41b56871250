"""Detail facts of the trade and interaction domains.

Each fact is built from decoded change records (``emporia.operators.cdc``).
A fact's first column is its primary key; where an input key has several
records the one with the highest topic offset wins, which is what a keyed
upsert sink holding the last write per key would contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import as_int, as_long, line_amount, money
from emporia.functions.time import BUSINESS_TZ, format_ms
from emporia.operators.cdc import cdc_table, field, latest_by

SNAPSHOT = ("r",)


def _lines(changes: DataFrame, ops) -> DataFrame:
    return cdc_table(changes, "order_detail", ops).select(
        field("id").alias("id"),
        field("order_id").alias("order_id"),
        field("sku_id").alias("sku_id"),
        field("sku_name").alias("sku_name"),
        as_int(field("sku_num")).alias("sku_num"),
        field("order_price").alias("_order_price"),
        as_long(field("create_time")).alias("create_time"),
        money(field("split_total_amount")).alias("split_total_amount"),
        money(field("split_activity_amount")).alias("split_activity_amount"),
        money(field("split_coupon_amount")).alias("split_coupon_amount"),
        "ts_ms", "offset", "op",
    ).filter(F.col("id").isNotNull())


def _headers(changes: DataFrame, ops, where=None) -> DataFrame:
    return cdc_table(changes, "order_info", ops, where).select(
        field("id").alias("order_id"),
        field("user_id").alias("user_id"),
        field("province_id").alias("province_id"),
        field("order_status").alias("order_status"),
        field("consignee").alias("consignee"),
        money(field("total_amount")).alias("total_amount"),
        money(field("original_total_amount")).alias("original_total_amount"),
        as_long(field("create_time")).alias("create_time"),
        as_long(field("operate_time")).alias("operate_time"),
        "ts_ms", "offset", "op",
    ).filter(F.col("order_id").isNotNull())


def _activities(changes: DataFrame, ops) -> DataFrame:
    return cdc_table(changes, "order_detail_activity", ops).select(
        field("id").alias("row_id"),
        field("order_detail_id").alias("id"),
        field("activity_id").alias("activity_id"),
        field("activity_rule_id").alias("activity_rule_id"),
        "offset", "op",
    )


def _coupons(changes: DataFrame, ops) -> DataFrame:
    return cdc_table(changes, "order_detail_coupon", ops).select(
        field("id").alias("row_id"),
        field("order_detail_id").alias("id"),
        field("coupon_id").alias("coupon_id"),
        "offset", "op",
    )


FACT_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "province_id",
    "activity_id", "activity_rule_id", "coupon_id", "date_id", "create_time",
    "sku_num", "split_original_amount", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "ts_ms",
]


def join_order_lines(lines: DataFrame, headers: DataFrame, activities: DataFrame,
                     coupons: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Lines inner-join their header; activity and coupon rows left-join the line.

    Inputs are already one row per key.  Activity and coupon sides are keyed by
    line id, the same key as the lines, so those two joins reuse the lines'
    partitioning; only the header join shuffles on ``order_id``.
    """
    act = activities.select("id", "activity_id", "activity_rule_id")
    cou = coupons.select("id", "coupon_id")
    hdr = headers.select("order_id", "user_id", "province_id")
    joined = (lines
              .join(act, "id", "left")
              .join(cou, "id", "left")
              .join(hdr, "order_id", "inner"))
    return joined.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id",
        "activity_id", "activity_rule_id", "coupon_id",
        format_ms("create_time", "yyyy-MM-dd", tz).alias("date_id"),
        "create_time", "sku_num",
        line_amount("sku_num", "_order_price").alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount",
        "ts_ms",
    )


def order_detail_fact(changes: DataFrame, ops=SNAPSHOT, tz: str = BUSINESS_TZ) -> DataFrame:
    """The order-line fact: line, header, activity and coupon, one row per line id."""
    lines = latest_by(_lines(changes, ops), "id")
    headers = latest_by(_headers(changes, ops), "order_id")
    acts = latest_by(_activities(changes, ops).filter(F.col("id").isNotNull()), "id")
    cous = latest_by(_coupons(changes, ops).filter(F.col("id").isNotNull()), "id")
    return join_order_lines(lines, headers, acts, cous, tz)


def order_line_versions(changes: DataFrame, ops=SNAPSHOT, tz: str = BUSINESS_TZ) -> DataFrame:
    """Every joined line record before keying: repeated line records stay.

    This is the changelog an updating join emits; ``offset`` is the line
    record's, so a later stage can pick the version it needs.
    """
    lines = _lines(changes, ops)
    headers = latest_by(_headers(changes, ops), "order_id")
    acts = latest_by(_activities(changes, ops).filter(F.col("id").isNotNull()), "id")
    cous = latest_by(_coupons(changes, ops).filter(F.col("id").isNotNull()), "id")
    lines_o = lines.withColumnRenamed("offset", "line_offset")
    joined = join_order_lines(lines_o.withColumn("ts_ms", F.struct("ts_ms", "line_offset")),
                              headers, acts, cous, tz)
    return joined.select(*[c for c in joined.columns if c != "ts_ms"],
                         F.col("ts_ms.ts_ms").alias("ts_ms"),
                         F.col("ts_ms.line_offset").alias("offset"))


def _current_images(changes: DataFrame, table: str, key: str) -> DataFrame:
    """Each row id's last record of a table, keeping only rows not deleted."""
    rows = cdc_table(changes, table).withColumn("_key", field(key)).filter(F.col("_key").isNotNull())
    last = latest_by(rows.select("_key", "offset", "op", "ts_ms", "image"), "_key")
    return last.filter(F.col("op") != "d").drop("_key")


def order_detail_current(changes: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The order-line fact rebuilt from the current image of every source row.

    All ops count; a row whose last record is a delete is gone, so the result
    is what an upsert sink fed every change (deletes as tombstones) holds.
    """
    cur = {t: _current_images(changes, t, "id").withColumn("table_name", F.lit(t))
           for t in ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")}
    lines = latest_by(_lines(cur["order_detail"], None), "id")
    headers = latest_by(_headers(cur["order_info"], None), "order_id")
    acts = latest_by(_activities(cur["order_detail_activity"], None).filter(F.col("id").isNotNull()), "id")
    cous = latest_by(_coupons(cur["order_detail_coupon"], None).filter(F.col("id").isNotNull()), "id")
    fact = join_order_lines(lines, headers, acts, cous, tz)
    return fact.select("id", "order_id", "user_id", "sku_id", "province_id", "activity_id",
                       "coupon_id", "date_id", "sku_num", "split_original_amount",
                       "split_total_amount", "ts_ms")


def order_cancel_fact(changes: DataFrame, detail: DataFrame, strict: bool = False) -> DataFrame:
    """Lines of cancelled orders, with the header's operate time as cancel time.

    The default rule counts an unpaid snapshot (``r`` with ``1001``) or any
    ``1003`` record as a cancel; ``strict`` takes only ``1003``.
    """
    status = F.col("order_status")
    rule = (status == "1003") if strict else (((F.col("op") == "r") & (status == "1001")) | (status == "1003"))
    cancels = latest_by(_headers(changes, None).filter(rule), "order_id")
    c = cancels.select("order_id", F.col("operate_time").alias("cancel_time"),
                       F.col("ts_ms").alias("_cancel_ts"))
    joined = detail.drop("ts_ms").join(c, "order_id", "inner")
    cols = [("cancel_time" if x == "create_time" else x) for x in FACT_COLUMNS if x != "ts_ms"]
    return joined.select(*cols, F.col("_cancel_ts").alias("ts_ms"))


def payment_success_fact(changes: DataFrame, detail: DataFrame, ops=SNAPSHOT,
                         status: str = "1602") -> DataFrame:
    """Paid order lines: the latest successful payment of each order joined to its lines."""
    pays = cdc_table(changes, "payment_info", ops).select(
        field("order_id").alias("order_id"),
        field("payment_type").alias("payment_type_code"),
        field("payment_status").alias("payment_status"),
        as_long(field("callback_time")).alias("callback_time"),
        F.col("ts_ms").alias("_pay_ts"), "offset",
    ).filter((F.col("payment_status") == status) & F.col("order_id").isNotNull())
    pays = latest_by(pays, "order_id")
    joined = detail.join(pays.drop("offset", "payment_status"), "order_id", "inner")
    return joined.select(
        F.col("id").alias("order_detail_id"), "order_id", "user_id", "sku_id", "sku_name",
        "province_id", "activity_id", "activity_rule_id", "coupon_id", "payment_type_code",
        "callback_time", "sku_num", "split_original_amount", "split_activity_amount",
        "split_coupon_amount", F.col("split_total_amount").alias("split_payment_amount"),
        F.col("_pay_ts").alias("ts_ms"))


def order_refund_fact(changes: DataFrame, ops=SNAPSHOT, refunded: str = "1006",
                      tz: str = BUSINESS_TZ) -> DataFrame:
    """Refund requests with the province of their (refunded) order."""
    refunds = cdc_table(changes, "order_refund_info", ops).select(
        field("id").alias("id"), field("user_id").alias("user_id"),
        field("order_id").alias("order_id"), field("sku_id").alias("sku_id"),
        field("refund_type").alias("refund_type_code"),
        as_int(field("refund_num")).alias("refund_num"),
        money(field("refund_amount")).alias("refund_amount"),
        field("refund_reason_type").alias("refund_reason_type_code"),
        field("refund_reason_txt").alias("refund_reason_txt"),
        as_long(field("create_time")).alias("create_time"),
        "ts_ms", "offset",
    ).filter(F.col("id").isNotNull())
    refunds = latest_by(refunds, "id")
    orders = latest_by(_headers(changes, None).filter(F.col("order_status") == refunded)
                       .select("order_id", "province_id", "offset"), "order_id")
    joined = refunds.join(orders.drop("offset"), "order_id", "inner")
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id",
        format_ms("create_time", "yyyy-MM-dd", tz).alias("date_id"), "create_time",
        "refund_type_code", "refund_reason_type_code", "refund_reason_txt",
        "refund_num", "refund_amount", "ts_ms")


def refund_payment_fact(changes: DataFrame, paid: str = "1602", done: str = "0705",
                        refunded: str = "1006", tz: str = BUSINESS_TZ) -> DataFrame:
    """Completed refund payments with their refund request and refunded order."""
    pays = cdc_table(changes, "refund_payment").select(
        field("id").alias("id"), field("order_id").alias("order_id"),
        field("sku_id").alias("sku_id"), field("payment_type").alias("payment_type_code"),
        field("refund_status").alias("_status"),
        money(field("total_amount")).alias("refund_amount"),
        as_long(field("callback_time")).alias("callback_time"),
        "ts_ms", "offset",
    ).filter((F.col("_status") == paid) & F.col("id").isNotNull())
    pays = latest_by(pays.drop("_status"), "id")
    refunds = cdc_table(changes, "order_refund_info").select(
        field("order_id").alias("order_id"), field("sku_id").alias("sku_id"),
        field("user_id").alias("user_id"), as_int(field("refund_num")).alias("refund_num"),
        field("refund_status").alias("_status"), "offset",
    ).filter(F.col("_status") == done)
    refunds = latest_by(refunds.drop("_status"), ["order_id", "sku_id"])
    orders = latest_by(_headers(changes, None).filter(F.col("order_status") == refunded)
                       .select("order_id", "province_id", "offset"), "order_id")
    joined = (pays
              .join(refunds.drop("offset"), ["order_id", "sku_id"], "inner")
              .join(orders.drop("offset"), "order_id", "inner"))
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
        format_ms("callback_time", "yyyy-MM-dd", tz).alias("date_id"), "callback_time",
        "refund_num", "refund_amount", "ts_ms")


def _comments(changes: DataFrame, ops) -> DataFrame:
    return cdc_table(changes, "comment_info", ops).select(
        field("id").alias("id"), field("user_id").alias("user_id"),
        field("nick_name").alias("nick_name"), field("sku_id").alias("sku_id"),
        field("spu_id").alias("spu_id"), field("order_id").alias("order_id"),
        field("appraise").alias("appraise"), field("comment_txt").alias("comment_txt"),
        as_long(field("create_time")).alias("create_time"),
        F.col("source")["db"].alias("db") if "source" in changes.columns else F.lit(None).cast("string").alias("db"),
        "table_name",
        F.col("source")["server_id"].alias("server_id") if "source" in changes.columns else F.lit(None).cast("string").alias("server_id"),
        "op", "ts_ms", "offset",
    )


def comment_fact(changes: DataFrame, code_dict: DataFrame, ops=SNAPSHOT) -> DataFrame:
    """Comments with the name of their appraisal code; unknown codes drop out."""
    dic = code_dict.select(F.col("dic_code").alias("appraise"), F.col("dic_name").alias("appraise_name"))
    joined = _comments(changes, ops).filter(F.col("id").isNotNull()).join(dic, "appraise", "inner")
    keyed = latest_by(joined.select("id", "user_id", "sku_id", "appraise", "appraise_name",
                                    "comment_txt", "ts_ms", "offset"), "id")
    return keyed.drop("offset")


def comment_dict_lookup(changes: DataFrame, code_dict: DataFrame, miss: str = "N/A") -> DataFrame:
    """Every comment record flattened with source metadata and appraisal name."""
    dic = code_dict.select(F.col("dic_code").alias("appraise"), F.col("dic_name").alias("dic_name"))
    rows = _comments(changes, None).join(dic, "appraise", "left")
    return rows.select(
        "offset", "id", "user_id", "nick_name", "sku_id", "spu_id", "order_id", "appraise",
        "comment_txt", "create_time", "db", "table_name", "server_id", "op", "ts_ms",
        F.coalesce(F.col("dic_name"), F.lit(miss)).alias("dic_name"))


def cart_add_fact(changes: DataFrame) -> DataFrame:
    """Cart additions: snapshot rows add their quantity, updates add any increase."""
    rows = cdc_table(changes, "cart_info", ("r", "u")).select(
        "offset", "op", "ts_ms",
        F.col("after")["id"].alias("id"),
        F.col("after")["user_id"].alias("user_id"),
        F.col("after")["sku_id"].alias("sku_id"),
        as_int(F.col("after")["sku_num"]).alias("_new"),
        as_int(F.col("before")["sku_num"]).alias("_old"),
    )
    added = (F.when(F.col("op") == "r", F.col("_new"))
             .when(F.col("_new") > F.col("_old"), F.col("_new") - F.col("_old")))
    return (rows.withColumn("sku_num", added)
            .filter(F.col("sku_num").isNotNull())
            .select("offset", "id", "user_id", "sku_id", "sku_num", "ts_ms"))


# Order status codes and the milestone each one marks.
MILESTONES = {"1002": "paid_ms", "1004": "finished_ms", "1003": "cancelled_ms",
              "1005": "refund_pending_ms", "1006": "refunded_ms"}


def _settled(changes: DataFrame, table: str, status: str, out: str) -> DataFrame:
    """Successful amounts per order; each payment or refund counts once, as it is now."""
    rows = cdc_table(changes, table).select(
        field("id").alias("id"), field("order_id").alias("order_id"), field(status).alias("status"),
        money(field("total_amount")).alias("amount"), "op", "offset").filter(F.col("id").isNotNull())
    now = latest_by(rows, "id").filter((F.col("op") != "d") & (F.col("status") == "1602"))
    return now.groupBy("order_id").agg(F.sum("amount").alias(out))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One accumulating row per order: its milestones, and what was due, paid and refunded.

    A milestone is the earliest record with its status.  Orders whose last
    record is a delete are left out.
    """
    headers = _headers(changes, None)
    now = F.struct("op", "user_id", "province_id", "order_status", "create_time", "total_amount")
    orders = headers.groupBy("order_id").agg(
        F.max_by(now, "offset").alias("_now"),
        *[F.min(F.when((F.col("op") != "d") & (F.col("order_status") == code), F.col("ts_ms"))).alias(name)
          for code, name in MILESTONES.items()]).filter(F.col("_now.op") != "d")
    sums = {"paid_amount": _settled(changes, "payment_info", "payment_status", "paid_amount"),
            "refunded_amount": _settled(changes, "refund_payment", "refund_status", "refunded_amount")}
    for side in sums.values():
        orders = orders.join(side, "order_id", "left")
    return orders.select(
        "order_id", "_now.user_id", "_now.province_id", "_now.order_status", "_now.create_time", *MILESTONES.values(),
        "_now.total_amount", *[F.coalesce(F.col(s), F.lit(0)).cast("decimal(20,2)").alias(s) for s in sums])
