"""User profiling: demographic labels, behaviour profiles and age-band scores.

A score is ``weight(feature value, age band) x feature rate``, rounded half
up to three places.  Weights are data (``sources.weights.read_weights``),
joined as one row of six band weights per feature value, so every model is
a few left joins and column arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.labels import (BAND_SUFFIXES, WEIGHT_BANDS, age_band, age_years,
                                      birth_decade, epoch_day_to_date, price_level, zodiac_sign)
from emporia.functions.money import as_long, money
from emporia.functions.time import BUSINESS_TZ, format_ms, local_date, time_slot
from emporia.operators import state
from emporia.operators.cdc import cdc_table, field, latest_by
from emporia.operators.dimensions import category_hierarchy
from emporia.operators.joins import interval_join
from emporia.sources.staging import stage

SCORE = "decimal(6,3)"


# --- demographic labels ----------------------------------------------------------

def user_base_labels(changes: DataFrame, as_of: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per user: profile fields, age at ``as_of``, birth decade, zodiac sign.

    From ``user_info`` records other than deletes, the latest (highest
    offset) per uid.  A null gender becomes ``home``.
    """
    rows = cdc_table(changes, "user_info", ("r", "c", "u")).select(
        field("id").alias("uid"), field("name").alias("uname"),
        field("login_name").alias("login_name"), field("user_level").alias("user_level"),
        field("phone_num").alias("phone_num"), field("email").alias("email"),
        field("gender").alias("gender"), field("birthday").alias("_bd"), "ts_ms", "offset",
    ).filter(F.coalesce(F.col("uid"), F.lit("")) != "")
    last = latest_by(rows, "uid")
    bday = epoch_day_to_date(F.col("_bd").try_cast("int"))
    asof = F.lit(as_of).cast("date")
    return last.select(
        "uid", "uname", "login_name", "user_level", "phone_num", "email",
        F.coalesce(F.col("gender"), F.lit("home")).alias("gender"),
        bday.alias("birthday"), age_years(bday, asof).alias("age"),
        birth_decade(bday).alias("decade"), zodiac_sign(bday).alias("zodiac_sign"), "ts_ms")


def user_age_bands(labels: DataFrame) -> DataFrame:
    """Users per age band; an unknown age counts under a null band."""
    return labels.groupBy(age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("users"))


def body_records(changes: DataFrame) -> DataFrame:
    """Height and weight records of users, as text."""
    return cdc_table(changes, "user_info_sup_msg").select(
        field("uid").alias("uid"), "ts_ms", F.col("offset").alias("body_offset"),
        *[field(c).alias(c) for c in ("height", "unit_height", "weight", "unit_weight")],
        as_long(field("create_ts")).alias("create_ts"))


def user_body_labels(labels: DataFrame, body: DataFrame, bound_ms: int = 300_000) -> DataFrame:
    """Labels paired with every body record of the user within ``bound_ms``."""
    lab = labels.select("uid", "ts_ms", "age", "gender")
    b = body.select(F.col("uid").alias("_buid"), F.col("ts_ms").alias("_bts"), "body_offset",
                    "height", "unit_height", "weight", "unit_weight")
    j = interval_join(lab, b, "uid", "_buid", "ts_ms", "_bts", -bound_ms, bound_ms)
    return j.select("uid", "ts_ms", "body_offset", "age", "gender",
                    "height", "unit_height", "weight", "unit_weight")


# --- behaviour profile -----------------------------------------------------------

PROFILE_FIELDS = ["os", "ch", "md", "ba", "search_item"]


def behaviour_event_dedup(events: DataFrame) -> DataFrame:
    """One row per distinct behaviour event; map order is ignored; lowest offset stays."""
    d = state.distinct_events(events, ["uid", "ts", "os", "device", "search_item"], ["device"])
    return d.select("offset", "uid", "ts", "os", "search_item")


def user_behaviour_profile(events: DataFrame, bucket_ms: int = 3_600_000, staged: bool = True,
                           next_ts: bool = False) -> DataFrame:
    """Running per-user page count and sorted distinct device values and searches.

    For each distinct event, in ``(ts, offset)`` order per uid: ``pv`` counts
    the uid's events so far and each of ``os, ch, md, ba, search_item`` is
    the code-point-sorted, comma-joined set of its values so far.

    A field's text changes only where one of its values is seen for the
    first time.  So the sorted text is built once per first sighting (a
    window over the user's distinct values of that field), and every event
    takes the latest text at or before it.  That lookup runs per user and
    time bucket of ``bucket_ms``: a bucket starts from the texts and count
    its user had at the end of the previous buckets (a window over the
    user's short bucket list), and only the rows of one bucket are sorted
    together.  The anonymous profile, often a large share of all rows,
    therefore spreads over as many tasks as it has buckets, and no row
    carries more than its own texts.

    ``next_ts`` adds the time of the user's next event, null at the end of a
    bucket.
    """
    ev = state.distinct_events(events.select("offset", "uid", "ts", "device", "search_item"),
                               ["uid", "ts", "device", "search_item"], ["device"])
    ev = ev.select("offset", "uid", "ts", *[F.col("device")[f].alias(f) for f in PROFILE_FIELDS[:4]],
                   "search_item", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint").alias("_b")
                   ).filter(F.col("uid").isNotNull() & F.col("ts").isNotNull())
    if staged:
        # Three branches below read the distinct events: write them once.
        ev = stage(ev, "profile-events")
    # The position (ts, offset) as one number: a hash aggregation keeps the least
    # number of a group, while structs would need all rows sorted.
    step = F.lit(Decimal(10**19))
    pos = F.col("ts").cast("decimal(19,0)") * step + F.col("offset")

    # First sighting of every (uid, field, value), then the field's text after it.
    sightings = (ev.select("uid", pos.alias("_p"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PROFILE_FIELDS])).alias("_fv"))
        .filter(F.col("_fv.value").isNotNull())
        .groupBy("uid", "_fv.field", "_fv.value").agg(F.min("_p").alias("_p"))
        .withColumn("ts", F.round(F.col("_p") / step).cast("bigint"))
        .withColumn("offset", (F.col("_p") - F.col("ts") * step).cast("bigint")))
    so_far = Window.partitionBy("uid", "field").orderBy("ts", "offset").rowsBetween(Window.unboundedPreceding, 0)
    versions = sightings.drop("_p").select(
        "uid", "field", "ts", "offset", F.floor(F.col("ts") / F.lit(bucket_ms)).cast("bigint").alias("_b"),
        F.array_join(F.array_sort(F.collect_list("value").over(so_far)), ",").alias("_text"))
    if staged:
        # Two branches below read the texts: write them once.
        versions = stage(versions, "profile-texts")

    # Per bucket: events before it, and each field's text at its start.
    counts = ev.groupBy("uid", "_b").agg(F.count(F.lit(1)).alias("_n"))
    ends = versions.groupBy("uid", "_b").agg(*[
        F.max_by(F.when(F.col("field") == f, F.col("_text")),
                 F.when(F.col("field") == f, F.struct("ts", "offset"))).alias(f"_end_{f}") for f in PROFILE_FIELDS])
    earlier = Window.partitionBy("uid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    nowhere = F.lit(None).cast("bigint")
    starts = counts.join(ends, ["uid", "_b"], "left").select(
        "uid", "_b", nowhere.alias("ts"), nowhere.alias("offset"), F.lit(0).alias("_ev"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
        *[F.last(f"_end_{f}", ignorenulls=True).over(earlier).alias(f"_t_{f}") for f in PROFILE_FIELDS])

    # Inside a bucket: its start, then events and first sightings in position
    # order; a sighting sorts before the event it comes from.
    rows = ev.select("uid", "_b", "ts", "offset", F.lit(1).alias("_ev"), F.lit(1).cast("bigint").alias("_n"),
                     *[F.lit(None).cast("string").alias(f"_t_{f}") for f in PROFILE_FIELDS])
    marks = versions.select("uid", "_b", "ts", "offset", F.lit(0).alias("_ev"), F.lit(0).cast("bigint").alias("_n"),
                            *[F.when(F.col("field") == f, F.col("_text")).alias(f"_t_{f}") for f in PROFILE_FIELDS])
    place = Window.partitionBy("uid", "_b").orderBy("ts", "offset", "_ev")
    run = place.rowsBetween(Window.unboundedPreceding, 0)
    walked = rows.unionByName(marks).unionByName(starts).select(
        "uid", "ts", "_ev", F.sum("_n").over(run).alias("pv"),
        *[F.coalesce(F.last(f"_t_{f}", ignorenulls=True).over(run), F.lit("")).alias(f) for f in PROFILE_FIELDS],
        *([F.lead("ts").over(place).alias("next_ts")] if next_ts else []))
    return walked.filter(F.col("_ev") == 1).drop("_ev")


def profile_last_per_window(profile: DataFrame, size_ms: int = 120_000) -> DataFrame:
    """Each user's last profile row (greatest ts, then pv) per tumbling window.

    Where ``profile`` has ``next_ts``, rows that another one follows in the same
    window are left out first, so only few rows with their texts are sorted.
    """
    if "next_ts" in profile.columns:
        start, following = (F.col(c) - F.pmod(F.col(c), F.lit(size_ms)) for c in ("ts", "next_ts"))
        profile = profile.filter(~start.eqNullSafe(following)).drop("next_ts")
    last = state.last_per_window(profile, "uid", "ts", size_ms, ["ts", "pv"])
    return last.select("uid", "window_start", "ts", "pv", "os", "ch", "md", "ba", "search_item")


# --- weights and scores ---------------------------------------------------------

def band_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{s}" for s in BAND_SUFFIXES]


def weight_rows(weights: DataFrame, model: str, feature: str, key: str = "value") -> DataFrame:
    """One row per value of a feature: ``key`` and the six band weights ``w_<band>``."""
    w = weights.filter((F.col("model") == model) & (F.col("feature") == feature))
    return w.groupBy(F.col("value").alias(key)).agg(*[
        F.max(F.when(F.col("band") == b, F.col("weight"))).alias(f"w_{s}")
        for b, s in zip(WEIGHT_BANDS, BAND_SUFFIXES)])


def score(weight: Column, rate: float) -> Column:
    """Weight times rate, rounded half up to three places."""
    return F.round(weight * F.lit(rate).cast("decimal(4,2)"), 3).cast(SCORE)


def attach_weights(df: DataFrame, weights: DataFrame, model: str, feature: str, value: Column,
                   prefix: str, rate: float | None, default: str | None = None) -> DataFrame:
    """Adds six ``<prefix>_<band>`` scores of a feature value (``rate=None``: raw weights).

    An unlisted value takes the ``default`` row if given, else no score; a
    null value never scores.  Both lookups are equi-joins on the value.
    """
    w = weight_rows(weights, model, feature, "_wv")
    tmp = df.withColumn("_fv", value)
    if default is not None:
        listed = w.select(F.col("_wv").alias("_lv"), F.lit(True).alias("_hit"))
        tmp = tmp.join(listed, tmp["_fv"] == listed["_lv"], "left")
        tmp = tmp.withColumn("_fv", F.when(F.col("_hit"), F.col("_fv"))
                             .when(F.col("_fv").isNotNull(), F.lit(default))).drop("_lv", "_hit")
    out = tmp.join(w, tmp["_fv"] == w["_wv"], "left")
    for s in BAND_SUFFIXES:
        wcol = F.col(f"w_{s}")
        out = out.withColumn(f"{prefix}_{s}", wcol if rate is None else score(wcol, rate))
    return out.drop("_fv", "_wv", *[f"w_{s}" for s in BAND_SUFFIXES])


def search_class_of(df: DataFrame, term: Column, category: DataFrame, class_map: DataFrame,
                    via_level1: bool = True, out: str = "search_class") -> DataFrame:
    """Adds the search class of a term.

    With ``via_level1`` a term equal to a level-3 category name is first
    replaced by its level-1 name (the lowest level-3 id wins for repeated
    names); the class is that name's first entry (lowest id) in the map.
    """
    cmap = state.first_per_key(class_map.select("category_name", "id", "search_category"),
                               "category_name", "id").select(
        F.col("category_name").alias("_cn"), F.col("search_category").alias(out))
    tmp = df.withColumn("_term", term)
    if via_level1:
        h = state.first_per_key(category_hierarchy(category).select("b3name", "id", "b1name"),
                                "b3name", "id").select(F.col("b3name").alias("_term"), F.col("b1name").alias("_l1"))
        tmp = tmp.join(h, "_term", "left")
        return tmp.join(cmap, F.col("_l1") == F.col("_cn"), "left").drop("_term", "_l1", "_cn")
    return tmp.join(cmap, F.col("_term") == F.col("_cn"), "left").drop("_term", "_cn")


def device_search_scores(profiles: DataFrame, weights: DataFrame, category: DataFrame,
                         class_map: DataFrame, model: str = "device_search") -> DataFrame:
    """Six OS scores (rate 0.1) and six search-class scores (rate 0.15) per profile row."""
    df = profiles.withColumn("judge_os", F.substring_index(F.col("os"), ",", 1))
    df = search_class_of(df, F.col("search_item"), category, class_map)
    df = attach_weights(df, weights, model, "os", F.col("judge_os"), "device", 0.1)
    df = attach_weights(df, weights, model, "search_class", F.col("search_class"), "search", 0.15)
    zero = F.lit(0).cast(SCORE)
    searches = [F.when(F.col("search_class").isNull(), zero).otherwise(F.col(c)).alias(c)
                for c in band_columns("search")]
    return df.select("uid", "window_start", "judge_os", "search_class",
                     *band_columns("device"), *searches)


def best_band(totals: list[Column]) -> tuple[Column, Column]:
    """Band label and value of the greatest of six band totals; the youngest wins ties."""
    arr = F.array(*[F.coalesce(t, F.lit(0)) for t in totals])
    top = F.array_max(arr)
    idx = F.array_position(arr, top)
    labels = F.array(*[F.lit(b) for b in WEIGHT_BANDS])
    return F.element_at(labels, idx.cast("int")), top


def best_age_band(scores: DataFrame) -> DataFrame:
    """Per scored profile row, the band with the greatest device + search total."""
    totals = [(F.coalesce(F.col(f"device_{s}"), F.lit(0)) + F.coalesce(F.col(f"search_{s}"), F.lit(0)))
              .cast("decimal(7,3)") for s in BAND_SUFFIXES]
    level, top = best_band(totals)
    return scores.select("uid", "window_start", level.alias("age_level"),
                         top.cast("decimal(7,3)").alias("best_total"))


def age_band_check(best: DataFrame, labels: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """How often each inferred age band goes with each true one, to judge the scoring weights.

    A user counts once, with the newest inferred band and the age on that day;
    ``share`` is the part of all users of the true band.
    """
    newest = latest_by(best.select("uid", "window_start", "age_level"), "uid", "window_start")
    day = local_date(F.col("window_start"), tz)
    band = age_band(age_years("birthday", day))
    pairs = newest.join(labels.select("uid", "birthday"), "uid").filter(F.col("birthday") <= day).select(
        F.when(band == "50+", WEIGHT_BANDS[-1]).otherwise(band).alias("true_band"), F.col("age_level").alias("inferred_band"))
    counts = pairs.groupBy("true_band", "inferred_band").agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("true_band")))


# --- orders ------------------------------------------------------------------------

def order_headers(changes: DataFrame, ops=("r", "c"), tz: str = BUSINESS_TZ) -> DataFrame:
    """Typed order-header records with the time slot of their creation."""
    return cdc_table(changes, "order_info", ops).select(
        "offset", field("id").alias("order_id"), field("user_id").alias("uid"),
        field("province_id").alias("province_id"), field("order_status").alias("order_status"),
        field("consignee").alias("consignee"),
        money(field("total_amount")).alias("total_amount"),
        money(field("original_total_amount")).alias("original_total_amount"),
        as_long(field("create_time")).alias("create_time"), "ts_ms",
    ).filter(F.coalesce(F.col("order_id"), F.lit("")) != "").withColumn(
        "pay_time_slot", time_slot(F.col("create_time"), tz))


def order_lines(changes: DataFrame, ops=("r", "c")) -> DataFrame:
    """Typed order-line records."""
    return cdc_table(changes, "order_detail", ops).select(
        "offset", field("id").alias("detail_id"), field("order_id").alias("order_id"),
        field("sku_id").alias("sku_id"), field("sku_num").try_cast("int").alias("sku_num"),
        money(field("order_price")).alias("order_price"),
        money(field("split_total_amount")).alias("split_total_amount"),
        money(field("split_activity_amount")).alias("split_activity_amount"),
        money(field("split_coupon_amount")).alias("split_coupon_amount"),
        as_long(field("create_time")).alias("create_time"), "ts_ms",
    ).filter(F.col("detail_id").isNotNull())


def order_header_line_join(headers: DataFrame, lines: DataFrame, bound_ms: int = 120_000) -> DataFrame:
    """Header and line records of the same order whose change times differ by at most ``bound_ms``."""
    h = headers.select(F.col("offset").alias("header_offset"), "order_id", "uid", "total_amount",
                       "original_total_amount", F.col("create_time").alias("order_create_time"),
                       "pay_time_slot", "ts_ms")
    ln = lines.select(F.col("offset").alias("line_offset"), F.col("order_id").alias("_loid"),
                      "detail_id", "sku_id", "sku_num", "split_total_amount", "split_coupon_amount",
                      F.col("create_time").alias("line_create_time"), F.col("ts_ms").alias("line_ts_ms"))
    j = interval_join(h, ln, "order_id", "_loid", "ts_ms", "line_ts_ms", -bound_ms, bound_ms)
    return j.drop("_loid")


def order_time_price_labels(headers: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per order (latest record): local date-time, time slot and price level."""
    last = latest_by(headers.select("order_id", "uid", "create_time", "total_amount", "offset"), "order_id")
    return last.select("order_id", F.col("uid").alias("user_id"),
                       format_ms(F.col("create_time"), "yyyy-MM-dd HH:mm:ss", tz).alias("date_time"),
                       time_slot(F.col("create_time"), tz).alias("time_slot"), "total_amount",
                       price_level(F.col("total_amount"), "default").alias("price_level"))


def first_order_per_user(detail: DataFrame) -> DataFrame:
    """Each user's first order line by creation time, smallest line id on ties."""
    rows = detail.select("user_id", "id", "order_id", "sku_id", "create_time", "split_total_amount",
                         F.col("id").try_cast("bigint").alias("_idn")).filter(F.col("user_id").isNotNull())
    first = state.first_per_key(rows, "user_id", ["create_time", "_idn", "id"])
    return first.drop("_idn")


def newer_only_order_changes(changes: DataFrame) -> DataFrame:
    """Order-header records newer (by change time) than every earlier record of the order."""
    rows = cdc_table(changes, "order_info").select(
        "offset", field("id").alias("order_id"), field("order_status").alias("order_status"), "ts_ms"
    ).filter(F.col("order_id").isNotNull())
    return state.newer_only(rows, "order_id", "ts_ms", "offset")


def spu_brand_category(sku: DataFrame, spu: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Per sku: brand and level-1 category taken from its spu (misses give nulls)."""
    h = category_hierarchy(category).select(F.col("id").alias("_c3"), "b1name")
    s = sku.select(F.col("id").cast("string").alias("sku_id"), F.col("spu_id").alias("_spu"))
    p = spu.select(F.col("id").alias("_spu"), F.col("tm_id").alias("_tm"), F.col("category3_id").alias("_c3"))
    b = brand.select(F.col("id").alias("_tm"), F.trim(F.col("tm_name")).alias("tname"))
    return (s.join(p, "_spu", "left").join(b, "_tm", "left").join(h, "_c3", "left")
            .select("sku_id", F.col("_c3").cast("string").alias("c3id"), "tname",
                    F.col("b1name").alias("b1_name")))


def sku_brand_category(sku: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Per sku: its own brand name (trimmed) and level-1 category name."""
    h = category_hierarchy(category).select(F.col("id").alias("_c3"), "b1name")
    b = brand.select(F.col("id").alias("_tm"), F.trim(F.col("tm_name")).alias("tm_name"))
    s = sku.select(F.col("id").cast("string").alias("sku_id"), F.col("tm_id").alias("_tm"),
                   F.col("category3_id").alias("_c3"))
    return (s.join(b, "_tm", "left").join(h, "_c3", "left")
            .select("sku_id", "tm_name", F.col("b1name").alias("category1_name")))


def order_line_scores(pairs: DataFrame, product: DataFrame, weights: DataFrame,
                      model: str = "orders") -> DataFrame:
    """24 band scores per newer line-and-header pair.

    Time slot of the order (rate 0.1), price level of the order total under
    the order model's bounds (0.15), brand (0.2) and level-1 category (0.3)
    of the line's spu.  An unlisted brand or category takes the ``default``
    weights; a missing one gets no score.  A line counts only when its
    record is newer than every earlier record of the same line.
    """
    newer = state.newer_only(pairs, "detail_id", "line_ts_ms", ["line_offset", "header_offset"])
    df = newer.join(product.select("sku_id", "tname", "b1_name"), "sku_id", "left")
    df = df.withColumn("price_level", price_level(F.col("total_amount"), "orders"))
    df = attach_weights(df, weights, model, "time_slot", F.col("pay_time_slot"), "time", 0.1)
    df = attach_weights(df, weights, model, "price_level", F.col("price_level"), "amount", 0.15)
    df = attach_weights(df, weights, model, "brand", F.col("tname"), "brand", 0.2, default="default")
    df = attach_weights(df, weights, model, "category1", F.col("b1_name"), "category", 0.3, default="default")
    return df.select("order_id", "detail_id", "uid", "sku_id", F.col("line_ts_ms").alias("ts_ms"),
                     "header_offset", "line_offset", "pay_time_slot", "price_level", "tname", "b1_name",
                     *band_columns("time"), *band_columns("amount"), *band_columns("brand"),
                     *band_columns("category"))


# --- declared band (age regrade) --------------------------------------------------

def declared_band(age: Column) -> Column:
    """The weight band of an age, or null when under 18 or unknown."""
    return (F.when(age.isNull() | (age < 18), F.lit(None).cast("string"))
            .when(age <= 24, WEIGHT_BANDS[0]).when(age <= 29, WEIGHT_BANDS[1])
            .when(age <= 34, WEIGHT_BANDS[2]).when(age <= 39, WEIGHT_BANDS[3])
            .when(age <= 49, WEIGHT_BANDS[4]).otherwise(WEIGHT_BANDS[5]))


def nearest_search(lines: DataFrame, logs: DataFrame, bound_ms: int = 3_600_000) -> DataFrame:
    """For each line, the user's keyword search nearest in time within ``bound_ms``.

    Adds ``keyword`` and ``search_os`` (first word of the device OS); lines
    without a search nearby keep nulls.
    """
    s = logs.filter(F.col("search_item").isNotNull() & (F.col("uid") != "-1")).select(
        F.col("uid").alias("_suid"), F.col("ts").alias("_sts"), F.col("offset").alias("_soff"),
        F.col("search_item").alias("keyword"), F.col("os").alias("search_os"))
    cand = interval_join(lines.select("detail_id", "uid", "line_ts_ms"), s, "uid", "_suid",
                         "line_ts_ms", "_sts", -bound_ms, bound_ms)
    best = cand.groupBy("detail_id").agg(F.min_by(
        F.struct("keyword", "search_os"),
        F.struct(F.abs(F.col("_sts") - F.col("line_ts_ms")), F.col("_soff"))).alias("_s"))
    return lines.join(best, "detail_id", "left").select(
        *lines.columns, F.col("_s.keyword").alias("keyword"), F.col("_s.search_os").alias("search_os"))


DECLARED_FEATURES = [("category", "category1", "category1_name", 0.3),
                     ("brand", "brand", "tm_name", 0.2),
                     ("price", "price_level", "price_level", 0.15),
                     ("time", "time_slot", "time_slot", 0.1),
                     ("search", "search_class", "search_class", 0.15),
                     ("os", "os", "search_os", 0.1)]


def declared_band_scores(lines: DataFrame, labels: DataFrame, product: DataFrame, weights: DataFrame,
                         category: DataFrame, class_map: DataFrame, model: str = "declared",
                         tz: str = BUSINESS_TZ) -> DataFrame:
    """Six feature scores of each order line for the buyer's declared age band.

    ``lines`` are header-line pairs with the nearest search attached
    (:func:`nearest_search`).  The band comes from the buyer's age; features
    are the sku's level-1 category (rate 0.3) and brand (0.2), the order's
    price level (0.15), the line's time slot (0.1), the search class of the
    nearby search term (0.15) and its OS (0.1).  Unlisted values get no
    score; an unknown band gives only ``category_score = -1``.
    """
    df = (lines.join(labels.select("uid", "age"), "uid", "left")
          .join(product.select("sku_id", "tm_name", "category1_name"), "sku_id", "left"))
    df = df.withColumn("band", declared_band(F.col("age")))
    df = df.withColumn("price_level", price_level(F.col("original_total_amount"), "default"))
    df = df.withColumn("time_slot", time_slot(F.col("line_create_time"), tz))
    df = search_class_of(df, F.col("keyword"), category, class_map, via_level1=False)
    w = weights.filter(F.col("model") == model).select(
        "feature", F.col("value").alias("_v"), F.col("band").alias("_band"), "weight")
    for name, feature, col, rate in DECLARED_FEATURES:
        wf = w.filter(F.col("feature") == feature).drop("feature").withColumnRenamed("weight", f"_w_{name}")
        df = df.join(wf, (F.col(col) == F.col("_v")) & (F.col("band") == F.col("_band")), "left").drop("_v", "_band")
        sc = score(F.col(f"_w_{name}"), rate)
        if name == "category":
            sc = F.when(F.col("band").isNull(), F.lit(-1).cast(SCORE)).otherwise(sc)
        else:
            sc = F.when(F.col("band").isNull(), F.lit(None).cast(SCORE)).otherwise(sc)
        df = df.withColumn(f"{name}_score", sc).drop(f"_w_{name}")
    return df.select("order_id", "detail_id", "uid", "age", "band", "category1_name", "tm_name",
                     "price_level", "time_slot", "search_class", "search_os",
                     *[f"{n}_score" for n, *_ in DECLARED_FEATURES])


# Total score thresholds of the relabelled band, highest first.
REGRADE_THRESHOLDS = [(0.75, "18-24"), (0.69, "25-29"), (0.585, "30-34"),
                      (0.47, "35-39"), (0.365, "40-49"), (0.26, "50+")]


def regrade_age_band(scores: DataFrame) -> DataFrame:
    """Totals the declared-band scores and relabels the band by fixed thresholds."""
    total = sum(F.coalesce(F.col(f"{n}_score"), F.lit(0)) for n, *_ in DECLARED_FEATURES)
    expr = None
    for bound, label in REGRADE_THRESHOLDS:
        cond = F.col("total_score") >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return (scores.withColumn("total_score", total.cast("decimal(7,3)"))
            .withColumn("new_band", expr))


# --- band totals and vectors --------------------------------------------------------

def order_band_totals(detail: DataFrame, product: DataFrame, weights: DataFrame, category: DataFrame,
                      class_map: DataFrame, model: str = "orders") -> DataFrame:
    """Per order line and band: price (0.15) + brand (0.2) + search class (0.3).

    Brand and class come from the line's sku (class of its level-1
    category); an unlisted brand uses the default weights, each band its
    own price score.
    """
    df = detail.join(product.select("sku_id", "tm_name", "category1_name"), "sku_id", "left")
    df = df.withColumn("price_level", price_level(F.col("split_total_amount"), "totals"))
    df = search_class_of(df, F.col("category1_name"), category, class_map, via_level1=False)
    df = attach_weights(df, weights, model, "price_level", F.col("price_level"), "p", 0.15)
    df = attach_weights(df, weights, model, "brand", F.col("tm_name"), "b", 0.2, default="default")
    df = attach_weights(df, weights, model, "search_class", F.col("search_class"), "c", 0.3)
    totals = [(F.coalesce(F.col(f"p_{s}"), F.lit(0)) + F.coalesce(F.col(f"b_{s}"), F.lit(0))
               + F.coalesce(F.col(f"c_{s}"), F.lit(0))).cast("decimal(7,3)").alias(f"total_{s}")
              for s in BAND_SUFFIXES]
    return df.select("id", "order_id", "user_id", "sku_id", "price_level", "tm_name", "search_class", *totals)


def weight_vector(df: DataFrame, weights: DataFrame, model: str, feature: str, value: Column,
                  out: str, default: str | None = None) -> DataFrame:
    """Adds an unscaled six-band weight vector (array, youngest band first; null if unlisted)."""
    tmp = attach_weights(df, weights, model, feature, value, "_vec", None, default)
    cols = [F.col(f"_vec_{s}") for s in BAND_SUFFIXES]
    vec = F.when(F.coalesce(*cols).isNull(), F.lit(None)).otherwise(F.array(*cols))
    return tmp.withColumn(out, vec).drop(*[f"_vec_{s}" for s in BAND_SUFFIXES])


def order_profile_vectors(first_orders: DataFrame, labels: DataFrame, body: DataFrame,
                          product: DataFrame, weights: DataFrame, model: str = "orders",
                          body_bound_ms: int = 50 * 86_400_000, size_ms: int = 120_000,
                          tz: str = BUSINESS_TZ) -> DataFrame:
    """Each user's first order line with body measures, labels and weight vectors.

    Body records within ``body_bound_ms`` of the order pair with it, and
    users without one keep their row; vectors
    are unscaled weights of the time slot, price level (of the line amount),
    level-1 category and brand (unlisted ones use the default row).  Each
    user's last row per ``size_ms`` window is kept.
    """
    b = body.select(F.col("uid").alias("_buid"), F.col("ts_ms").alias("_bts"), "body_offset",
                    "height", "unit_height", "weight", "unit_weight")
    fo = first_orders.withColumnRenamed("user_id", "uid")
    j = interval_join(fo, b, "uid", "_buid", "create_time", "_bts", -body_bound_ms, body_bound_ms, "left")
    j = j.join(labels.select("uid", "birthday", "age", "decade", "zodiac_sign", "gender"), "uid", "left")
    j = j.join(product.select("sku_id", "tm_name", "category1_name"), "sku_id", "left")
    j = j.withColumn("time_slot", time_slot(F.col("create_time"), tz))
    j = j.withColumn("price_level", price_level(F.col("split_total_amount"), "vectors"))
    j = weight_vector(j, weights, model, "time_slot", F.col("time_slot"), "time_code")
    j = weight_vector(j, weights, model, "price_level", F.col("price_level"), "price_code")
    j = weight_vector(j, weights, model, "category1", F.col("category1_name"), "c1_code", "default")
    j = weight_vector(j, weights, model, "brand", F.col("tm_name"), "tm_code", "default")
    rows = j.select("uid", "id", "order_id", "sku_id", "create_time", "split_total_amount", "body_offset",
                    "height", "unit_height", "weight", "unit_weight", "birthday", "age", "decade",
                    "zodiac_sign", "gender", "time_slot", "price_level", "category1_name", "tm_name",
                    "time_code", "price_code", "c1_code", "tm_code", F.coalesce("_bts", "create_time").alias("ts_ms"))
    last = state.last_per_window(rows, "uid", "ts_ms", size_ms, ["ts_ms", "body_offset"])
    return last


# --- label merge ---------------------------------------------------------------------

def user_age_band_merge(behaviour: DataFrame, order_scores: DataFrame, labels: DataFrame,
                        bound_ms: int = 86_400_000, grain_ms: int = 60_000) -> DataFrame:
    """Per behaviour window: add the user's order scores of the surrounding day, pick a band.

    Order scores are first summed per user and ``grain_ms`` slot (with a
    line count), so a heavy buyer contributes at most one row per slot to
    the interval join; each behaviour row then averages the order totals of
    slots starting within ``bound_ms``.  The band total is device + search
    + mean order total; the best band wins, youngest first on ties.  The
    user's labels are attached where their record lies within ``bound_ms`` too.
    """
    parts = ("time", "amount", "brand", "category")
    per_line = order_scores.select(
        "uid", "ts_ms", *[sum(F.coalesce(F.col(f"{p}_{s}"), F.lit(0)) for p in parts).alias(f"o_{s}")
                          for s in BAND_SUFFIXES])
    slots = (per_line.withColumn("_slot", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(grain_ms)))
             .groupBy(F.col("uid").alias("_ouid"), "_slot")
             .agg(F.count(F.lit(1)).alias("_lines"), *[F.sum(f"o_{s}").alias(f"o_{s}") for s in BAND_SUFFIXES]))
    beh = behaviour.select("uid", "window_start", *band_columns("device"), *band_columns("search"))
    j = interval_join(beh, slots, "uid", "_ouid", "window_start", "_slot", -bound_ms, bound_ms, "left")
    agg = j.groupBy("uid", "window_start").agg(
        *[F.first(c).alias(c) for c in band_columns("device") + band_columns("search")],
        F.sum("_lines").alias("order_lines"),
        *[F.sum(f"o_{s}").alias(f"o_{s}") for s in BAND_SUFFIXES])
    totals = [(F.coalesce(F.col(f"device_{s}"), F.lit(0)) + F.coalesce(F.col(f"search_{s}"), F.lit(0))
               + F.coalesce(F.col(f"o_{s}") / F.col("order_lines"), F.lit(0))).cast("decimal(9,3)")
              for s in BAND_SUFFIXES]
    level, top = best_band(totals)
    scored = agg.select("uid", "window_start", F.coalesce(F.col("order_lines"), F.lit(0)).alias("order_lines"),
                        level.alias("age_level"), top.alias("best_total"))
    names = ("uname", "gender", "age", "decade", "zodiac_sign")
    near = F.abs(F.col("_label_ts") - F.col("window_start")) <= bound_ms
    return (scored.join(labels.select("uid", F.col("ts_ms").alias("_label_ts"), *names), "uid", "left")
            .select(*scored.columns, *[F.when(near, F.col(c)).alias(c) for c in names]))
