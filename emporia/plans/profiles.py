"""Jobs of user profiling: labels, behaviour profiles and age-band scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.labels import WEIGHT_BANDS
from emporia.operators import facts, logs, profiling
from emporia.operators.cdc import latest_by
from emporia.plans.common import changes, tables
from emporia.plans.common import logs as parsed_logs
from emporia.sources.weights import read_weights

# More milliseconds than lie between any two records.
ANY_TIME = 10**13
# Reference date for ages: the end of the data period.
DEFAULT_AS_OF = "2026-03-15"

# Weight of each search class in the preference score, keyed by the class
# names used in this data set's weight files.
DEFAULT_CLASS_WEIGHT = {"潮流佳": 0.8, "实惠星": 0.6, "亲子蓝": 0.5,
                        "数码舟": 0.9, "成长紫": 0.7, "养生简": 0.7}


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_weights(tables(spark, root).age_weights)


def read_weight_files(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root).select("model", "feature", "value", "band", "weight")


def read_word_list(spark: SparkSession, root: str) -> DataFrame:
    from emporia.operators.text import read_word_list as words
    return words(tables(spark, root).word_list)


def user_base_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return profiling.user_base_labels(changes(spark, root, staged=False), as_of)


def user_age_bands(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return profiling.user_age_bands(user_base_labels(spark, root, as_of))


def user_body_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ch = changes(spark, root)
    return profiling.user_body_labels(profiling.user_base_labels(ch, as_of), profiling.body_records(ch))


def first_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    return profiling.first_order_per_user(facts.order_detail_fact(changes(spark, root)))


def newer_only_order_changes(spark: SparkSession, root: str) -> DataFrame:
    return profiling.newer_only_order_changes(changes(spark, root, staged=False))


def order_time_price_labels(spark: SparkSession, root: str) -> DataFrame:
    return profiling.order_time_price_labels(profiling.order_headers(changes(spark, root, staged=False)))


def order_header_line_join(spark: SparkSession, root: str) -> DataFrame:
    ch = changes(spark, root)
    pairs = profiling.order_header_line_join(profiling.order_headers(ch), profiling.order_lines(ch))
    return pairs.select("header_offset", "line_offset", "order_id", "detail_id", "uid", "sku_id",
                        "total_amount", "split_coupon_amount", "ts_ms").withColumnRenamed("uid", "user_id")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return logs.device_search_events(parsed_logs(spark, root))


def behaviour_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    return profiling.behaviour_event_dedup(_events(spark, root))


def user_behaviour_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.user_behaviour_profile(_events(spark, root))


def profile_last_per_window(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_last_per_window(profiling.user_behaviour_profile(_events(spark, root), next_ts=True))


def device_search_scores(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return profiling.device_search_scores(profile_last_per_window(spark, root), _weights(spark, root),
                                          t.category_dim, t.search_class_map)


def best_age_band(spark: SparkSession, root: str) -> DataFrame:
    return profiling.best_age_band(device_search_scores(spark, root))


def age_band_check(spark: SparkSession, root: str) -> DataFrame:
    """Inferred against true age bands; the labels' own reference date has no effect."""
    return profiling.age_band_check(best_age_band(spark, root), user_base_labels(spark, root))


def _product(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return profiling.sku_brand_category(t.sku_dim, t.brand_dim, t.category_dim)


def order_line_scores(spark: SparkSession, root: str, ch: DataFrame | None = None) -> DataFrame:
    ch = changes(spark, root) if ch is None else ch
    t = tables(spark, root)
    pairs = profiling.order_header_line_join(profiling.order_headers(ch), profiling.order_lines(ch))
    product = profiling.spu_brand_category(t.sku_dim, t.spu_dim, t.brand_dim, t.category_dim)
    return profiling.order_line_scores(pairs, product, _weights(spark, root))


def _declared(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    ch = changes(spark, root)
    t = tables(spark, root)
    headers = profiling.order_headers(ch)
    lines = profiling.order_lines(ch)
    # One row per line: its latest record with the latest header of its order, however far apart.
    pairs = profiling.order_header_line_join(latest_by(headers, "order_id"), latest_by(lines, "detail_id"), bound_ms=ANY_TIME)
    pairs = profiling.nearest_search(pairs, _events(spark, root))
    labels = profiling.user_base_labels(ch, as_of)
    return profiling.declared_band_scores(pairs, labels, _product(spark, root), _weights(spark, root),
                                          t.category_dim, t.search_class_map)


def declared_band_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _declared(spark, root, as_of)


def age_band_regrade(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return profiling.regrade_age_band(_declared(spark, root, as_of))


def order_band_totals(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    detail = facts.order_detail_fact(changes(spark, root))
    return profiling.order_band_totals(detail, _product(spark, root), _weights(spark, root),
                                       t.category_dim, t.search_class_map)


def order_profile_vectors(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ch = changes(spark, root)
    first = profiling.first_order_per_user(facts.order_detail_fact(ch))
    return profiling.order_profile_vectors(first, profiling.user_base_labels(ch, as_of),
                                           profiling.body_records(ch), _product(spark, root),
                                           _weights(spark, root))


def user_age_band_merge(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ch = changes(spark, root)
    return profiling.user_age_band_merge(device_search_scores(spark, root), order_line_scores(spark, root, ch),
                                         profiling.user_base_labels(ch, as_of))


def weighted_preference(spark: SparkSession, root: str, class_weight: dict | None = None,
                        model: str = "declared") -> DataFrame:
    from emporia.operators.preference import weighted_preference as wp
    cw = DEFAULT_CLASS_WEIGHT if class_weight is None else class_weight
    cw_df = spark.createDataFrame([(k, str(v)) for k, v in cw.items()], "class string, class_weight string")
    return wp(_weights(spark, root), cw_df, model)


__all__ = ["WEIGHT_BANDS"]
