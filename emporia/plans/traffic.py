"""Jobs over the behaviour log: quarantine, split streams and traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import logs, summaries, text
from emporia.plans.common import logs as parsed_logs
from emporia.plans.common import raw_logs, tables


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return logs.with_page_fields(logs.page_records(parsed_logs(spark, root)))


def app_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return logs.app_log_quarantine(raw_logs(spark, root))


def app_log_split(spark: SparkSession, root: str) -> DataFrame:
    return logs.app_log_split(raw_logs(spark, root))


def traffic_channel_window(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    return summaries.traffic_window(_pages(spark, root), size)


def home_detail_uv_window(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    return summaries.home_detail_uv_window(_pages(spark, root), size)


def user_login_window(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    return summaries.user_login_window(_pages(spark, root), size)


def page_tokens(pages: DataFrame, pattern: str) -> DataFrame:
    """Tokens of the search phrases among page records: ``offset, position, keyword, arrival_ms``."""
    searches = logs.page_filter(pages, "search").select(
        "offset", F.unix_millis("kafka_ts").alias("arrival_ms"), "item")
    return text.explode_keywords(searches, "item", pattern)


def search_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all search phrases (:func:`page_tokens`)."""
    pattern = text.tokenizer_pattern(text.category_dictionary(tables(spark, root).category_dim))
    return page_tokens(_pages(spark, root), pattern)


def search_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    return search_tokens(spark, root).select("offset", "position", "keyword")


def search_keyword_window(spark: SparkSession, root: str, size: str = "5 seconds") -> DataFrame:
    return summaries.keyword_window(search_tokens(spark, root), size)


def device_search_events(spark: SparkSession, root: str) -> DataFrame:
    return logs.device_search_events(parsed_logs(spark, root))


def session_paths(spark: SparkSession, root: str) -> DataFrame:
    """App sessions with their pages in order, for path and conversion analysis."""
    return logs.session_paths(raw_logs(spark, root))
