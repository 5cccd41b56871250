"""Comments moderated as they arrive.

Comments and order headers are two streams joined on the order and on times
near each other.  Both carry a watermark, so a row that can no longer find a
partner leaves the state.  Records whose times of change and arrival lie too far
apart take no part: they are written to an output of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import money
from emporia.functions.time import BUSINESS_TZ, format_ms
from emporia.operators import cdc, facts, state, text
from emporia.sources.sinks import merge_keyed, read_keyed, to_snake_json, write_part, write_upsert
from emporia.sources.staging import stage
from emporia.streaming.jobs import start_batches

PAIR = ["order_id", "ts_ms"]
HOUR_MS = 3_600_000


def is_late(hours: int):
    return F.abs(F.unix_millis("kafka_ts") - F.col("ts_ms")) > hours * HOUR_MS


def comment_order_pairs(changes: DataFrame, code_dict: DataFrame, bound_ms: int = 60_000, late_hours: int = 24,
                        tz: str = BUSINESS_TZ) -> DataFrame:
    """Comments with every header record of their order within ``bound_ms``, as a join of two streams.

    ``changes`` holds parsed valid changes.  A record on time can lie
    ``late_hours`` behind its arrival and another one as far ahead, so twice that
    is the delay after which state is dropped: no pair on time is lost, in
    whatever order its two sides come.
    """
    delay = f"{2 * late_hours} hours"
    timely = changes.filter(~is_late(late_hours))
    comments = facts.comment_dict_lookup(timely, code_dict).select(
        F.col("offset").alias("comment_offset"), "order_id", "user_id", "comment_txt", "dic_name", "ts_ms",
        F.timestamp_millis("ts_ms").alias("comment_time")).withWatermark("comment_time", delay)
    headers = cdc.cdc_table(timely, "order_info").select(
        F.col("offset").alias("order_offset"), cdc.field("id").alias("header_id"), cdc.field("consignee").alias("info_consignee"),
        money(cdc.field("total_amount")).alias("info_total_amount"), F.timestamp_millis("ts_ms").alias("header_time")).withWatermark("header_time", delay)
    bound = F.expr(f"INTERVAL {bound_ms / 1000:.3f} SECONDS")
    near = ((F.col("order_id") == F.col("header_id")) & (F.col("header_time") >= F.col("comment_time") - bound)
            & (F.col("header_time") <= F.col("comment_time") + bound))
    return comments.join(headers, near).select(
        "comment_offset", "order_offset", "order_id", "user_id", "comment_txt", "dic_name", "info_consignee", "info_total_amount",
        format_ms(F.col("ts_ms"), "yyyyMMdd", tz).alias("ds"), "ts_ms")


def moderation_batch(pairs: DataFrame, batch_id: int, out: str, words: DataFrame) -> None:
    """New pairs go to the comment topic; the comments they concern are graded anew.

    Of comments with the same order and time the first one of the topic counts,
    also if it arrives in a later batch.
    """
    spark = pairs.sparkSession
    # Stored first: every further use of the batch would join the two streams again, with all their state.
    pairs = stage(pairs, "comment-pairs")
    write_part(to_snake_json(pairs), f"{out}/topic", batch_id, "batch")
    merge_keyed(pairs, f"{out}/comments", PAIR, lambda rows: state.first_per_key(rows, PAIR, ["comment_offset", "order_offset"]).select(pairs.columns), batch_id)
    touched = pairs.select(PAIR).distinct()
    current = read_keyed(spark, f"{out}/comments", batch_id, touched, PAIR).join(touched, PAIR, "left_semi")
    graded = text.with_hits(text.moderate_exact(current, words), words).withColumn("batch", F.lit(batch_id))
    write_upsert(graded, f"{out}/graded", PAIR, "batch", version=batch_id)


def start_moderation(changes: DataFrame, code_dict: DataFrame, words: DataFrame, out: str, trigger: dict | None = None) -> list:
    """Starts the moderation of a parsed change stream and the output of late records; returns both running queries."""
    late = changes.filter(F.col("table_name").isin("comment_info", "order_info") & is_late(24))
    return [start_batches(comment_order_pairs(changes, code_dict), lambda b, i: moderation_batch(b, i, out, words), f"{out}/checkpoint", trigger),
            start_batches(late, lambda b, i: write_part(b, f"{out}/late", i, "batch"), f"{out}/checkpoint-late", trigger)]


def moderated(graded: DataFrame) -> DataFrame:
    """The stored grades in the layout of the moderation output."""
    return graded.select(*PAIR, "user_id", "msg", "is_violation", "violation_grade",
                         F.coalesce(F.array_join("hits", ", "), F.col("violation_msg")).alias("violation_msg"))
