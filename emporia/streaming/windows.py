"""Traffic windows that are published once, when they are over.

A page record is on time if it arrived before the end of its window plus a
delay.  The greatest arrival time seen is the clock: once it has passed that
moment, no record on time can follow, and the window is published.  Until then
its records wait; afterwards they are forgotten.  Late records go to an output of
their own and never change a published window.

Windows close in the order of their ends, so a device's first visit of a day is
the one in the first of its windows to close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.time import BUSINESS_TZ
from emporia.operators import state, summaries
from emporia.sources.sinks import complete_parts, merge_keyed, read_keyed, read_parts, write_part

DEVICE_DAY = ["mid", "day"]
DAY_MS = 86_400_000


def _counts(rows: DataFrame, seen: DataFrame | None, tz: str) -> tuple[DataFrame, DataFrame]:
    """Counts of closed windows, and the first visits in them by devices not seen that day."""
    firsts = state.daily_first(rows.select("mid", "ts", "offset", "window_start", "window_end", *summaries.TRAFFIC_GROUP), "mid", "ts", ["ts", "offset"], tz)
    if seen is not None:
        known = seen.select(F.col("mid").alias("known_mid"), F.col("day").alias("known_day"))
        firsts = firsts.join(known, F.col("mid").eqNullSafe(F.col("known_mid")) & (F.col("day") == F.col("known_day")), "left_anti")
    return summaries.traffic_counts(rows, firsts, tz), firsts


def close_windows(pages: DataFrame, batch_id: int, out: str, size="10 seconds", delay_ms: int = 3000, tz: str = BUSINESS_TZ) -> None:
    """One batch of page records (with ``kafka_ts``): publishes the windows that are over by now."""
    spark = pages.sparkSession
    # Kept for the whole batch, as each use would parse the topic again.
    timed = summaries.with_window(pages.filter(F.col("ts").isNotNull()), "ts", size).withColumn("arrived", F.unix_millis("kafka_ts")).persist()
    late = F.col("arrived") >= F.col("window_end") + delay_ms
    write_part(timed.filter(late), f"{out}/late", batch_id, "batch")
    before = complete_parts(spark, f"{out}/open").get(batch_id - 1)
    waiting = timed.filter(~late).withColumn("clock", F.col("arrived"))
    clock = timed.agg(F.max("arrived")).first()[0]
    if before:
        held = spark.read.parquet(before)
        waiting = waiting.unionByName(held.filter("offset IS NOT NULL"))
        clock = max(x for x in (clock, held.agg(F.max("clock")).first()[0], -1) if x is not None)
    clock = -1 if clock is None else clock
    # A row without an offset carries the clock on, also when nothing waits.
    tick = spark.range(1).select(F.lit(clock).cast("long").alias("clock"))
    is_over = F.col("window_end") + delay_ms <= clock
    over = waiting.filter(is_over)
    seen = read_keyed(spark, f"{out}/seen", batch_id - 1, over, ["mid"])
    counts, firsts = _counts(over, seen, tz)
    firsts.persist()
    write_part(counts, f"{out}/windows", batch_id, "batch")
    # Days that are over for good leave a device's bucket when it is written next.
    today = F.col("day") >= F.date_sub(F.to_date(F.from_utc_timestamp(F.timestamp_millis(F.lit(clock - delay_ms)), tz)), 1)
    merge_keyed(firsts.select(DEVICE_DAY), f"{out}/seen", ["mid"], lambda rows: rows.filter(today).distinct(), batch_id)
    write_part(waiting.filter(~is_over).unionByName(tick, allowMissingColumns=True), f"{out}/open", batch_id)
    firsts.unpersist()
    timed.unpersist()


def window_report(spark: SparkSession, out: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Published windows, those still open as they stand, and the number of late records of each."""
    key = ["stt", "edt", "cur_date", *summaries.TRAFFIC_GROUP]
    measures = ["uv_ct", "sv_ct", "pv_ct", "dur_sum"]
    published = read_parts(spark, f"{out}/windows", "batch").drop("batch")
    waiting = read_keyed(spark, f"{out}/open").filter("offset IS NOT NULL")
    now, _ = _counts(waiting, read_keyed(spark, f"{out}/seen"), tz)
    late = summaries.labelled(read_parts(spark, f"{out}/late", "batch"), [], summaries.TRAFFIC_GROUP, tz).groupBy(*key).agg(F.count("*").alias("late_ct"))
    return (published.unionByName(now).unionByName(late, allowMissingColumns=True).groupBy(*key)
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in [*measures, "late_ct"]]))
