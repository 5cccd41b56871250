"""Keyed-state operators, expressed on tables.

Each depends on an order of the rows of a key (event time with a unique
tie-breaker such as the topic offset).  Where the answer is one row per key
the operator is an aggregation (``min_by`` / ``max_by``), which combines
partially before the shuffle and so stays cheap for keys holding a large
share of the rows.  Only operators that must emit many rows per key use a
window over the key's rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.time import BUSINESS_TZ, local_date


def _cols(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def _order(order) -> Column:
    order = _cols(order)
    return F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])


def first_per_key(df: DataFrame, key, order) -> DataFrame:
    """The first row of every key by ``order`` (a ``min_by`` aggregation); null order values come last."""
    key = _cols(key)
    rest = [c for c in df.columns if c not in key]
    nulls_last = F.struct(*[x for c in _cols(order) for x in (F.col(c).isNull(), F.col(c))])
    agg = df.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), nulls_last).alias("_f"))
    return agg.select(*key, *[F.col("_f")[c].alias(c) for c in rest])


def last_per_key(df: DataFrame, key, order) -> DataFrame:
    """The last row of every key by ``order`` (a ``max_by`` aggregation)."""
    key = _cols(key)
    rest = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), _order(order)).alias("_l"))
    return agg.select(*key, *[F.col("_l")[c].alias(c) for c in rest])


def daily_first(df: DataFrame, key, ts: str, order, tz: str = BUSINESS_TZ,
                day_col: str = "day") -> DataFrame:
    """Each key's first row of each local calendar day, with that ``day``."""
    key = _cols(key)
    with_day = df.withColumn(day_col, local_date(F.col(ts), tz))
    return first_per_key(with_day, key + [day_col], order)


def returning_user(first_visits: DataFrame, key, day_col: str = "day", gap_days: int = 8) -> DataFrame:
    """Flags daily first visits that follow an idle gap of ``gap_days`` or more.

    Input has one row per key and day, so the window sorts at most one row
    per active day of a key.  A key's first day ever is not a return.
    """
    key = _cols(key)
    w = Window.partitionBy(*key).orderBy(day_col)
    prev = F.lag(day_col).over(w)
    back = F.when(prev.isNotNull() & (F.datediff(F.col(day_col), prev) >= gap_days), 1).otherwise(0)
    return first_visits.withColumn("back", back)


def newer_only(df: DataFrame, key, ts: str, order, bucket: int = 1 << 20) -> DataFrame:
    """Rows whose ``ts`` is strictly above the ``ts`` of every earlier row of the key.

    Rows are ordered by ``order``, whose first column (a topic offset) also
    cuts each key's rows into buckets of ``bucket`` positions.  The greatest
    ``ts`` of all earlier buckets comes from a window over the key's short
    bucket list; inside a bucket a running maximum does the rest, so a key
    holding a large share of the rows is spread over its buckets.
    """
    key = _cols(key)
    order = _cols(order)
    d = df.withColumn("_nb", F.floor(F.col(order[0]) / F.lit(bucket)).cast("bigint"))
    per_bucket = d.groupBy(*key, "_nb").agg(F.max(ts).alias("_bmax"))
    before = Window.partitionBy(*key).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*[F.col(k).alias(f"_pk_{k}") for k in key], F.col("_nb").alias("_pnb"),
                              F.max("_bmax").over(before).alias("_before"))
    inside = (Window.partitionBy(*key, "_nb").orderBy(*[F.col(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, -1))
    flagged = d.withColumn("_inside", F.max(ts).over(inside))
    cond = [flagged[k].eqNullSafe(prior[f"_pk_{k}"]) for k in key] + [flagged["_nb"] == prior["_pnb"]]
    joined = flagged.join(prior, cond, "inner")
    prior_max = F.greatest(F.col("_before"), F.col("_inside"))
    keep = prior_max.isNull() | (F.col(ts) > prior_max)
    return joined.filter(keep).select(*df.columns)


def retract_previous(df: DataFrame, key, order, measures, bucket: int = 1 << 20) -> DataFrame:
    """A changelog in which each new version of a key first retracts the previous one.

    For every row after the first of its key (by ``order``), a copy of the
    previous row with its ``measures`` negated is emitted ahead of it, with
    ``retraction = true``; summing the measures of all emitted rows then nets
    each key to its latest version.  As in :func:`newer_only`, each key's
    rows are cut into buckets of ``bucket`` positions of the first ``order``
    column: the previous row of a bucket's first row is the last row of the
    key's previous bucket (a window over the short bucket list), so a key
    with a large share of the rows is never one window.
    """
    key = _cols(key)
    order = _cols(order)
    measures = _cols(measures)
    cols = df.columns
    d = df.withColumn("_nb", F.floor(F.col(order[0]) / F.lit(bucket)).cast("bigint"))
    row = F.struct(*[F.col(c) for c in cols])
    ends = d.groupBy(*key, "_nb").agg(F.max_by(row, _order(order)).alias("_end"))
    prev_bucket = Window.partitionBy(*key).orderBy("_nb")
    starts = ends.select(*[F.col(k).alias(f"_pk_{k}") for k in key], F.col("_nb").alias("_pnb"),
                         F.lag("_end").over(prev_bucket).alias("_carry"))
    inside = Window.partitionBy(*key, "_nb").orderBy(*[F.col(c) for c in order])
    walked = d.withColumn("_prev", F.lag(row).over(inside))
    cond = [walked[k].eqNullSafe(starts[f"_pk_{k}"]) for k in key] + [walked["_nb"] == starts["_pnb"]]
    j = walked.join(starts, cond, "inner").withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
    retract = F.struct(*[(-F.col(f"_prev.{c}")).alias(c) if c in measures else F.col(f"_prev.{c}").alias(c)
                         for c in cols], F.lit(True).alias("retraction"))
    current = F.struct(*[F.col(c) for c in cols], F.lit(False).alias("retraction"))
    emitted = F.when(F.col("_prev").isNull(), F.array(current)).otherwise(F.array(retract, current))
    return j.select(F.explode(emitted).alias("_e")).select("_e.*")


def latest_version(df: DataFrame, key, ts: str, tiebreak: str = "offset") -> DataFrame:
    """Per key, the row with the greatest ``ts``; the later arrival wins ties."""
    return last_per_key(df, key, [ts, tiebreak])


def last_per_window(df: DataFrame, key, ts: str, size_ms: int, order) -> DataFrame:
    """Each key's last row in every epoch-aligned tumbling window of ``ts``."""
    key = _cols(key)
    with_w = df.withColumn("window_start", F.col(ts) - F.pmod(F.col(ts), F.lit(size_ms)))
    return last_per_key(with_w, key + ["window_start"], order)


def distinct_events(df: DataFrame, columns, map_columns=(), keep: str = "offset") -> DataFrame:
    """One row per distinct value of ``columns``; the smallest ``keep`` stays.

    Map columns compare by their key-sorted entries (as JSON text), so entry
    order is ignored and every grouping key is a plain string or number,
    which keeps the aggregation hash-based.
    """
    cols = _cols(columns)
    maps = set(map_columns)
    keys = [(F.to_json(F.array_sort(F.map_entries(F.col(c)))) if c in maps else F.col(c)).alias(f"_k_{c}")
            for c in cols]
    rest = [c for c in df.columns if c != keep and c not in cols]
    picked = df.select(*keys, keep, *rest).groupBy(*[f"_k_{c}" for c in cols]).agg(
        F.min(keep).alias(keep))
    # Rebuild the original columns of the kept row from the keys: maps from their entries.
    out = []
    for c in cols:
        k = F.col(f"_k_{c}")
        if c in maps:
            out.append(F.map_from_entries(F.from_json(k, "array<struct<key:string,value:string>>")).alias(c))
        else:
            out.append(k.alias(c))
    if rest:
        back = df.select(keep, *rest)
        return picked.select(keep, *out).join(back, keep, "left")
    return picked.select(keep, *out)


def dedup_by_key(df: DataFrame, key, order="offset") -> DataFrame:
    """Exact removal of repeated keys; the first row by ``order`` stays."""
    return first_per_key(df, key, order)


# --- Approximate dedup with a Bloom filter per partition -----------------------

def bloom_parameters(n: int, p: float) -> tuple[int, int]:
    """Bit count ``m`` and hash count ``k`` of a Bloom filter for n entries at rate p."""
    m = int(np.ceil(-n * np.log(p) / (np.log(2) ** 2)))
    k = max(1, int(round(m / n * np.log(2))))
    return m, k


def local_first(df: DataFrame, key, order) -> DataFrame:
    """Within each input partition, only the first row (by ``order``) of each key.

    A map-side pre-aggregation before a shuffle on ``key``: each partition
    is sorted by key and order and streamed once, keeping the first row of
    every run of equal keys (rows with a null key all pass).  A key holding
    a large share of the rows then reaches the shuffle at most once per
    input partition.
    """
    key = _cols(key)
    order = _cols(order)
    schema = df.schema

    def firsts(batches):
        last = None
        for pdf in batches:
            if pdf.empty:
                continue
            new = np.zeros(len(pdf), dtype=bool)
            for i, c in enumerate(key):
                values = pdf[c].to_numpy()  # compared in their own type: 64-bit ids stay exact
                new[1:] |= values[1:] != values[:-1]
                new[0] |= last is None or values[0] != last[i]
                new |= pdf[c].isna().to_numpy()
            last = [pdf[c].iloc[-1] for c in key]
            yield pdf[new]

    return df.sortWithinPartitions(*key, *order).mapInPandas(firsts, schema)


def bloom_dedup(df: DataFrame, key, order, n: int = 1_000_000, p: float = 0.01) -> DataFrame:
    """Drops rows whose key a Bloom filter has (probably) seen before.

    Rows are hash-partitioned by key, so every repeat of a key meets the
    same filter; each partition keeps one filter of ``m`` bits sized for
    ``n`` keys at false-positive rate ``p``, and scans its rows in ``order``.
    A false positive drops a key that was new -- the price of the filter's
    fixed, small memory.  The distinct keys are estimated first, and the rows
    go to so many partitions that each filter gets half of ``n`` keys at
    most, which leaves room for uneven partitions.  The two key hashes are computed
    by Spark; the tasks only probe and set bits, one Arrow batch at a time.
    """
    key = _cols(key)
    m, k = bloom_parameters(n, p)
    hashed = local_first(df, key, order).withColumn("_h1", F.xxhash64(*key)).withColumn(
        "_h2", F.hash(*key).cast("long"))
    keys = df.agg(F.approx_count_distinct(F.struct(*key))).first()[0]
    shuffled = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = hashed.repartition(max(shuffled, -(-2 * keys // n)), *key).sortWithinPartitions(*_cols(order))
    schema = hashed.schema

    def probe(batches):
        bits = np.zeros(m, dtype=bool)
        ks = np.arange(k, dtype=np.uint64)
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            h1 = pdf["_h1"].to_numpy().astype(np.int64).view(np.uint64)
            h2 = pdf["_h2"].to_numpy().astype(np.int64).view(np.uint64) | np.uint64(1)
            pos = ((h1[:, None] + ks[None, :] * h2[:, None]) % np.uint64(m)).astype(np.int64)
            seen = bits[pos].all(axis=1)
            # Repeats inside one batch: the first occurrence is the new one.
            first_in_batch = ~pdf.duplicated(subset=["_h1", "_h2"], keep="first").to_numpy()
            keep = ~seen & first_in_batch
            bits[pos[keep].ravel()] = True
            yield pdf[keep]

    out = parts.mapInPandas(probe, schema)
    return out.drop("_h1", "_h2")
