"""Interval joins: equality on a key plus a bounded time difference.

A plain equi-join on the key would pair every left row with every right row
of the key before the time filter, which for a heavy user means all pairs of
its history.  Here both sides also carry a time bucket as large as the
bound's width, and a left row looks only into the (at most two) buckets its
range touches.  The candidate pairs are then limited to rows near in time,
and a heavy key spreads over many (key, bucket) join groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int,
                  how: str = "inner") -> DataFrame:
    """Pairs with ``left_ts + lower_ms <= right_ts <= left_ts + upper_ms``.

    Both bounds are included and every matching pair is emitted.  Column
    names of the two sides must not clash apart from nothing: rename first.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper bound below lower bound")
    width = max(upper_ms - lower_ms, 1)
    # A left row lies in one time bucket and a right row in each that it can match,
    # so an outer join extends a left row with nulls only if it has no match at all.
    lft = left.withColumn("_ij_b", F.floor(F.col(left_ts) / F.lit(width)).cast("bigint"))
    lo = F.floor((F.col(right_ts) - F.lit(upper_ms)) / F.lit(width)).cast("bigint")
    hi = F.floor((F.col(right_ts) - F.lit(lower_ms)) / F.lit(width)).cast("bigint")
    r = right.withColumn("_ij_b", F.explode(F.sequence(lo, hi)))
    cond = ((lft[left_key] == r[right_key]) & (lft["_ij_b"] == r["_ij_b"])
            & (r[right_ts] >= lft[left_ts] + F.lit(lower_ms))
            & (r[right_ts] <= lft[left_ts] + F.lit(upper_ms)))
    out = lft.join(r, cond, how)
    return out.drop(lft["_ij_b"]).drop(r["_ij_b"])
