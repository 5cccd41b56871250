"""Known answers of the label, time and price functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.functions import labels as L
from emporia.functions import time as T


def test_ages_decades_and_signs(spark):
    df = spark.createDataFrame([(dt.date(1979, 7, 6),), (dt.date(2005, 8, 12),), (dt.date(1997, 9, 6),)], "b date")
    out = df.select(L.age_years("b", F.lit(dt.date(2025, 5, 12))).alias("a"), L.birth_decade("b").alias("d"),
                    L.zodiac_sign("b").alias("z")).collect()
    assert [tuple(r) for r in out] == [(45, 1970, "巨蟹座"), (19, 2000, "狮子座"), (27, 1990, "处女座")]


def test_leap_day_birthday_turns_older_on_first_of_march(spark):
    df = spark.createDataFrame([(dt.date(2025, 2, 28),), (dt.date(2025, 3, 1),)], "asof date")
    out = df.select(L.age_years(F.lit(dt.date(2000, 2, 29)), "asof").alias("a")).collect()
    assert [r.a for r in out] == [24, 25]


def test_zodiac_variants_on_their_boundaries(spark):
    days = [dt.date(2000, 6, 21), dt.date(2000, 6, 22), dt.date(2000, 10, 23), dt.date(2000, 10, 24),
            dt.date(2000, 11, 22), dt.date(2000, 11, 23), dt.date(2000, 1, 19), dt.date(2000, 12, 22)]
    df = spark.createDataFrame([(d,) for d in days], "b date")
    out = df.select(L.zodiac_sign("b").alias("d"), L.zodiac_sign("b", "alternative").alias("a")).collect()
    assert [r.d for r in out] == ["双子座", "巨蟹座", "天秤座", "天蝎座", "天蝎座", "射手座", "摩羯座", "摩羯座"]
    assert [r.a for r in out] == ["巨蟹座", "巨蟹座", "天蝎座", "天蝎座", "射手座", "射手座", "摩羯座", "摩羯座"]


def test_time_slots_in_business_zone(spark):
    df = spark.createDataFrame([(1747236324000,), (1747226824000,)], "ms long")
    assert [r.s for r in df.select(T.time_slot("ms", "Asia/Shanghai").alias("s")).collect()] == ["夜间", "晚上"]


def test_formats_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = spark.range(1).select(T.format_ms(F.lit(1772295617623)).alias("f"),
                                  T.local_day_start(F.lit(1772295617623)).alias("d")).first()
        assert r.f == "2026-03-01 00:20:17"
        assert r.d == 1772294400000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_price_levels_at_bounds(spark):
    df = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 999.99, 1000.0, 3000.0, 4000.0, 4000.01)], "x double")
    df = df.select(F.col("x").cast("decimal(16,2)").alias("x"))
    got = {v: [r[0] for r in df.select(L.price_level("x", v)).collect()]
           for v in ("default", "orders", "vectors", "totals")}
    lo, mid, hi = L.LOW, L.MID, L.HIGH
    assert got["default"] == [None, lo, lo, mid, mid, mid, hi]
    assert got["orders"] == [lo, lo, lo, hi, mid, hi, hi]
    assert got["vectors"] == [lo, lo, lo, lo, mid, hi, hi]
    assert got["totals"] == [hi, lo, lo, lo, mid, mid, hi]


def test_last_segment_drops_trailing_separators(spark):
    texts = ["a,b", "a,b,,", "a，b", "ab", ",", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(L.last_segment("t")).collect()] == ["b", "b", "a，b", "ab", "", ""]
