"""Demographic and product labels used by the profiling jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the profiling weights, youngest first, as spelled in the weight files.
WEIGHT_BANDS = ["18-24", "25-29", "30-34", "35-39", "40-49", "50以上"]
# Column suffixes of the same bands in score tables.
BAND_SUFFIXES = ["18_24", "25_29", "30_34", "35_39", "40_49", "50"]

# Price-level names used as weight-file keys.
LOW, MID, HIGH = "低价商品", "中价商品", "高价商品"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day_to_date(days) -> Column:
    """A birthday stored as days since 1970-01-01 to a ``DATE``; null stays null."""
    return F.date_from_unix_date(_col(days).cast("int"))


def age_years(birthday, as_of) -> Column:
    """Completed years at ``as_of``.

    Differences of ``yyyyMMdd`` integers, so a 29 February birthday turns a
    year older on 1 March of a common year.
    """
    b = _col(birthday)
    a = _col(as_of)
    bn = F.year(b) * 10000 + F.month(b) * 100 + F.dayofmonth(b)
    an = F.year(a) * 10000 + F.month(a) * 100 + F.dayofmonth(a)
    return F.floor((an - bn) / 10000).cast("int")


def age_band(age) -> Column:
    """Census-style age band of an age in years; null for an unknown age."""
    a = _col(age)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 18, "0-17")
            .when(a <= 24, "18-24")
            .when(a <= 29, "25-29")
            .when(a <= 34, "30-34")
            .when(a <= 39, "35-39")
            .when(a <= 49, "40-49")
            .otherwise("50+"))


def birth_decade(birthday, label: bool = False) -> Column:
    """Birth year rounded down to ten, as a number or a label like ``1990年代``."""
    decade = (F.floor(F.year(_col(birthday)) / 10) * 10).cast("int")
    if label:
        return F.concat(decade.cast("string"), F.lit("年代"))
    return decade


# Month-day (MMdd) on which each sign starts, in calendar order.  The default
# set, and the alternative set whose 巨蟹座, 天蝎座 and 射手座 start a day earlier.
ZODIAC_STARTS = {
    "default": [(120, "水瓶座"), (219, "双鱼座"), (321, "白羊座"), (420, "金牛座"),
                (521, "双子座"), (622, "巨蟹座"), (723, "狮子座"), (823, "处女座"),
                (923, "天秤座"), (1024, "天蝎座"), (1123, "射手座"), (1222, "摩羯座")],
    "alternative": [(120, "水瓶座"), (219, "双鱼座"), (321, "白羊座"), (420, "金牛座"),
                    (521, "双子座"), (621, "巨蟹座"), (723, "狮子座"), (823, "处女座"),
                    (923, "天秤座"), (1023, "天蝎座"), (1122, "射手座"), (1222, "摩羯座")],
}


def zodiac_sign(birthday, variant: str = "default") -> Column:
    """Western zodiac sign of a birthday; 摩羯座 spans the year end."""
    b = _col(birthday)
    md = F.month(b) * 100 + F.dayofmonth(b)
    starts = ZODIAC_STARTS[variant]
    expr = F.when(b.isNull(), F.lit(None).cast("string"))
    for start, sign in reversed(starts):
        expr = expr.when(md >= start, sign)
    return expr.otherwise("摩羯座")


# Price bounds per scoring model: (low test, mid test) on the amount x; the
# rest is high.  Negative or null amounts get no level in the default variant.
def price_level(amount, variant: str = "default") -> Column:
    """Low / mid / high price label of an amount under one model's bounds."""
    x = _col(amount)
    if variant == "default":
        return (F.when(x.isNull() | (x < 0), F.lit(None).cast("string"))
                .when(x < 1000, LOW).when(x <= 4000, MID).otherwise(HIGH))
    if variant == "orders":
        return (F.when(x.isNull(), F.lit(None).cast("string"))
                .when(x < 1000, LOW).when((x > 1000) & (x < 4000), MID).otherwise(HIGH))
    if variant == "vectors":
        return (F.when(x.isNull(), F.lit(None).cast("string"))
                .when(x <= 1000, LOW).when(x <= 3000, MID).otherwise(HIGH))
    if variant == "totals":
        return (F.when(x.isNull(), F.lit(None).cast("string"))
                .when((x >= 0) & (x <= 1000), LOW)
                .when((x > 1000) & (x <= 4000), MID).otherwise(HIGH))
    raise ValueError(f"unknown price variant {variant!r}")


# Product groups by level-1 category; every other product is a household one.
CATEGORY_GROUPS = {"个护化妆": "潮流服饰", "食品饮料、保健食品": "健康食品"}
OTHER_GROUP = "家居用品"


def category_group(category1_name) -> Column:
    """Product group of a level-1 category name (exact text)."""
    found = F.lit(OTHER_GROUP)
    for name, group in CATEGORY_GROUPS.items():
        found = F.when(_col(category1_name) == name, group).otherwise(found)
    return found


def first_token(text, sep: str = " ") -> Column:
    """The text before the first ``sep`` (the whole text if there is none)."""
    return F.substring_index(_col(text), sep, 1)


def last_segment(text, sep: str = ",") -> Column:
    """The text after the last ``sep`` once trailing separators are stripped.

    Mirrors a split that drops trailing empty segments.
    """
    stripped = F.regexp_replace(_col(text), "(" + _quote(sep) + ")+$", "")
    return F.substring_index(stripped, sep, -1)


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
