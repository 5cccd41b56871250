"""Orders credited to visits, and inferred age bands compared with birthdays: known answers."""

from __future__ import annotations

import datetime as dt

from emporia.operators import attribution, profiling

DAY = 24 * attribution.HOUR_MS


def test_an_order_takes_the_last_view_and_search_of_its_day(spark):
    def view(offset, ts, uid="7", item=None):
        page = {"page_id": "home"} if item is None else {"last_page_id": "search", "item_type": "keyword", "item": item}
        return offset, ts, {"uid": uid, "ch": f"c{offset}", "mid": "m", "sid": "s"}, page, None

    text_map = "map<string,string>"
    logs = spark.createDataFrame(
        [view(1, 0, item="shoes"), view(2, DAY), view(3, DAY), view(4, DAY + 1), view(5, 3 * DAY, item="lamp"), view(6, 3 * DAY + 5), view(7, 5, uid="")],
        f"offset long, ts long, common {text_map}, page {text_map}, start {text_map}")
    times = {"a": ("7", DAY), "b": ("7", DAY + 1), "c": ("7", 3 * DAY - 1), "d": ("7", 4 * DAY), "e": ("7", 4 * DAY + 1), "f": (None, DAY), "g": ("7", None), "h": ("8", DAY)}
    orders = spark.createDataFrame([(k, *v, 1) for k, v in times.items()], "order_id string, user_id string, create_time long, total_amount int")
    got = {r.order_id: (r.ch, r.search_item) for r in attribution.order_attribution(orders, attribution.user_views(logs)).collect()}
    none = (None, None)
    assert got == {"a": ("c3", "shoes"), "b": ("c4", None), "c": none, "d": ("c6", "lamp"), "e": ("c6", None), "f": none, "g": none, "h": none}


def test_bands_are_compared_by_the_newest_window_and_the_age_on_its_day(spark):
    noon = 1_772_337_600_000  # 2026-03-01 12:00 in UTC+8
    best = spark.createDataFrame([("1", noon - DAY, "18-24"), ("1", noon, "25-29"), ("2", noon, "18-24"), ("3", noon, "18-24"), ("4", noon, "18-24"), ("5", noon, "18-24"), ("9", noon, "18-24")],
                                 "uid string, window_start long, age_level string")
    born = {"1": (2001, 3, 1), "2": (2001, 3, 2), "3": (2001, 1, 1), "4": (1950, 1, 1), "5": (2026, 3, 2), "6": (1990, 1, 1)}
    labels = spark.createDataFrame([(k, dt.date(*v)) for k, v in born.items()] + [("9", None)], "uid string, birthday date")
    got = sorted(tuple(r) for r in profiling.age_band_check(best, labels).collect())
    assert got == [("18-24", "18-24", 1, 1.0), ("25-29", "18-24", 1, 0.5), ("25-29", "25-29", 1, 0.5), ("50以上", "18-24", 1, 1.0)]
