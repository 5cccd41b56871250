"""Moderation, tokenizer, Bloom dedup, behaviour profile and score known answers."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from emporia.functions.labels import WEIGHT_BANDS
from emporia.operators import profiling, state, text
from emporia.operators.preference import weighted_preference

CJ = "order_id string, ts_ms long, user_id string, info_consignee string, ds string, comment_txt string, comment_offset long"


def _words(spark, words):
    return spark.createDataFrame([(i, w) for i, w in enumerate(words)], "line_no int, word string")


def test_moderation_grades(spark):
    # Made-up comments and word list.
    words = _words(spark, ["坏词", "坏词", "", " 坏词 ", "ab", "bc", "长坏词"])
    rows = [("1", 1, "u", "c", "d", "很好,坏词", 1), ("2", 1, "u", "c", "d", "很好,坏词,,", 2),
            ("3", 1, "u", "c", "d", "很好，坏词", 3), ("4", 1, "u", "c", "d", "abc长坏词", 4),
            ("5", 1, "u", "c", "d", "", 5), ("6", 1, "u", "c", "d", None, 6),
            ("1", 1, "u", "c", "d", "repeat dropped", 9)]
    graded = text.moderate_exact(spark.createDataFrame(rows, CJ), words)
    g = {r.order_id: (r.is_violation, r.violation_grade, r.violation_msg) for r in graded.collect()}
    assert g["1"] == (1, "P0", "坏词") and g["2"] == (1, "P0", "坏词")
    assert g["3"] == (0, "", "") and g["5"] == (0, "", "") and g["6"] == (0, "", "")
    assert len(g) == 6
    c = {r.order_id: (r.is_violation, r.violation_grade, r.violation_msg)
         for r in text.moderate_contains(graded, words).collect()}
    assert c["1"] == (1, "P0", "坏词")
    assert c["3"] == (0, "P1", "坏词")
    # Overlapping words are all found; order by first position, then longer first.
    assert c["4"] == (0, "P1", "ab, bc, 长坏词, 坏词")
    assert c["5"] == (0, "", "")


def test_tokenizer_longest_match_runs_and_han(spark):
    dic = spark.createDataFrame([("红米",), ("红米手机",), ("ring",)], "word string")
    pattern = text.tokenizer_pattern(dic)
    df = spark.createDataFrame([(1, "红米手机 Ring2 好!红米"), (2, "  ")], "offset long, item string")
    out = [(r.offset, r.position, r.keyword) for r in text.explode_keywords(df, "item", pattern).collect()]
    assert out == [(1, 1, "红米手机"), (1, 2, "ring"), (1, 3, "2"), (1, 4, "好"), (1, 5, "红米")]


def test_bloom_dedup_keeps_one_row_per_key_and_misses_few(spark):
    rnd = random.Random(7)
    rows = [(f"o{rnd.randrange(4000)}", rnd.randrange(3), i) for i in range(20000)]
    df = spark.createDataFrame(rows, "order_id string, ts_ms long, off long")
    kept = state.bloom_dedup(df, ["order_id", "ts_ms"], ["off"], n=20000, p=0.01).collect()
    keys = [(r.order_id, r.ts_ms) for r in kept]
    distinct = {(a, b) for a, b, _ in rows}
    assert len(keys) == len(set(keys))
    assert set(keys) <= distinct
    assert len(distinct) - len(keys) <= 0.01 * len(distinct)


def test_behaviour_profile_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        uid = "-1" if rnd.random() < 0.5 else f"u{rnd.randrange(5)}"
        ts = 1772294400000 + rnd.randrange(6) * 3_600_000 + rnd.randrange(1000) * 1000
        dev = {"os": rnd.choice(["iOS", "Android"]), "ch": rnd.choice(["a", "b", None]),
               "md": f"m{rnd.randrange(4)}", "ba": "B"}
        dev = {k: v for k, v in dev.items() if v is not None}
        item = rnd.choice([None, None, "x", "y", "z"])
        rows.append((i, uid, ts, dev["os"], dev, item))
        if rnd.random() < 0.1:
            rows.append((i + 10000, uid, ts, dev["os"], dict(reversed(list(dev.items()))), item))
    df = spark.createDataFrame(rows, "offset long, uid string, ts long, os string, device map<string,string>, search_item string")
    got = sorted(tuple(r) for r in profiling.user_behaviour_profile(df, bucket_ms=3_600_000, staged=False).collect())

    pdf = pd.DataFrame(rows, columns=["offset", "uid", "ts", "os", "device", "search_item"])
    pdf["dk"] = pdf["device"].map(lambda d: tuple(sorted(d.items())))
    pdf = pdf.sort_values("offset").drop_duplicates(["uid", "ts", "dk", "search_item"], keep="first")
    want = []
    for uid, g in pdf.sort_values(["uid", "ts", "offset"]).groupby("uid"):
        seen = {f: set() for f in ("os", "ch", "md", "ba", "search_item")}
        for pv, r in enumerate(g.itertuples(), start=1):
            for f in ("os", "ch", "md", "ba"):
                if r.device.get(f) is not None:
                    seen[f].add(r.device[f])
            if r.search_item is not None:
                seen["search_item"].add(r.search_item)
            want.append((uid, r.ts, pv, *[",".join(sorted(seen[f])) for f in ("os", "ch", "md", "ba", "search_item")]))
    assert got == sorted(want)


def test_last_profile_rows_are_found_before_their_texts_are_sorted(spark, monkeypatch):
    """One row for each window reaches the sort, or two where a bucket ends inside the window."""
    hour, events = 3_600_000, "offset long, uid string, ts long, device map<string,string>, search_item string"
    rows = [(i, uid, hour + i * 7_000, {"os": f"o{i % 5}"}, None if i % 3 else f"w{i % 11}") for i in range(700) for uid in ("-1", "u")]
    rows += [(9000, "u", hour, None, None), (9001, None, hour, {"os": "x"}, "y"), (9002, "u", None, {"os": "x"}, "y")]
    df = spark.createDataFrame(rows, events)
    last_per_window, sorted_rows = state.last_per_window, []
    monkeypatch.setattr(state, "last_per_window", lambda df, *args: sorted_rows.append(df.count()) or last_per_window(df, *args))
    for size, most in ((120_000, 0), (7 * 60_000, 2 * 2)):
        plain, marked = (profiling.profile_last_per_window(profiling.user_behaviour_profile(df, **kind), size) for kind in ({}, {"next_ts": True}))
        want = sorted(map(tuple, plain.collect()))
        assert sorted(map(tuple, marked.collect())) == want and {r[0] for r in want} == {"-1", "u"}
        every, few = sorted_rows[-2:]
        assert every == 1401 and len(want) <= few <= len(want) + most


def test_first_sightings_are_found_without_sorting_all_events(spark):
    """Also where times are equal, before 1970 or very large."""
    late = 9 * 10**18
    rows = [(3, "u", late, {"os": "c"}, None), (2, "u", late, {"os": "b"}, None), (0, "u", -7, {"os": "a"}, "x"), (1, "u", -7, {"os": "a"}, "w")]
    df = spark.createDataFrame(rows, "offset long, uid string, ts long, device map<string,string>, search_item string")
    profile = profiling.user_behaviour_profile(df, staged=False)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(_p" in plan
    assert not [x for x in plan.splitlines() if "SortAggregate" in x and "min(_p" in x]
    assert sorted((r.ts, r.pv, r.os, r.search_item) for r in profile.collect()) == [
        (-7, 1, "a", "x"), (-7, 2, "a", "w,x"), (late, 3, "a,b", "w,x"), (late, 4, "a,b,c", "w,x")]


def _weights(spark, model, feature, table):
    rows = [(model, feature, v, b, Decimal(t) / 10) for v, vec in table.items() for b, t in zip(WEIGHT_BANDS, vec)]
    return spark.createDataFrame(rows, "model string, feature string, value string, band string, weight decimal(6,3)")


def test_weighted_preference_known_totals(spark):
    # The shared search-class matrix (tenths, youngest band first) and class weights.
    matrix = {"时尚与潮流": [9, 7, 5, 3, 2, 1], "性价比": [2, 4, 6, 7, 8, 8], "家庭与育儿": [1, 2, 4, 6, 8, 7],
              "科技与数码": [8, 6, 4, 3, 2, 1], "学习与发展": [4, 5, 6, 7, 8, 7], "健康与养生": [1, 2, 4, 6, 8, 9]}
    cw = spark.createDataFrame([("时尚与潮流", "0.8"), ("性价比", "0.6"), ("健康与养生", "0.7"), ("家庭与育儿", "0.5"),
                                ("科技与数码", "0.9"), ("学习与发展", "0.7")], "class string, class_weight string")
    out = {r.band: r for r in weighted_preference(_weights(spark, "declared", "search_class", matrix), cw).collect()}
    assert [float(out[b].total) for b in WEIGHT_BANDS] == [1.96, 1.93, 2.02, 2.14, 2.34, 2.12]
    # Ties in 18-24 and 40-49 go to the smaller class name by code point.
    assert out["18-24"].top_class == "时尚与潮流"
    assert out["40-49"].top_class == "健康与养生"


def test_declared_band_scores_and_regrade_known_answer(spark):
    w = None
    tables = {"category1": {"电脑办公": [2, 4, 6, 8, 9, 7]}, "brand": {"联想": [9, 7, 5, 3, 2, 1]},
              "price_level": {"高价商品": [1, 2, 3, 4, 5, 6]}, "time_slot": {"夜间": [9, 7, 5, 3, 2, 1]},
              "search_class": {"健康与养生": [1, 2, 4, 6, 8, 9]}, "os": {"Android": [8, 7, 6, 5, 4, 3]}}
    for f, t in tables.items():
        part = _weights(spark, "declared", f, t)
        w = part if w is None else w.unionByName(part)
    lines = spark.createDataFrame(
        [("o1", "d1", "u1", "s1", Decimal("5000.00"), 1747236324000, "养生词", "Android")],
        "order_id string, detail_id string, uid string, sku_id string, original_total_amount decimal(16,2), "
        "line_create_time long, keyword string, search_os string")
    labels = spark.createDataFrame([("u1", 20)], "uid string, age int")
    product = spark.createDataFrame([("s1", "联想", "电脑办公")], "sku_id string, tm_name string, category1_name string")
    cmap = spark.createDataFrame([(1, "养生词", "健康与养生")], "id int, category_name string, search_category string")
    cat = spark.createDataFrame([], "id long, level int, name string, parent_id long")
    s = profiling.declared_band_scores(lines, labels, product, w, cat, cmap, tz="Asia/Shanghai")
    r = profiling.regrade_age_band(s).first()
    assert [float(x) for x in (r.category_score, r.brand_score, r.price_score, r.time_score,
                               r.search_score, r.os_score)] == [0.06, 0.18, 0.015, 0.09, 0.015, 0.08]
    assert float(r.total_score) == 0.44 and r.new_band == "40-49"


def test_best_band_youngest_wins_ties(spark):
    cols = [f"device_{s}" for s in ("18_24", "25_29", "30_34", "35_39", "40_49", "50")] + \
           [f"search_{s}" for s in ("18_24", "25_29", "30_34", "35_39", "40_49", "50")]
    vals = [Decimal("0.1"), Decimal("0.3"), None, Decimal("0.3"), Decimal("0.1"), Decimal("0.2"),
            Decimal("0.2"), None, Decimal("0.1"), Decimal("0"), Decimal("0.2"), Decimal("0.1")]
    df = spark.createDataFrame([("u", 0, *vals)], "uid string, window_start long, " +
                               ", ".join(f"{c} decimal(6,3)" for c in cols))
    r = profiling.best_age_band(df).first()
    assert (r.age_level, float(r.best_total)) == ("18-24", 0.3)


def test_local_first_keeps_each_partitions_first_row_per_key(spark):
    rnd = random.Random(9)
    # A hot key, a few ordinary keys and null keys, spread over four partitions.
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randrange(3), off) for off in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, off long").repartition(4)
    got = state.local_first(df, ["k", "t"], "off")
    # Per partition: first row by offset of every (k, t); null keys all stay.
    parts = df.rdd.mapPartitionsWithIndex(lambda i, it: [(i, tuple(r)) for r in it]).collect()
    want = []
    for i in range(4):
        mine = sorted((r for j, r in parts if j == i), key=lambda r: r[2])
        seen = set()
        for r in mine:
            if r[0] is None or (r[0], r[1]) not in seen:
                want.append(r)
                seen.add((r[0], r[1]))
    def order(r):
        return (r[0] or "", r[1], r[2])
    assert sorted((tuple(r) for r in got.collect()), key=order) == sorted(want, key=order)
    assert sum(1 for r in got.collect() if r.k == "hot") <= 4 * 3


def test_a_dictionary_of_fifty_thousand_words(spark):
    from emporia.operators.text import explode_keywords, tokenizer_pattern
    words = spark.range(50_000).selectExpr("concat('w', id) word")
    phrase = spark.createDataFrame([("W49999w12 xyz",)], "item string")
    tokens = explode_keywords(phrase, "item", tokenizer_pattern(words)).orderBy("position").collect()
    assert [t.keyword for t in tokens] == ["w49999", "w12", "xyz"]


def test_merged_age_band_takes_orders_and_labels_of_the_surrounding_day(spark):
    from emporia.functions.labels import BAND_SUFFIXES
    from emporia.operators import profiling
    day = 86_400_000

    def scores(prefixes, keys, rows):
        names = [f"{p}_{s}" for p in prefixes for s in BAND_SUFFIXES]
        return spark.createDataFrame([(*k, *[float(i == band) for _ in prefixes for i in range(6)]) for k, band in rows],
                                     f"{keys}, " + ", ".join(f"{n} double" for n in names))

    behaviour = scores(("device", "search"), "uid string, window_start long",
                       [(("1", 10 * day), 0), (("2", 10 * day), 1)])
    orders = scores(("time", "amount", "brand", "category"), "uid string, ts_ms long",
                    [(("1", 10 * day + 5), 3), (("2", 12 * day), 3)])
    labels = spark.createDataFrame([("1", "Ann", "F", 30, 1990, "x", 10 * day + 7), ("2", "Bo", "M", 40, 1980, "y", 12 * day)],
                                   "uid string, uname string, gender string, age int, decade int, zodiac_sign string, ts_ms long")
    out = {r.uid: r for r in profiling.user_age_band_merge(behaviour, orders, labels).collect()}
    assert (out["1"].age_level, out["1"].order_lines, out["1"].uname) == ("35-39", 1, "Ann")
    assert (out["2"].age_level, out["2"].order_lines, out["2"].uname) == ("25-29", 0, None)
