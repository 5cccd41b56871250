"""Dimension merges, routing rules, interval-join bounds and keyed state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.operators import dimensions, joins, state, summaries

RULES = "seq long, op string, source_table string, sink_table string, sink_columns string, " \
        "sink_family string, sink_row_key string, ts_ms long"


def test_route_rules_current_and_lifecycle(spark):
    rules = spark.createDataFrame([
        (1, "r", "a", "dim_a", "id,name", "info", "id", 10),
        (2, "r", "b", "dim_b", "id", "info", "id", 10),
        (3, "u", "a", "dim_a", "id, name", "info", "id", 20),
        (4, "d", "b", "dim_b", "id", "info", "id", 30),
        (5, "c", "b", "dim_b", "id,x", "info", "id", 40),
        (6, "d", "c", "dim_c", "id", "info", "id", 50),
        (7, "r", "a", "dim_a", "id,name", "info", "id", 5),
    ], RULES)
    cur = {r.source_table: r for r in dimensions.route_rules_current(rules).collect()}
    assert set(cur) == {"a", "b"}
    assert cur["a"].seq == 7 and cur["b"].columns == ["id", "x"]
    life = {r.sink_table: (r.exists, r.created_seq) for r in dimensions.dimension_table_lifecycle(rules).collect()}
    assert life == {"dim_a": (True, 1), "dim_b": (True, 5), "dim_c": (False, None)}


def test_dimension_sync_merges_cells_and_applies_deletes(spark):
    rules = spark.createDataFrame([(1, "r", "t", "dim_t", "id,name,price", "info", "id", 0),
                                   (2, "u", "t", "dim_t", "id, name", "info", "id", 500)], RULES)
    m = "map<string,string>"
    changes = spark.createDataFrame([
        (1, "t", "r", 100, None, {"id": "1", "name": "a", "price": "5", "extra": "x"}),
        (2, "t", "u", 200, {"id": "1"}, {"id": "1", "name": None, "price": ""}),   # null and empty keep cells
        (3, "t", "r", 100, None, {"id": "2", "name": "b"}),
        (4, "t", "d", 300, {"id": "2", "name": "b"}, None),                        # delete
        (5, "t", "c", 300, None, {"id": "3", "name": "c"}),
        (6, "t", "d", 310, {"id": "3"}, None),
        (7, "t", "c", 320, None, {"id": "3", "name": "c2"}),                      # re-insert after delete
        (8, "t", "u", 600, None, {"id": "1", "name": "z", "price": "9"}),         # rule 2: only "id" matches
    ], f"offset long, table_name string, op string, ts_ms long, before {m}, after {m}")
    got = {r.row_key: r.cells for r in dimensions.dimension_sync(changes, rules).collect()}
    assert got == {"1": {"id": "1", "name": "a", "price": "5"}, "3": {"id": "3", "name": "c2"}}


def test_interval_join_includes_both_bounds_only(spark):
    left = spark.createDataFrame([("k", 1000), ("k", 5000)], "k string, t long")
    right = spark.createDataFrame([("k", 1000 - 120), ("k", 1000 + 120), ("k", 1000 + 121), ("k", 5000 - 121),
                                   ("x", 1000)], "rk string, rt long")
    out = joins.interval_join(left, right, "k", "rk", "t", "rt", -120, 120).collect()
    assert sorted((r.t, r.rt) for r in out) == [(1000, 880), (1000, 1120)]


def test_daily_first_and_returns(spark):
    day = 86_400_000
    base = 1772294400000  # local midnight of 2026-03-01 (UTC+8)
    rows = [("u", base - 1, 0), ("u", base + 5, 1), ("u", base + 1, 2), ("u", base + 1, 3),
            ("u", base + 8 * day, 4), ("u", base + 15 * day, 5)]
    df = spark.createDataFrame(rows, "uid string, ts long, offset long")
    firsts = state.daily_first(df, "uid", "ts", ["ts", "offset"])
    flagged = {r.offset: r.back for r in state.returning_user(firsts, "uid").collect()}
    # Days: Feb 28 (first ever), Mar 1 (offset 2 wins the tie), +8 days (return), +7 more (no return).
    assert flagged == {0: 0, 2: 0, 4: 1, 5: 0}


def test_newer_only_and_last_per_window(spark):
    df = spark.createDataFrame([("a", 10, 1), ("a", 5, 2), ("a", 10, 3), ("a", 11, 4), ("b", 1, 5)],
                               "k string, ts long, offset long")
    assert sorted(r.offset for r in state.newer_only(df, "k", "ts", "offset").collect()) == [1, 4, 5]
    last = state.last_per_window(df, "k", "ts", 10, ["ts", "offset"]).collect()
    assert sorted((r.k, r.window_start, r.offset) for r in last) == [("a", 0, 2), ("a", 10, 4), ("b", 0, 5)]


def test_traffic_window_counts_with_null_groups(spark):
    rows = [(1, 1000, "m1", None, "web", None, "1", "home", None, "5"),
            (2, 2000, "m1", None, "web", None, "1", "home", "home", "x"),
            (3, 3000, "m2", None, "web", None, "1", "cart", "home", "7")]
    df = spark.createDataFrame(rows, "offset long, ts long, mid string, vc string, ch string, ar string, "
                                     "is_new string, page_id string, last_page_id string, during_time string")
    df = df.withColumn("kafka_ts", F.lit(dt.datetime(2026, 3, 1))).withColumn("uid", F.lit(None).cast("string"))
    r = summaries.traffic_window(df).collect()
    assert len(r) == 1
    assert (r[0].uv_ct, r[0].sv_ct, r[0].pv_ct, r[0].dur_sum) == (2, 1, 3, 12)


def test_newer_only_matches_brute_force_across_buckets(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for off in range(400):
        # One hot key holds most rows; a null key and null times are kept in play.
        k = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        ts = None if rnd.random() < 0.05 else rnd.randrange(50)
        rows.append((k, ts, off))
    df = spark.createDataFrame(rows, "k string, ts long, off long")
    got = sorted((tuple(r) for r in state.newer_only(df, "k", "ts", "off", bucket=16).collect()),
                 key=lambda r: r[2])
    want = []
    best = {}
    for k, ts, off in rows:
        prior = best.get(k)
        if prior is None or (ts is not None and ts > prior):
            want.append((k, ts, off))
        if ts is not None:
            best[k] = ts if prior is None else max(prior, ts)
    assert got == want


def test_retract_previous_nets_to_latest_across_buckets(spark):
    import random
    from decimal import Decimal
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "x", "y"]), off, Decimal(rnd.randrange(1, 500)) / 100)
            for off in range(200)]
    df = spark.createDataFrame(rows, "id string, off long, amount decimal(10,2)")
    out = state.retract_previous(df, "id", "off", "amount", bucket=8).collect()
    # Brute force: each row after the first of its id is preceded by its predecessor, negated.
    want, last = [], {}
    for k, off, amt in rows:
        if k in last:
            want.append((k, last[k][0], -last[k][1], True))
        want.append((k, off, amt, False))
        last[k] = (off, amt)
    assert sorted(tuple(r) for r in out) == sorted(want)
    net = {}
    for r in out:
        net[r.id] = net.get(r.id, 0) + r.amount
    assert net == {k: v[1] for k, v in last.items()}


def test_tumble_keyed_and_global(spark):
    # 2026-03-01 00:00:00 UTC+8 is 1772294400000 ms.
    rows = [("a", 1772294400000), ("a", 1772294404999), ("b", 1772294405000), ("a", None)]
    df = spark.createDataFrame(rows, "k string, ts long")
    keyed = sorted(tuple(r) for r in summaries.tumble(df, "ts", "5 seconds", ["k"],
                                                        [F.count(F.lit(1)).alias("n")]).collect())
    assert keyed == [("2026-03-01 00:00:00", "2026-03-01 00:00:05", "2026-03-01", "a", 2),
                     ("2026-03-01 00:00:05", "2026-03-01 00:00:10", "2026-03-01", "b", 1)]
    total = summaries.tumble(df, "ts", "10 seconds").collect()
    assert [(r.stt, r.rows) for r in total] == [("2026-03-01 00:00:00", 3)]


def test_bloom_dedup_keeps_most_keys_when_they_exceed_one_filter(spark):
    from emporia.operators.state import bloom_dedup
    rows = spark.range(20_000).selectExpr("id + 9007199254740992 k", "id o")
    assert bloom_dedup(rows.unionByName(rows), "k", "o", n=1000).count() >= 19_800


def test_first_per_key_takes_a_null_order_last(spark):
    from emporia.operators.state import first_per_key
    rows = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (2, None, "c")], "k int, o int, v string")
    assert {(r.k, r.v) for r in first_per_key(rows, "k", "o").collect()} == {(1, "b"), (2, "c")}


def test_outer_interval_join_never_extends_a_matched_row(spark):
    from emporia.operators.joins import interval_join
    left = spark.createDataFrame([(1, 99), (1, 500), (1, None)], "k int, t long")
    right = spark.createDataFrame([(1, 101), (1, 95)], "rk int, rt long")
    got = sorted(map(tuple, interval_join(left, right, "k", "rk", "t", "rt", -10, 10, "left").select("t", "rt").collect()), key=str)
    assert got == [(500, None), (99, 101), (99, 95), (None, None)]
