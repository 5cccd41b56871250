"""Late routing rules fill their tables; unpaid orders raise one alert, which late records withdraw."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from pyspark.sql import functions as F

from emporia.plans.oracles import all_sql
from emporia.sources import sinks
from emporia.sources.tables import Tables
from emporia.streaming import alerts, backfill
from tests.compare import compare, duck

TOPIC = "offset long, value string, kafka_ts timestamp"


def test_rules_and_changes_in_any_order_give_the_same_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t, work = Tables(spark, root), tempfile.mkdtemp(prefix="backfill-")
    # The later half of the changes, then the rules from last to first, then the rest; one batch comes twice.
    middle, half = t.db_changes.agg(F.avg("offset")).first()[0], t.route_rules.agg(F.avg("seq")).first()[0]
    late, early = (t.db_changes.filter(F.col("offset") > middle), t.db_changes.filter(F.col("offset") <= middle))
    for number, changes, rules in ((0, late, t.route_rules.limit(0)), (1, late.limit(0), t.route_rules.filter(F.col("seq") > half)),
                                   (2, early, t.route_rules.filter(F.col("seq") <= half)), (2, early, t.route_rules.limit(0))):
        backfill.backfill_batch(backfill.changes_and_rules(changes, rules), number, work)
    got, want, _ = compare(backfill.dimension_tables(spark, work), duck(root), all_sql()["dimension_backfill"])
    assert got == want and want


def _change(offset, op, table, cells, kafka_ms=0):
    image = {"before": cells if op == "d" else None, "after": None if op == "d" else cells}
    value = json.dumps({**image, "source": {"db": "retail", "table": table}, "op": op, "ts_ms": offset})
    return offset, value, dt.datetime.fromtimestamp(kafka_ms / 1000, dt.timezone.utc)


def test_the_catalog_follows_the_rules(spark):
    work, database = tempfile.mkdtemp(prefix="backfill-"), f"d{uuid.uuid4().hex}"
    kinds = "seq long, op string, source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string, ts_ms long"
    rule = ("brand", "dim_brand", "id,name", "info", "id", 1)
    batches = [([_change(1, "c", "brand", {"id": 1, "name": "A", "logo": "x"})], []),
               ([_change(2, "u", "brand", {"id": 1, "name": "B"})], [(1, "c", *rule)]),
               ([], [(2, "u", "brand", "dim_brand", "id,logo", "info", "id", 2)]),
               ([], [(3, "d", *rule)]), ([], [(4, "c", *rule)])]
    seen = []
    for number, (changes, rules) in enumerate(batches):
        backfill.backfill_batch(backfill.changes_and_rules(spark.createDataFrame(changes, TOPIC), spark.createDataFrame(rules, kinds)), number, work)
        for _ in range(2):
            backfill.publish_tables(spark, work, database, number)
        names = [r.viewName for r in spark.sql(f"SHOW VIEWS IN {database}").collect()]
        seen.append({n: [r.asDict() for r in spark.table(f"{database}.{n}").collect()] for n in names})
    renamed = {"dim_brand": [{"row_key": "1", "id": "1", "name": "B"}]}
    assert seen == [{}, renamed, {"dim_brand": [{"row_key": "1", "id": "1", "logo": "x"}]}, {}, renamed]


def test_alerts_are_raised_once_and_withdrawn_by_late_records(spark):
    work = tempfile.mkdtemp(prefix="alerts-")

    def order(offset, number, status="1001", now=0, op="c", expire=100):
        return _change(offset, op, "order_info", {"id": number, "user_id": 7, "total_amount": "5.00", "create_time": 1, "expire_time": expire, "order_status": status}, now)

    batches = [[order(1, 1), order(2, 2), order(3, 3), order(4, 4, expire=None)], [order(50, 2, "1002", 99)], [order(200, 9, now=100, expire=900)],
               [order(201, 1, "1002", 300, "u")], [order(60, 3, "1003", 300, "u")], [order(202, 1, op="d", now=300)]]
    events = []
    for number, rows in enumerate(batches):
        for _ in range(2):
            alerts.alert_batch(spark.createDataFrame(rows, TOPIC), number, work)
        events.append(sorted((r.event, r.order_id) for r in sinks.read_parts(spark, f"{work}/events", "batch").filter(F.col("batch") == number).collect()))
    assert events == [[], [], [("raise", "1"), ("raise", "3")], [], [("withdraw", "3")], [("withdraw", "1")]]
    assert sinks.read_keyed(spark, f"{work}/alerts").count() == 0


def test_alerts_of_batches_in_any_cut_equal_the_sql(spark, data_dir):
    root, work = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="alerts-")
    for number, rest in enumerate((2, 0, 1)):
        alerts.alert_batch(Tables(spark, root).db_changes.filter(F.col("offset") % 3 == rest), number, work)
    got, want, _ = compare(sinks.read_keyed(spark, f"{work}/alerts"), duck(root), all_sql()["unpaid_order_alerts"])
    assert got == want
