"""Net sales kept by corrections, and keyed tables of which a batch rewrites only a part."""

from __future__ import annotations

import json
import tempfile
from emporia.sources import sinks
from emporia.streaming import jobs


def _order(offset, op, **cells):
    image = {"id": 1, "total_amount": "10.00", "create_time": 1772294400000, "province_id": 5, **cells}
    value = {"before": image if op == "d" else None, "after": None if op == "d" else image, "source": {"db": "retail", "table": "order_info"}, "op": op, "ts_ms": offset}
    return offset, json.dumps(value), None


def test_a_moved_order_leaves_its_old_group(spark):
    work = tempfile.mkdtemp(prefix="net-sales-")
    batches = [[_order(1, "c"), _order(2, "c", id=2)], [_order(3, "u", province_id=None, total_amount="12.50")], [_order(4, "d", id=2)]]
    groups = []
    for number, rows in enumerate(batches):
        jobs.net_sales_batch(spark.createDataFrame(rows, "offset long, value string, kafka_ts timestamp"), number, work)
        groups.append({r.province_id: (r.order_ct, float(r.order_amount)) for r in sinks.read_keyed(spark, f"{work}/groups").collect()})
    assert groups == [{"5": (2, 20.0)}, {"5": (1, 10.0), None: (1, 12.5)}, {None: (1, 12.5)}]
    corrections = sinks.read_parts(spark, f"{work}/corrections", "batch").filter("batch = 1").collect()
    assert sorted((str(r.province_id), r.order_ct, float(r.order_amount)) for r in corrections) == [("5", -1, -10.0), ("None", 1, 12.5)]


def test_a_batch_rewrites_only_its_buckets(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    sinks.write_upsert(spark.range(2000).selectExpr("cast(id as string) id", "0 o", "id v"), path, "id", "o")
    before = {r.bucket: r.folder for r in sinks._index(spark, path)}
    sinks.write_upsert(spark.createDataFrame([("7", 1, -1)], "id string, o int, v long"), path, "id", "o", version=4)
    after = {r.bucket: r.folder for r in sinks._index(spark, path)}
    assert len(before) == sinks.BUCKETS + 1 and sum(before[b] != after[b] for b in before) == 1
    rows = {r.id: r.v for r in sinks.read_keyed(spark, path).collect()}
    assert len(rows) == 2000 and rows["7"] == -1 and rows["8"] == 8
    assert sinks.read_keyed(spark, path, 3).filter("v = -1").count() == 0


def test_a_table_whose_rows_all_go_stays_readable(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    rows = spark.createDataFrame([("1", 1, False)], "id string, o int, gone boolean")
    sinks.write_upsert(rows, path, "id", "o", "gone")
    sinks.write_upsert(rows.selectExpr("id", "2 o", "true gone"), path, "id", "o", "gone")
    assert sinks.read_keyed(spark, path).columns == ["id", "o", "gone"] and sinks.read_keyed(spark, path).count() == 0
