"""Multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["db_changes", "app_logs", "sku_dim", "spu_dim", "brand_dim", "category_dim", "province_dim",
          "code_dict", "search_class_map", "route_rules", "age_weights", "word_list"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter, list[str]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    duck_rows = [dict(zip(cols, r)) for r in rel.fetchall()]
    spark_rows = [r.asDict(recursive=False) for r in spark_df.collect()]
    return rows_of(spark_rows, cols), rows_of(duck_rows, cols), cols
