"""Access to a folder of stored topics and dimension tables.

A *root* is a folder holding one Parquet dataset per table, named
``<root>/<table>.parquet``: the two topics ``db_changes`` and ``app_logs``
(``offset, value, kafka_ts``) and the dimension and reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Tables:
    """Lazy readers for the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def dim_scan(dim: DataFrame, key: str, keys=None, limit: int | None = None) -> DataFrame:
    """A dimension read whole, by a list of row keys, or its first ``limit`` keys.

    ``keys`` may be a Python list (pushed down as an ``IN`` filter) or a
    one-column DataFrame of keys (a semi join, for key sets of any size).
    """
    out = dim
    if keys is not None:
        if isinstance(keys, DataFrame):
            kcol = keys.columns[0]
            out = out.join(keys.select(F.col(kcol).alias(key)).distinct(), key, "left_semi")
        else:
            out = out.filter(F.col(key).isin(list(keys)))
    if limit is not None:
        out = out.orderBy(key).limit(limit)
    return out


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of a SQL query on a JDBC source, with its column aliases."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
