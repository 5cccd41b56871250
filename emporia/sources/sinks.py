"""Writers of the warehouse outputs.

Tables that grow by numbered parts lie below one folder:
``<path>/version=<n>/attempt=<id>/``.  Only an attempt with Spark's ``_SUCCESS``
marker counts, and each try writes a folder of its own: what a dead write left
behind is neither read nor in the way.  A part that is complete is not written
again, which makes replays harmless.

Keyed tables (facts with a primary key, dimension tables) are kept in buckets by
key.  A batch reads and rewrites only the buckets that its rows fall into; an
index, one small part for each version, says where each bucket lies now.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import dimensions
from emporia.operators.state import last_per_key
from emporia.sources.staging import stage


def complete_parts(spark: SparkSession, path: str, part: str = "version") -> dict[int, str]:
    """The folder of each numbered part of a table whose write was finished."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{part}=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(str(f.getPath().getParent()) for f in found)
    return {int(re.search(rf"/{part}=(-?\d+)/attempt=", f)[1]): f for f in reversed(folders)}


def write_part(df: DataFrame, path: str, number: int, part: str = "version", partition_by=()) -> None:
    """Writes one numbered part of a table, unless a finished write of it exists."""
    if number not in complete_parts(df.sparkSession, path, part):
        df.write.partitionBy(*partition_by).parquet(f"{path}/{part}={number}/attempt={uuid.uuid4().hex}")


def read_parts(spark: SparkSession, path: str, part: str = "version") -> DataFrame:
    """All finished parts of a table, with their number."""
    return spark.read.option("basePath", path).parquet(*complete_parts(spark, path, part).values()).drop("attempt")


#: Buckets of a new keyed table.  A table keeps its number.
BUCKETS = 32


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _index(spark: SparkSession, path: str, upto: int | None = None) -> list[Row]:
    """Where each bucket lies in the newest version, or the newest up to a number: one row for each bucket, and one with the schema."""
    versions = {n: folder for n, folder in complete_parts(spark, f"{path}/index").items() if upto is None or n <= upto}
    return spark.read.parquet(versions[max(versions)]).collect() if versions else []


def _read_buckets(spark: SparkSession, index: list[Row], touched: set[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(index[0].schema))
    folders = [r.folder for r in index if r.folder and (touched is None or r.bucket in touched)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str, upto: int | None = None, near: DataFrame | None = None, by: list[str] = ()) -> DataFrame | None:
    """The current rows of a keyed table, or those of its newest version up to ``upto``; None before its first version.

    ``near`` holds values of the columns ``by`` that the table is bucketed by;
    only their buckets are read.
    """
    index = _index(spark, path, upto)
    if index:
        touched = {r[0] for r in near.select(_bucket(by, index[0].buckets)).distinct().collect()} if near is not None else None
        return _read_buckets(spark, index, touched)
    versions = complete_parts(spark, path)
    return spark.read.parquet(versions[max(versions)]) if versions else None


def merge_keyed(df: DataFrame, path: str, by: list[str], combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
    """Merges rows into a keyed table and returns the version written.

    ``combine`` gets the new rows together with the stored rows of their buckets
    and returns the rows to keep; it must treat each value of ``by`` on its own.
    With an explicit ``version`` (for example a streaming batch id) one that is
    complete is left as it is, so replaying a batch changes nothing.
    """
    spark = df.sparkSession
    done = max(complete_parts(spark, f"{path}/index"), default=None)
    target = version if version is not None else (0 if done is None else done + 1)
    if done is not None and target <= done:
        return target
    index = _index(spark, path)
    buckets = index[0].buckets if index else BUCKETS
    # Read twice: from files, which tasks share out by size, and not from memory, where a task has all that it computed.
    incoming = stage(df, "incoming")
    touched = {r[0] for r in incoming.select(_bucket(by, buckets)).distinct().collect()}
    stored = _read_buckets(spark, index, touched).select(df.columns) if index else incoming.limit(0)
    merged = combine(stored.unionByName(incoming))
    attempt = f"{path}/rows/version={target}/attempt={uuid.uuid4().hex}"
    # Rebalanced, a large bucket becomes several files and a small one a single file.
    merged.withColumn("_bucket", _bucket(by, buckets)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(attempt)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{attempt}/_bucket=*")
    written = [str(f.getPath()) for f in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []]
    places = {r.bucket: r.folder for r in index if r.folder and r.bucket not in touched} | {int(f.rsplit("=", 1)[1]): f for f in written}
    rows = [(b, folder, buckets, merged.schema.json()) for b, folder in [(-1, None), *sorted(places.items())]]
    write_part(spark.createDataFrame(rows, "bucket int, folder string, buckets int, schema string").coalesce(1), f"{path}/index", target)
    return target


def write_upsert(df: DataFrame, path: str, key, order, deleted: str | None = None, version: int | None = None) -> int:
    """Merges rows into a keyed table (see :func:`merge_keyed`): the last row per key (by ``order``) wins.

    Rows whose ``deleted`` column is true are tombstones: they remove their key.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def last(rows: DataFrame) -> DataFrame:
        found = last_per_key(rows, keys, order).select(df.columns)
        return found.filter(~F.coalesce(F.col(deleted), F.lit(False))) if deleted else found
    return merge_keyed(df, path, keys, last, version)


def write_summary(df: DataFrame, path: str, partition: str = "cur_date", fmt: str = "parquet") -> None:
    """Appends summary rows to a serving table partitioned by ``partition``."""
    df.write.mode("append").partitionBy(partition).format(fmt).save(path)


def snake_case(name: str) -> str:
    """``orderAmount`` -> ``order_amount``; names already in snake case are unchanged."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def to_snake_json(df: DataFrame, exclude=(), out: str = "value") -> DataFrame:
    """Each row as JSON text with snake_case field names, leaving out helper columns."""
    keep = [c for c in df.columns if c not in set(exclude)]
    return df.select(F.to_json(F.struct(*[F.col(c).alias(snake_case(c)) for c in keep])).alias(out))


def write_topic(df: DataFrame, path: str | None = None, fmt: str = "json",
                kafka: dict | None = None, value: str | None = None) -> None:
    """Appends rows to a topic as JSON values.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``topic``) the rows
    go to Kafka; otherwise to files at ``path`` (``fmt`` json, text or
    parquet).  ``value`` names a column that already holds the JSON text.
    """
    payload = df.select(F.col(value).alias("value")) if value else df.select(
        F.to_json(F.struct(*df.columns)).alias("value"))
    if kafka:
        payload.write.format("kafka").options(**kafka).save()
    elif fmt == "text":
        payload.write.mode("append").text(path)
    else:
        payload.write.mode("append").format(fmt).save(path)


def write_routed(df: DataFrame, topic_col: str, path: str | None = None, kafka: dict | None = None,
                 value: str = "value") -> None:
    """Sends each row to the topic (or folder) its ``topic_col`` names."""
    if kafka:
        df.select(F.col(topic_col).alias("topic"), F.col(value).alias("value")).write.format(
            "kafka").options(**kafka).save()
    else:
        df.write.mode("append").partitionBy(topic_col).parquet(path)


def write_dimensions(routed: DataFrame, path: str, version: int | None = None) -> int:
    """Merges routed dimension changes into the stored cells, each kept with its time.

    A late change replaces no newer cell and brings back no row deleted
    since; ``dimensions.dimension_rows`` turns the stored cells into rows.
    """
    return write_upsert(dimensions.dimension_cells(routed), path, dimensions.CELL_KEY, ["ts_ms", "offset"],
                        version=version)
