"""Intermediate tables written to the session's shared checkpoint folder.

A parsed topic that several branches of one job read is written once as a
Parquet table (partitioned, e.g. by source table) and read back: each
branch then scans only its partition instead of re-parsing the JSON, and
the lineage is cut, so a lost executor costs a re-read of the staged files
rather than a re-parse of the topic.

The folder is ``spark.checkpoint.dir`` of the session.  A session without
that setting stages below its warehouse folder, which every executor of a
cluster can reach as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def staging_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staged"


def staging_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the staging root, used by nothing else."""
    return f"{staging_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` once under the staging root and returns the table read back."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


TOPIC_PARTITIONS = "spark.emporia.topicPartitions"


def parallel_input(df: DataFrame) -> DataFrame:
    """Spreads a topic over as many partitions as ``TOPIC_PARTITIONS`` names, before it is parsed.

    Unset, as on a cluster, a topic is read split by split.  The setting helps
    where a whole topic lies in one file that can't be split.
    """
    parts = df.sparkSession.conf.get(TOPIC_PARTITIONS, None)
    return df.repartition(int(parts)) if parts else df
