"""Inputs shared by several jobs: the parsed change topic and log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators.cdc import BUSINESS_DB, parse_changes, valid_changes
from emporia.operators.logs import parse_logs
from emporia.sources.staging import parallel_input, stage
from emporia.sources.tables import Tables


def changes(spark: SparkSession, root: str, db: str = BUSINESS_DB, staged: bool = True) -> DataFrame:
    """Valid change records (with row image and source map) of the business db.

    With ``staged`` the topic is parsed once and stored sorted by source
    table within each file, so a read of one table skips the row groups of
    the others through Parquet statistics (the table filter is pushed to
    the scan), and the JSON is parsed a single time.  Sorting rather than
    partitioning by table keeps one file per task instead of one per task
    and table.
    """
    raw = raw_changes(spark, root)
    valid = valid_changes(parse_changes(raw, db))
    if not staged:
        return valid
    return stage(valid.sortWithinPartitions("table_name"), "changes")


def raw_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change topic as stored (see :func:`parallel_input`)."""
    return parallel_input(Tables(spark, root).db_changes)


def raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """The behaviour-log topic as stored (see :func:`parallel_input`)."""
    return parallel_input(Tables(spark, root).app_logs)


def logs(spark: SparkSession, root: str, staged: bool = False) -> DataFrame:
    """Usable behaviour-log records with sections as string maps."""
    parsed = parse_logs(raw_logs(spark, root))
    return stage(parsed, "logs") if staged else parsed


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
