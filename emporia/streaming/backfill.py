"""Dimension tables that follow their routing rules, whichever comes first: rule or change.

Changes are kept by source table, also while no rule covers them.  A new or
altered rule is applied to all of them; otherwise a batch routes its own changes
only.  Every stored cell names the rule it came from, so the cells of a rule that
is gone or altered no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import cdc, dimensions, state
from emporia.sources.sinks import complete_parts, merge_keyed, read_keyed, read_parts, write_part
from emporia.streaming.jobs import parsed_batch

RULE = ["source_table", "seq"]
ROW = ["sink_table", "row_key"]


def changes_and_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """The change topic and the rule changes as one stream, so that one checkpoint covers both."""
    return changes.withColumn("rule", F.lit(None).cast(rules.schema)).unionByName(
        rules.select(F.struct(*rules.columns).alias("rule")), allowMissingColumns=True)


def live_rules(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """The rules in force after a batch; one row for each source table."""
    rules = read_parts(spark, f"{out}/rules", "batch")
    return dimensions.route_rules_current(rules if upto is None else rules.filter(F.col("batch") <= upto))


def backfill_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """One batch of changes and rule changes: the stored cells brought up to date, rejects to quarantine."""
    spark = batch.sparkSession
    write_part(batch.filter("rule IS NOT NULL").select("rule.*"), f"{out}/rules", batch_id, "batch")
    parsed = parsed_batch(batch.filter("rule IS NULL"))
    write_part(parsed.filter("reason IS NOT NULL").select("offset", "value", "reason"), f"{out}/quarantine", batch_id, "batch")
    write_part(cdc.valid_changes(parsed).select("table_name", "offset", "op", "ts_ms", "image"), f"{out}/changes", batch_id, "batch", ["table_name"])

    live = live_rules(spark, out, batch_id).persist()
    # One rule for each source table at most: as many names as there are tables.
    altered = [r.source_table for r in live.join(live_rules(spark, out, batch_id - 1), RULE, "left_anti").select("source_table").collect()]
    known = read_parts(spark, f"{out}/changes", "batch").filter(
        (F.col("batch") == batch_id) | (F.col("batch") < batch_id) & F.col("table_name").isin(altered))
    routed = dimensions.under_rules(known.withColumnRenamed("table_name", "source_table"), live)
    cells = dimensions.dimension_cells(routed, RULE)

    def current(rows: DataFrame) -> DataFrame:
        return state.last_per_key(rows.join(live, RULE, "left_semi"), [*dimensions.CELL_KEY, *RULE], ["ts_ms", "offset"]).select(cells.columns)

    merge_keyed(cells, f"{out}/cells", ROW, current, batch_id)
    live.unpersist()


def dimension_tables(spark: SparkSession, out: str) -> DataFrame:
    """The rows of all dimension tables that a rule asks for now."""
    return dimensions.dimension_rows(read_keyed(spark, f"{out}/cells").join(live_rules(spark, out), RULE, "left_semi"))


def publish_tables(spark: SparkSession, out: str, database: str, version: int) -> None:
    """Makes a database list exactly the dimension tables that rules ask for, with the rules' columns.

    Their rows are stored as a new version; each table is a view of its part, so
    a table that is dropped takes no data along and returns with all its rows.
    """
    write_part(dimension_tables(spark, out), f"{out}/tables", version, partition_by=["sink_table"])
    wanted: dict[str, list[str]] = {}
    for rule in live_rules(spark, out).filter("sink_table IS NOT NULL").orderBy("seq").collect():
        wanted.setdefault(rule.sink_table, []).extend(rule.columns or [])

    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for view in spark.sql(f"SHOW VIEWS IN {quoted(database)}").filter("NOT isTemporary").collect():
        if view.viewName not in {name.lower() for name in wanted}:
            spark.sql(f"DROP VIEW {quoted(database)}.{quoted(view.viewName)}")
    folder = complete_parts(spark, f"{out}/tables")[version]
    filled = {r.sink_table for r in spark.read.schema("sink_table string").parquet(folder).distinct().collect()}
    for table, columns in wanted.items():
        fields = {c.lower(): c for c in reversed(columns) if c.lower() != "row_key"}
        values = ["row_key", *(f"cells['" + c.replace("\\", "\\\\").replace("'", "\\'") + f"'] AS {quoted(c)}" for c in reversed(fields.values()))]
        source = f"parquet.{quoted(folder)} WHERE sink_table = '{table}'" if table in filled else \
            "(SELECT '' AS row_key, map('', '') AS cells) WHERE false"
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table)} AS SELECT {', '.join(values)} FROM {source}")
