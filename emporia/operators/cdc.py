"""Decoding and validation of the database change topic.

The topic holds Debezium-style JSON envelopes of every business table.  The
payload is parsed exactly once (``parse_changes``); validity, quarantine,
per-table routing and typed projections are all plain column expressions on
the parsed rows, so a job that needs several of them still reads and parses
the topic a single time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.operators.parsing import with_parsed
from emporia.schemas import CHANGE_ENVELOPE

BUSINESS_DB = "retail"
CHANGE_OPS = ("r", "c", "u", "d")

# Reasons a change-topic row is unusable, in the order they are tested.
REASONS = ("null", "not_json", "other_db", "bad_op", "empty_image")


def parse_changes(raw: DataFrame, db: str = BUSINESS_DB) -> DataFrame:
    """Parse the change topic once and tag each row with why it is unusable.

    Output: ``offset, kafka_ts, value, table_name, op, ts_ms, before, after,
    source, image, reason``; ``reason`` is null for a valid record.  The row
    image is ``before`` for a delete and ``after`` otherwise.
    """
    # A variant keeps numbers apart from strings: numbers come out in their
    # shortest plain form, quoted text as it was written.
    read = with_parsed(raw, ["offset", "kafka_ts", "value"],
                       _is_obj=F.json_object_keys("value").isNotNull(), _v=F.try_parse_json("value"))
    parsed = with_parsed(read, ["offset", "kafka_ts", "value", "_is_obj"], _e=F.struct(*[
        F.try_variant_get("_v", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in CHANGE_ENVELOPE]))
    image = F.when(F.col("_e.op") == "d", F.col("_e.before")).otherwise(F.col("_e.after"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.col("_is_obj"), F.lit("not_json"))
        .when(F.coalesce(F.col("_e.source")["db"], F.lit("")) != db, F.lit("other_db"))
        .when(~F.coalesce(F.col("_e.op").isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op"))
        .when(F.coalesce(F.size(image), F.lit(0)) <= 0, F.lit("empty_image"))
    )
    return parsed.select(
        "offset", "kafka_ts", "value",
        F.col("_e.source")["table"].alias("table_name"),
        F.col("_e.op").alias("op"),
        F.col("_e.ts_ms").try_cast("bigint").alias("ts_ms"),
        F.col("_e.before").alias("before"),
        F.col("_e.after").alias("after"),
        F.col("_e.source").alias("source"),
        image.alias("image"),
        reason.alias("reason"),
    )


def valid_changes(parsed: DataFrame) -> DataFrame:
    """The usable records of a parsed change topic, with their row image."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "value")


def decode_change_records(raw: DataFrame, db: str = BUSINESS_DB) -> DataFrame:
    """Typed change envelopes of the business database, one per valid row."""
    return valid_changes(parse_changes(raw, db)).select(
        "offset", "kafka_ts", "table_name", "op", "ts_ms", "before", "after")


def quarantine_bad_changes(raw: DataFrame, db: str = BUSINESS_DB) -> DataFrame:
    """Rows of the change topic that decoding rejects, unchanged, with a reason."""
    return (parse_changes(raw, db)
            .filter(F.col("reason").isNotNull())
            .select("offset", "value", "reason"))


def split_changes_by_table(raw: DataFrame, db: str = BUSINESS_DB) -> DataFrame:
    """Valid records with their source table, as the raw staging layer."""
    return (parse_changes(raw, db)
            .filter(F.col("reason").isNull())
            .select("table_name", "offset", "value"))


def changes_with_image(changes: DataFrame) -> DataFrame:
    """Adds the row image (``before`` for deletes) to decoded change records."""
    if "image" in changes.columns:
        return changes
    return changes.withColumn(
        "image", F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")))


def cdc_table(changes: DataFrame, table: str, ops: Iterable[str] | None = None,
              where: Column | None = None) -> DataFrame:
    """One table's change records (optionally some ops only), with ``image``."""
    out = changes_with_image(changes).filter(F.col("table_name") == table)
    if ops is not None:
        out = out.filter(F.col("op").isin(*list(ops)))
    if where is not None:
        out = out.filter(where)
    return out


def field(name: str, image: str = "image") -> Column:
    """A row-image cell as text."""
    return F.col(image)[name]


def latest_by(df: DataFrame, keys: list[str] | str, order: list[str] | str = "offset") -> DataFrame:
    """Per key, the whole row with the greatest ``order`` value.

    A ``max_by`` aggregation: it combines partially before the shuffle, so a
    key with a huge share of the rows costs no more than any other key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in rest])


def shortest_number_text(x: Column) -> Column:
    """A floating-point value as plain decimal text without a trailing ``.0`` (1000.0 -> 1000).

    Spark prints doubles with Java's shortest digits but adds ``.0`` to whole
    values and switches to scientific notation outside [1e-3, 1e7); those
    go through an exact decimal with trailing zeros removed.
    """
    plain = F.regexp_replace(x.cast("string"), r"\.0$", "")
    wide = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", "")
    sci = F.abs(x) >= F.lit(1e7)
    tiny = (F.abs(x) < F.lit(1e-3)) & (x != F.lit(0.0))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(sci | tiny, wide).otherwise(plain)


def cdc_snapshot(df: DataFrame, table: str, key: str, ts_ms: int,
                 db: str = BUSINESS_DB, rename: dict[str, str] | None = None,
                 drop: Iterable[str] = ()) -> DataFrame:
    """Rows of a table as ``op='r'`` snapshot change records.

    Each cell becomes text: numbers in shortest decimal form, timestamps as
    epoch milliseconds, nulls as null map values.
    """
    rename = rename or {}
    drop = set(drop)
    cols = [c for c in df.columns if c not in drop]
    entries = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        if dtype.startswith("timestamp"):
            text = F.unix_millis(F.col(c).cast("timestamp")).cast("string")
        elif dtype in ("float", "double"):
            text = shortest_number_text(F.col(c))
        else:
            text = F.col(c).cast("string")
        entries.extend([F.lit(rename.get(c, c)), text])
    return df.select(
        F.lit(table).alias("source_table"),
        F.col(key).cast("string").alias("row_key"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.create_map(*entries).alias("after"),
    )


def to_change_json(snap: DataFrame, db: str = BUSINESS_DB) -> DataFrame:
    """Snapshot records rendered as JSON change envelopes (the topic format)."""
    return snap.select(
        F.to_json(F.struct(
            F.lit(None).cast("map<string,string>").alias("before"),
            F.col("after"),
            F.create_map(F.lit("db"), F.lit(db), F.lit("table"), F.col("source_table")).alias("source"),
            F.col("op"),
            F.col("ts_ms"),
        ), {"ignoreNullFields": "false"}).alias("value"))
