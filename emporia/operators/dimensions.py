"""Dimension tables: routing rules, their sync from changes, and lookups.

Dimensions are small, keyed tables.  Lookups are left joins that keep the
fact row on a miss; Spark broadcasts a dimension side when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by
adaptive execution) and shuffles both sides otherwise, so no join here
forces a broadcast of a table whose size is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.cdc import changes_with_image
from emporia.operators.state import last_per_key


# --- routing rules -----------------------------------------------------------

def route_rules_current(rules: DataFrame) -> DataFrame:
    """The live routing rule of each source table after all rule changes.

    The last change in ``seq`` order decides; a delete leaves no rule.
    ``columns`` is the comma list split as written, spaces included.
    """
    last = last_per_key(rules.filter(F.col("source_table").isNotNull()), "source_table", "seq")
    live = last.filter(F.col("op") != "d")
    return live.select("source_table", "sink_table", "sink_columns",
                       F.split(F.col("sink_columns"), ",").alias("columns"),
                       "sink_family", "sink_row_key", "seq")


def dimension_table_lifecycle(rules: DataFrame) -> DataFrame:
    """Which sink tables exist after all rule changes, and since which change.

    ``r``/``c`` create a table if absent, ``d`` drops it, ``u`` changes
    nothing.  ``created_seq`` is the first create after the last drop.
    """
    ddl = rules.filter(F.col("op").isin("r", "c", "d") & F.col("sink_table").isNotNull())
    per = ddl.groupBy("sink_table").agg(
        F.max_by("op", "seq").alias("_last_op"),
        F.max(F.when(F.col("op") == "d", F.col("seq"))).alias("_last_drop"))
    creates = ddl.filter(F.col("op").isin("r", "c")).select("sink_table", "seq")
    first_create = (creates.join(per.select("sink_table", "_last_drop"), "sink_table")
                    .filter(F.col("_last_drop").isNull() | (F.col("seq") > F.col("_last_drop")))
                    .groupBy("sink_table").agg(F.min("seq").alias("_first_create")))
    named = rules.filter(F.col("sink_table").isNotNull()).select("sink_table").distinct()
    out = named.join(per, "sink_table", "left").join(first_create, "sink_table", "left")
    exists = F.coalesce(F.col("_last_op").isin("r", "c"), F.lit(False))
    return out.select("sink_table", exists.alias("exists"),
                      F.when(exists, F.col("_first_create")).alias("created_seq"))


def rules_at_change(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Each change with the rule in force for its table at the change's ``ts_ms``.

    That is the last rule change, by ``ts_ms`` and then ``seq``, that is not
    later than the change; a delete leaves no rule.  Snapshot rules count as
    earlier than everything.  The rule changes of a table travel as one array,
    so every change meets one row and picks its rule in place.
    """
    history = rules.filter(F.col("source_table").isNotNull()).groupBy(F.col("source_table").alias("table_name")).agg(
        F.array_sort(F.collect_list(F.struct(
            (F.col("op") != "r").alias("dated"), "ts_ms", "seq", F.col("op").alias("rule_op"), "sink_table",
            F.split("sink_columns", ",").alias("columns"), "sink_row_key"))).alias("_rules"))
    ch = changes.select("offset", "table_name", "op", "ts_ms", "image").filter(F.col("ts_ms").isNotNull())
    past = F.filter("_rules", lambda r: ~r["dated"] | (r["ts_ms"] <= F.col("ts_ms")))
    picked = ch.join(history, "table_name").withColumn("_r", F.try_element_at(past, F.lit(-1)))
    return picked.filter(F.col("_r.rule_op") != "d").select(
        "offset", "op", "ts_ms", "image", "_r.sink_table", "_r.columns", "_r.sink_row_key")


def route_dimensions(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes of routed tables, tagged with sink table and row key, cells pruned.

    Output ``offset, ts_ms, op, sink_table, row_key, cells``; ``cells`` keeps
    only the rule's columns (exact names).
    """
    return _routed(rules_at_change(changes_with_image(changes), rules))


def _routed(ruled: DataFrame, keep: list[str] = ()) -> DataFrame:
    return ruled.select(
        "offset", "ts_ms", "op", "sink_table",
        F.col("image")[F.col("sink_row_key")].alias("row_key"),
        F.map_filter("image", lambda k, v: F.array_contains(F.col("columns"), k)).alias("cells"), *keep,
    ).filter(F.col("row_key").isNotNull())


def under_rules(changes: DataFrame, live: DataFrame) -> DataFrame:
    """Changes routed by the rule that their ``source_table`` has now, whenever they were made.

    As :func:`route_dimensions`, with the rule's ``source_table`` and ``seq``.
    """
    return _routed(changes.join(live, "source_table"), ["source_table", "seq"])


CELL_KEY = ["sink_table", "row_key", "field"]


def dimension_cells(routed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Every cell that routed changes set, and every delete as a cell without a field name.

    Null and empty values set nothing.  Of the cells with equal ``CELL_KEY``
    only the last by ``ts_ms`` and ``offset`` matters, so they can be merged
    in any order and any number of times.  Columns named in ``keep`` come along.
    """
    deleted = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value")))
    kept = F.transform(F.map_entries(F.map_filter("cells", lambda k, v: F.coalesce(v, F.lit("")) != "")),
                       lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value")))
    return routed.select("sink_table", "row_key", "ts_ms", "offset", *keep,
                         F.inline(F.when(F.col("op") == "d", deleted).otherwise(kept)))


def dimension_rows(cells: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Rows of every dimension table: the last value of each cell set after the row's last delete.

    A row exists while it has a cell, as in a wide-column store.  With
    ``rules``, a deleted rule drops its sink table with all that was written
    before.  A row key with many changes needs no sort: they are aggregated.
    """
    if rules is not None:
        drops = rules.filter((F.col("op") == "d") & F.col("sink_table").isNotNull()).groupBy("sink_table").agg(
            F.max("ts_ms").alias("_dropped"))
        cells = cells.join(drops, "sink_table", "left").filter(
            F.col("_dropped").isNull() | (F.col("ts_ms") >= F.col("_dropped")))
    at = F.struct("ts_ms", "offset")
    last = cells.groupBy(*CELL_KEY).agg(F.max(at).alias("at"), F.max_by("value", at).alias("value"))
    rows = last.groupBy("sink_table", "row_key").agg(
        F.max(F.when(F.col("field").isNull(), F.col("at"))).alias("_deleted"),
        F.array_sort(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value", "at")))).alias("_set"))
    alive = F.filter("_set", lambda c: F.col("_deleted").isNull() | (c["at"] > F.col("_deleted")))
    return rows.select("sink_table", "row_key", F.map_from_entries(
        F.transform(alive, lambda c: F.struct(c["field"], c["value"]))).alias("cells")).filter(F.size("cells") > 0)


def dim_apply_changes(routed: DataFrame) -> DataFrame:
    """Rows of every dimension table after applying routed changes in ``(ts_ms, offset)`` order."""
    return dimension_rows(dimension_cells(routed))


def dimension_sync(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Every routed dimension table, merged from the change stream and the rule changes."""
    return dimension_rows(dimension_cells(route_dimensions(changes, rules)), rules)


# Tables whose rows are kept with their history, and the field that names a row.
HISTORY_KEYS = {"user_info": "id", "sku_info": "id", "spu_info": "id", "base_trademark": "id",
                "base_category1": "id", "base_category2": "id", "base_category3": "id",
                "base_province": "id", "base_dic": "dic_code"}


def dimension_history(changes: DataFrame, keys: dict[str, str] = HISTORY_KEYS) -> DataFrame:
    """Every version of each dimension row with the time it was valid.

    Of changes at the same ``ts_ms`` the last by offset counts.  A change that
    alters no non-null field starts no version; a delete ends the last one.
    The window of a row holds its own changes only, sorted on disk if need be.
    """
    names = F.create_map(*[F.lit(x) for pair in keys.items() for x in pair])
    rows = changes_with_image(changes).filter(F.col("table_name").isin(*keys)).select(
        "table_name", F.col("image")[names[F.col("table_name")]].alias("row_key"), "ts_ms", "offset",
        F.when(F.col("op") != "d", F.array_sort(F.map_entries(F.map_filter("image", lambda k, v: v.isNotNull()))))
        .alias("fields")).filter(F.col("row_key").isNotNull() & F.col("ts_ms").isNotNull())
    row = ["table_name", "row_key"]
    states = last_per_key(rows, [*row, "ts_ms"], "offset").drop("offset")
    in_time = Window.partitionBy(*row).orderBy("ts_ms")
    # A deleted row has null fields, as has a row before its first change.
    turns = states.withColumn("_before", F.lag("fields").over(in_time)).filter(~F.col("fields").eqNullSafe(F.col("_before")))
    spans = turns.withColumn("valid_to", F.lead("ts_ms").over(in_time)).filter(F.col("fields").isNotNull())
    return spans.select(*row, F.col("ts_ms").alias("valid_from"), "valid_to", F.map_from_entries("fields").alias("fields"))


# --- product hierarchy ---------------------------------------------------------

def category_hierarchy(category: DataFrame) -> DataFrame:
    """Level-3 categories with their level-2 and level-1 ancestors' names."""
    c3 = category.filter(F.col("level") == 3).select(
        "id", F.col("name").alias("b3name"), F.col("parent_id").alias("category2_id"))
    c2 = category.filter(F.col("level") == 2).select(
        F.col("id").alias("category2_id"), F.col("name").alias("b2name"),
        F.col("parent_id").alias("category1_id"))
    c1 = category.filter(F.col("level") == 1).select(
        F.col("id").alias("category1_id"), F.col("name").alias("b1name"))
    return (c3.join(c2, "category2_id", "inner").join(c1, "category1_id", "inner")
            .select("id", "b3name", "category2_id", "b2name", "category1_id", "b1name"))


def sku_snowflake_ids(sku: DataFrame, spu: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """One row per sku with spu, trademark and three category ids and names.

    Lookups follow the sku's own row: spu by ``spu_id``, trademark by
    ``tm_id``, category 3 by ``category3_id``, then parents.  A miss makes
    that level and every level above it null (the parent id comes from the
    row that was missed).  Ids are text, as in facts.  The dimensions are
    joined to each other once, so a fact needs one join to get every name.
    """
    s = sku.select(F.col("id").alias("_sku"), "sku_name", F.col("spu_id").alias("_spu"),
                   F.col("tm_id").alias("_tm"), F.col("category3_id").alias("_c3"))
    p = spu.select(F.col("id").alias("_spu"), "spu_name", F.lit(True).alias("_hp"))
    b = brand.select(F.col("id").alias("_tm"), F.col("tm_name").alias("trademark_name"),
                     F.lit(True).alias("_hb"))
    c3 = category.filter(F.col("level") == 3).select(
        F.col("id").alias("_c3"), F.col("name").alias("category3_name"),
        F.col("parent_id").alias("_c2"), F.lit(True).alias("_h3"))
    c2 = category.filter(F.col("level") == 2).select(
        F.col("id").alias("_c2"), F.col("name").alias("category2_name"),
        F.col("parent_id").alias("_c1"), F.lit(True).alias("_h2"))
    c1 = category.filter(F.col("level") == 1).select(
        F.col("id").alias("_c1"), F.col("name").alias("category1_name"), F.lit(True).alias("_h1"))
    j = (s.join(p, "_spu", "left").join(b, "_tm", "left")
         .join(c3, "_c3", "left").join(c2, "_c2", "left").join(c1, "_c1", "left"))
    return j.select(
        F.col("_sku").cast("string").alias("sku_id"), "sku_name",
        F.when(F.col("_hp"), F.col("_spu").cast("string")).alias("spu_id"), "spu_name",
        F.when(F.col("_hb"), F.col("_tm").cast("string")).alias("trademark_id"), "trademark_name",
        F.when(F.col("_h1"), F.col("_c1").cast("string")).alias("category1_id"), "category1_name",
        F.when(F.col("_h2"), F.col("_c2").cast("string")).alias("category2_id"), "category2_name",
        F.when(F.col("_h3"), F.col("_c3").cast("string")).alias("category3_id"), "category3_name",
    )


def sku_snowflake(sku: DataFrame, spu: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Every sku resolved to its spu, brand and three category level names."""
    ids = sku_snowflake_ids(sku, spu, brand, category)
    return ids.select(F.col("sku_id").cast("bigint").alias("sku_id"), "sku_name", "spu_name",
                      F.col("trademark_name").alias("tm_name"), "category3_name",
                      "category2_name", "category1_name")


def dim_lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str, columns: list[str]) -> DataFrame:
    """Adds a dimension's columns by key; a miss keeps the row with nulls."""
    d = dim.select(F.col(dim_key).cast("string").alias("_dk"), *columns)
    return df.join(d, F.col(key).cast("string") == F.col("_dk"), "left").drop("_dk")
