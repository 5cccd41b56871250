"""Parsing, quarantine and splitting of the app behaviour log topic.

Two parses serve different needs.  ``log_sections`` keeps each top-level
section as its JSON text, so the split streams re-emit records with their
original value types.  ``parse_logs`` reads sections as string maps for the
analytic jobs.  A job uses one of them and parses the topic once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators.parsing import whole_number, with_parsed
from emporia.schemas import APP_LOG, STR_MAP

_SECTIONS = ["common", "page", "start", "err", "displays", "actions", "ts"]
_RAW_SECTIONS = T.StructType(
    [T.StructField(s, T.StringType()) for s in _SECTIONS[:4]]
    + [T.StructField("displays", T.ArrayType(T.StringType())),
       T.StructField("actions", T.ArrayType(T.StringType())),
       T.StructField("ts", T.StringType())])


def _is_object(c: Column) -> Column:
    return F.coalesce(F.startswith(F.ltrim(c), F.lit("{")), F.lit(False))


def app_log_quarantine(raw: DataFrame) -> DataFrame:
    """Log rows that are null or not JSON objects, unchanged, with a reason."""
    is_obj = F.json_object_keys("value").isNotNull()
    reason = F.when(F.col("value").isNull(), "null").when(~is_obj, "not_json")
    return (raw.select("offset", "value", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _parsed_usable(raw: DataFrame, keep: list[str], schema, name: str) -> DataFrame:
    """Rows whose value is a JSON object, parsed once into ``name`` (see ``parsing``)."""
    parsed = with_parsed(raw, keep, _is_obj=F.json_object_keys("value").isNotNull(),
                         **{name: F.from_json("value", schema)})
    return parsed.filter(F.col("_is_obj")).drop("_is_obj")


def log_sections(raw: DataFrame) -> DataFrame:
    """Usable log rows with each section kept as JSON text."""
    return _parsed_usable(raw, ["offset", "kafka_ts", "value"], _RAW_SECTIONS, "s")


def _other_fields(value: Column) -> Column:
    """The record's fields beside the known sections, as ``"name":value`` text; null if there are none."""
    known = F.array(*[F.lit(s) for s in _SECTIONS])
    others = F.map_filter(F.try_parse_json(value).cast("map<string,variant>"),
                          lambda k, v: ~F.array_contains(known, k))
    text = F.regexp_extract(F.to_json(others), r"(?s)^\{(.*)\}$", 1)
    return F.when(F.size(F.array_except(F.json_object_keys(value), known)) > 0, text)


def _obj(*pairs: tuple[str | None, Column]) -> Column:
    """JSON object text from (key, JSON text) pairs, skipping null values; text without a key holds whole fields."""
    parts = [F.when(v.isNotNull(), F.concat(F.lit(f'"{k}":'), v)) if k else v for k, v in pairs]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _json_again(field: str, place: Column | None = None) -> Column:
    """JSON text of one field of the record, or of one element of it."""
    value = F.variant_get(F.try_parse_json("value"), f"$.{field}", "variant")
    return F.to_json(value if place is None else value.cast("array<variant>")[place])


def _element_texts(section: str) -> Column:
    """The elements of an array section as JSON text, whatever their type."""
    return F.transform(F.col(f"s.{section}"), lambda x, i: F.when(x.startswith("{") & x.endswith("}"), x).when(x.isNotNull(), _json_again(section, i)))


def app_log_split(raw: DataFrame) -> DataFrame:
    """Error, start, page, display and action streams of the behaviour log.

    Output ``offset, stream, item_no, record``.  A record with ``err`` goes
    whole to *err* and continues without it; a record with ``start`` goes to
    *start*; otherwise a record with ``page`` goes to *page* without its
    displays and actions, which become one *display* / *action* row each.
    Fields of a record that are none of the known sections stay in it.
    """
    s = log_sections(raw)
    common, page, start, err = (F.col(f"s.{k}") for k in ("common", "page", "start", "err"))
    ts = F.col("s.ts")
    has_err, has_start, has_page = _is_object(err), _is_object(start), _is_object(page)
    # Sections are read as text, which does not tell "1" from 1; values that may be texts are taken from the record again.
    quoted = F.col("value").rlike(r'"ts"\s*:\s*"')
    ts_text = F.when(ts.isNull(), F.lit(None).cast("string")).when(
        ts.try_cast("double").isNotNull() & ~quoted, ts).otherwise(_json_again("ts"))
    displays = _element_texts("displays")
    actions = _element_texts("actions")
    whole = [("common", common), ("page", page), ("start", start), ("err", err),
             ("displays", F.when(displays.isNotNull(), F.concat(F.lit("["), F.array_join(displays, ","), F.lit("]")))),
             ("actions", F.when(actions.isNotNull(), F.concat(F.lit("["), F.array_join(actions, ","), F.lit("]")))),
             ("ts", ts_text), (None, _other_fields(F.col("value")))]
    no_err = [p for p in whole if p[0] != "err"]
    page_only = [p for p in no_err if p[0] not in ("displays", "actions", "start")]
    heads = F.array(
        F.when(has_err, F.struct(F.lit("err").alias("stream"), F.lit(0).alias("item_no"),
                                 F.col("value").alias("record"))),
        F.when(has_start, F.struct(F.lit("start").alias("stream"), F.lit(0).alias("item_no"),
                                   _obj(*no_err).alias("record"))),
        F.when(~has_start & has_page, F.struct(F.lit("page").alias("stream"), F.lit(0).alias("item_no"),
                                               _obj(*page_only).alias("record"))),
    )
    is_page = ~has_start & has_page
    item = "struct<stream:string,item_no:int,record:string>"
    none = F.array().cast(f"array<{item}>")

    def items(arr: Column, stream: str, name: str, with_ts: bool) -> Column:
        def row(el: Column, i: Column) -> Column:
            parts = [("common", common), ("page", page), (name, el)] + ([("ts", ts_text)] if with_ts else [])
            return F.struct(F.lit(stream).alias("stream"), (i + 1).cast("int").alias("item_no"),
                            _obj(*parts).alias("record"))
        return F.when(is_page & arr.isNotNull(), F.transform(arr, row)).otherwise(none)

    # All rows of a record come from one array, so the record is parsed once.
    every = F.concat(F.filter(heads, lambda x: x.isNotNull()),
                     items(displays, "display", "display", True), items(actions, "action", "action", False))
    return s.select("offset", F.explode(every).alias("h")).select("offset", "h.stream", "h.item_no", "h.record")


def parse_logs(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable log rows with sections as string maps and a numeric ``ts``.

    Output ``offset, kafka_ts, common, page, start, err, displays, actions, ts``;
    ``ts`` is null when missing or not numeric.  Columns of ``raw`` named in
    ``keep`` come along.
    """
    return _parsed_usable(raw, ["offset", "kafka_ts", *keep], APP_LOG, "l").select(
        "offset", "kafka_ts", *keep, "l.common", "l.page", "l.start", "l.err", "l.displays", "l.actions",
        whole_number(F.col("l.ts")).alias("ts"))


def page_records(logs: DataFrame) -> DataFrame:
    """Records of the page stream: a page section and no start section."""
    return logs.filter(F.col("page").isNotNull() & F.col("start").isNull())


def with_page_fields(pages: DataFrame) -> DataFrame:
    """Lifts the common and page fields the summaries group and filter on."""
    c, p = F.col("common"), F.col("page")
    return pages.select(
        "offset", "kafka_ts", "ts",
        *[c[k].alias(k) for k in ("mid", "uid", "vc", "ch", "ar", "is_new")],
        *[p[k].alias(k) for k in ("page_id", "last_page_id", "item", "item_type")],
        p["during_time"].alias("during_time"))


def page_filter(pages: DataFrame, kind: str) -> DataFrame:
    """The page records one summary reads (on :func:`with_page_fields` rows).

    *search*: keyword searches with an item.  *home_detail*: home and product
    detail pages.  *login*: pages of a known user arriving from login or
    from nowhere.
    """
    if kind == "search":
        return pages.filter((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")
                            & F.col("item").isNotNull())
    if kind == "home_detail":
        return pages.filter(F.col("page_id").isin("home", "good_detail"))
    if kind == "login":
        return pages.filter((F.coalesce(F.col("uid"), F.lit("")) != "")
                            & (F.col("last_page_id").isNull() | F.col("last_page_id").isin("login", "")))
    raise ValueError(f"unknown page filter {kind!r}")


def session_paths(raw: DataFrame) -> DataFrame:
    """One row per app session (device and session id) with its pages in order.

    Reads page records with a numeric ``ts``; of records with the same stored
    value the lowest offset counts.  Pages follow ``ts``, then offset, so late
    records take their place.  A session becomes one row, so its pages are
    the only thing collected.
    """
    c, p = F.col("common"), F.col("page")
    stored = raw.withColumn("_digest", F.sha2("value", 256))
    pages = page_records(parse_logs(stored, ("_digest",))).select(
        c["mid"].alias("mid"), c["sid"].alias("sid"), c["uid"].alias("uid"), c["ch"].alias("ch"), "ts",
        p["page_id"].alias("page_id"), F.coalesce(whole_number(p["during_time"]), F.lit(0)).alias("dur"),
        "_digest", "offset").filter(F.col("ts").isNotNull() & (F.col("mid") != "") & (F.col("sid") != ""))
    once = pages.groupBy(*[x for x in pages.columns if x != "offset"]).agg(F.min("offset").alias("offset"))
    at = F.struct("ts", "offset")
    visits = once.groupBy("mid", "sid").agg(
        F.min_by("uid", F.when(F.col("uid") != "", at)).alias("uid"), F.min_by("ch", at).alias("ch"),
        F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"), F.count(F.lit(1)).alias("page_ct"),
        F.sum("dur").alias("dur_sum"), F.array_sort(F.collect_list(F.struct("ts", "offset", "page_id"))).alias("_pages"))
    return visits.select("mid", "sid", "uid", "ch", "start_ms", "end_ms", "page_ct", "dur_sum",
                         F.col("_pages.page_id").alias("pages"))


DEVICE_KEYS = ("ar", "ba", "ch", "md", "vc")


def device_search_events(logs: DataFrame, anonymous: str = "-1", drop_anonymous: bool = False) -> DataFrame:
    """Behaviour records reduced to user, time, device description and search word.

    A missing or empty uid becomes ``anonymous`` -- one shared profile, and
    usually the hottest key of the log; ``drop_anonymous`` leaves it out.
    ``os`` is the first word of ``common.os``; ``device`` keeps the area,
    brand, channel, model and version entries plus that os.
    """
    c = F.col("common")
    rows = logs.filter(c.isNotNull() & F.col("ts").isNotNull())
    uid = F.when(F.coalesce(c["uid"], F.lit("")) == "", F.lit(anonymous)).otherwise(c["uid"])
    os_word = F.when(c["os"].isNotNull(), F.regexp_extract(c["os"], r"^\s*(\S*)", 1))
    kept = F.map_filter(c, lambda k, v: k.isin(*DEVICE_KEYS))
    device = F.when(F.array_contains(F.map_keys(c), "os"),
                    F.map_concat(kept, F.create_map(F.lit("os"), os_word))).otherwise(kept)
    item = F.when(F.col("page")["item_type"] == "keyword", F.col("page")["item"])
    out = rows.select("offset", uid.alias("uid"), "ts", os_word.alias("os"),
                      device.alias("device"), item.alias("search_item"))
    if drop_anonymous:
        out = out.filter(F.col("uid") != anonymous)
    return out


def explode_displays(logs: DataFrame) -> DataFrame:
    """One ``(offset, common, page, display, ts)`` row per display of a page record."""
    return (page_records(logs)
            .select("offset", "common", "page", "ts", F.explode("displays").alias("display"))
            .select("offset", "common", "page", "display", "ts"))


def explode_actions(logs: DataFrame) -> DataFrame:
    """One ``(offset, common, page, action)`` row per action of a page record."""
    return (page_records(logs)
            .select("offset", "common", "page", F.explode("actions").alias("action")))
