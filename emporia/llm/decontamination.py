"""Passages of benchmark items in documents, found by winnowing.

A window is a run of so many item words; a shorter item is one window as a
whole.  A document word is hit if it lies in an occurrence of any window.

Winnowing finds where to look.  Of the k-grams of a text, the one with the
smallest hash is kept in every run of ``w`` neighbours.  Two texts that share
``k + w - 1`` words then keep the same k-gram of the shared span, so a join of
kept hashes misses no shared window, though two thirds of all k-grams are left
out.  Each hit is extended to the windows around it, and these are compared
word by word with those of the items.

All steps are DataFrame operations.  Documents and items meet in joins on
hashes and phrases only, so the work grows with the texts and the occurrences.

Defined results: a null text, or one without a word, has no windows and no
hits; repeated items count once for each id; an item without an id marks words
but is not listed; documents that share a key are rows of their own.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.sources.staging import stage

#: Words consist of digits, letters and every sign beyond ASCII; these signs stand between them.
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: str) -> Column:
    """The words of a text in lower case (A-Z)."""
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BETWEEN, string.ascii_lowercase + " " * len(BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` refers to it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def shares(window: int) -> list[int]:
    """Lengths that windows are found by: the full one, and smaller ones for short items."""
    return [window >> i for i in range(window.bit_length())]


def sliding(values: Column, size: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with the ``size - 1`` after it, as far as there are so many; the parts of a join may overlap."""
    def joined(step: int) -> Callable[[Column], Column]:
        return lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), join)

    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = bound(values, joined(step))
        covered += step
    return bound(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - size + 1, F.lit(0))))


def grams(hashes: Column, length: int) -> Column:
    """Hashes of the k-grams of word hashes, k being half of ``length``."""
    return sliding(hashes, (length + 1) // 2, lambda a, b: F.xxhash64(a, b))


def winnowed(hashes: Column, length: int) -> Column:
    """The k-gram hashes that winnowing keeps, so that texts which share any ``length`` words share one."""
    return F.array_distinct(sliding(grams(hashes, length), length // 2 + 1, lambda a, b: F.least(a, b)))


def item_windows(items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """The windows of all items: ``item``, ``phrase`` (its words joined by spaces) and ``length``."""
    split = items.select(F.col(key).cast("string").alias("item"), words(text).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return split.select("item", length.alias("length"), F.explode(F.transform(
        starts, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("phrase")).distinct()


def contamination(documents: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``items`` lists the ids of items with windows in the document, sorted as
    strings; ``spans`` holds the word places of these windows, end exclusive.
    """
    windows = stage(item_windows(items, window, item_key, item_text), "item-windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # as many as a window has words at most
    by_share = {share: [n for n in lengths if max(s for s in shares(window) if s <= n) == share] for share in shares(window)}
    by_share = {share: found for share, found in by_share.items() if found}

    # Kept k-grams of every window on one side and of whole texts on the other.
    def hashes(of: Column) -> Column:
        return F.transform(of, lambda x: F.xxhash64(x))

    marks = {share: windows.filter(F.col("length").isin(found)).select(F.explode(winnowed(hashes(F.split("phrase", " ")), share)).alias("hash")).distinct()
             for share, found in by_share.items()}
    prepared = stage(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), bound(words(text), lambda x: F.struct(
            F.size(x).cast("long").alias("n_words"),
            bound(hashes(x), lambda h: F.struct(F.lit(0), *[winnowed(h, share).alias(f"of_{share}") for share in marks])).alias("kept"))).alias("found"))
        .select("row", "key", "text", "found.*"), "winnowed")
    nothing = prepared.select("row", F.lit(0).alias("share"), F.lit(0).alias("place")).limit(0)
    hits = nothing
    for share, of in marks.items():
        candidates = prepared.select("row", F.explode(f"kept.of_{share}").alias("hash")).join(of, "hash", "left_semi").select("row").distinct()
        places = (prepared.select("row", "text").join(candidates, "row", "left_semi")
                  .select("row", F.posexplode(grams(hashes(words("text")), share)).alias("place", "hash")).join(of, "hash", "left_semi"))
        hits = hits.unionByName(places.select("row", F.lit(share).alias("share"), "place"))
    hits = hits.groupBy("row").agg(F.collect_list(F.struct("share", "place")).alias("hits"))

    # Every window that holds a hit, compared as a whole.
    def around(split: Column, hit: Column) -> Column:
        def starts(share: int, n: int) -> Column:
            first, last = F.greatest(hit["place"] + (share + 1) // 2 - n, F.lit(0)), F.least(hit["place"], F.size(split) - n)
            fits = (hit["share"] == share) & (first <= last)
            return F.when(fits, F.transform(F.sequence(first, last), lambda i: F.struct(i.alias("start"), (i + n).alias("stop"))))
        none = F.array().cast("array<struct<start:int,stop:int>>")
        return F.concat(none, *[F.coalesce(starts(share, n), none) for share, found in by_share.items() for n in found])

    def phrases(split: Column) -> Column:
        places = F.array_distinct(F.flatten(F.transform("hits", lambda hit: around(split, hit))))
        return F.transform(places, lambda p: F.struct(
            p.alias("span"), F.array_join(F.slice(split, p["start"] + 1, p["stop"] - p["start"]), " ").alias("phrase")))

    near = (prepared.select("row", "text").join(hits, "row")
            .select("row", F.explode(bound(words("text"), phrases)).alias("near")).select("row", "near.span", "near.phrase"))
    marked = (near.join(windows.select("phrase", "item"), "phrase").groupBy("row")
              .agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("hit")), lambda done, span: F.struct(
        F.greatest(done["upto"], span["stop"]).alias("upto"),
        (done["hit"] + F.greatest(span["stop"] - F.greatest(done["upto"], span["start"]), F.lit(0))).alias("hit")), lambda done: done["hit"])
    return (prepared.select("row", "key", "n_words").join(marked, "row", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans")))
