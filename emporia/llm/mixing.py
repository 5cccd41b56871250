"""Mixing sources of documents to target sizes by pivotal dependent rounding.

Every source gets a target number of words.  Each of its documents starts
with the same number of copies, target by source size, of which the whole
part is certain and the fraction has to be rounded.  Rounding takes two
documents at a time and moves words from one to the other, in a random
direction whose odds keep every document's expected share, until one of the
two holds all or nothing.  The source's sum never changes on the way.

The rounding runs as a tree of reductions: the documents of a source are
dealt into groups of bounded size, each group leaves at most one document
undecided, and those meet again in the next round.  A source with a third of
all rows therefore only has more groups.  Odds come from hashes of the keys,
so reruns agree.

Defined results: a null text has no words; documents without words are taken
zero times; a null source is a source of its own and sorts last; rows that
share a key round on their own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.words import WORD
from emporia.sources.staging import stage

#: Documents that meet in one group of a round.
GROUP = 4096


def source_targets(sizes: DataFrame, weights: list[int], total: float, most: float) -> DataFrame:
    """Shares ``total`` times all words among the sources by weight; no target exceeds ``most`` times its source.

    ``sizes`` has ``source`` and ``size`` for each document.  Sources in code
    point order take the weights in turn.  What a source can't take goes to
    the others by weight.  Sorted by how soon they fill up, the full sources
    come first, so sums over that order give the level that the others reach.
    The windows run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
              .withColumn("limit", most * F.col("source_size"))
              .withColumn("wanted", total * F.sum("source_size").over(everything)))
    by_filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_filling.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.col("wanted") - full) / open_weight)
    return levels.select("source", "source_size", "documents",
                         F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def pivotal(sizes: list[int], parts: list[float], draws: list[float]) -> list[float]:
    """Rounds the words ``parts`` taken of documents to nothing or all, but for one at most, and keeps their sum."""
    out, held = list(parts), None
    for i, size in enumerate(sizes):
        if not 0 < out[i] < size:
            continue
        if held is None:
            held = i
            continue
        gain = min(sizes[held] - out[held], out[i])  # what the held one can take from this one
        loss = min(out[held], size - out[i])
        if draws[i] * (gain + loss) < loss:
            filled = gain == sizes[held] - out[held]
            out[held], out[i] = (sizes[held], out[i] - gain) if filled else (out[held] + gain, 0.0)
        else:
            emptied = loss == out[held]
            out[held], out[i] = (0.0, out[i] + loss) if emptied else (out[held] - loss, size)
        if not 0 < out[held] < sizes[held]:
            held = i if 0 < out[i] < size else None
    return out


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["draw", "key"], kind="stable")
    draws = (group["draw"] % 1_000_003 / 1_000_003).tolist()
    return group.assign(part=pivotal(group["size"].tolist(), group["part"].tolist(), draws))


def mix(df: DataFrame, weights: list[int], total: float, most: int = 2, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Columns: the key, ``size`` (words of the text), ``source_size``,
    ``target``, ``taken`` (words taken, repeats counted) and ``copies``.  One
    document of a source can remain undecided at the end: ``taken`` counts the
    part of it that meets the target, and ``copies`` rounds it to the nearer
    number of whole texts.
    """
    sizes = stage(df.select(F.col(key).alias("key"), F.col(source).alias("source"),
                            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    targets = stage(source_targets(sizes, weights, total, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("whole", F.floor(rate))
             .withColumn("part", (rate - F.col("whole")) * F.col("size"))
             .withColumn("draw", F.xxhash64("key", "size")))
    columns = ["key", "source", "size", "source_size", "target", "documents", "whole", "part", "draw"]
    undecided, done = start.select(columns), []
    left = targets.agg(F.max("documents")).first()[0] or 0
    while left > 1:
        # Each round deals by other digits of the hash, in as many groups as the source still needs.
        groups = F.ceil(F.col("documents") / GROUP)
        spread = undecided.withColumn("group", F.pmod(F.xxhash64("draw", F.lit(left)), groups))
        turn = stage(spread.groupBy("source", "group").applyInPandas(_rounded, spread.schema).drop("group")
                     .withColumn("documents", groups), "rounded")
        left = -(-left // GROUP)
        is_open = (F.col("part") > 0) & (F.col("part") < F.col("size"))
        undecided = turn.filter(is_open)
        done.append(turn.filter(~is_open))
    for part in done:
        undecided = undecided.unionByName(part)
    return undecided.select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.round("part").cast("long")).alias("taken"),
        F.when(F.col("size") > 0, F.col("whole") + F.round(F.col("part") / F.col("size")).cast("long")).otherwise(0).alias("copies"))
