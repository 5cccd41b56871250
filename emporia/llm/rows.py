"""Taking rows of a wide table by number, without moving the others' columns.

A join of all documents with the numbers of those wanted would send every
text over the network and through the disk.  Here the wanted numbers become
bits, and 64 neighbouring rows share one long.  Such a table is small enough
to broadcast even for many millions of rows, so each text stays in the task
that reads it.  Where it exceeds what the session broadcasts, Spark joins by
shuffle, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.sources.staging import stage


def taken(rows: DataFrame, wanted: DataFrame, number: str, copies: str | None = None) -> DataFrame:
    """The rows whose ``number`` is in ``wanted``, each once or as often as its column ``copies`` says there.

    ``number`` is a long that no two rows share.
    """
    times = F.sequence(F.lit(1), F.col(copies).cast("int")) if copies else F.array(F.lit(1))
    wanted = wanted.filter(F.col(copies) > 0) if copies else wanted
    place = F.col("number").bitwiseAND(F.lit(63)).cast("int")
    bits = stage(wanted.select(F.col(number).alias("number"), F.explode(times).alias("time"))
                 .groupBy(F.shiftright("number", 6).alias("block"), "time")
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
                 .select("block", "bits"), "wanted-rows")
    at = rows[number]
    return (rows.join(bits, F.shiftright(at, 6) == bits["block"])
            .filter(F.getbit(bits["bits"], at.bitwiseAND(F.lit(63)).cast("int")) == 1)
            .drop(bits["block"], bits["bits"]))
