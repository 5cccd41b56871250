"""Connected components of a large graph, by turns of minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.sources.staging import stage


def _to_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node around it.

    ``edges`` holds ``a > b``.  With ``keep_smaller`` only smaller
    neighbours and the node itself move (a small star), else only larger
    ones do (a large star); each keeps what is connected.  The smallest
    neighbour comes from an aggregation with partial sums in every input
    partition, and joins that may split a node with very many neighbours.
    """
    if keep_smaller:
        around = edges
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = around.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = around.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` in any order: each linked ``node`` and ``root``, the smallest node of its component.

    Large and small stars alternate until nothing changes, which takes a
    number of turns that grows with the logarithm of the graph.  Each turn is
    written to the shared staging folder, so a lost executor repeats one
    turn only.  Links of a node with itself and repeated links change
    nothing; nodes without another node have no row.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter(F.col("a") > F.col("b")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
        edges = stage(_to_smallest(_to_smallest(edges, keep_smaller=False), keep_smaller=True), "links")
