"""The prefix tree of chat conversations: what a cache of shared beginnings would save.

A node is a distinct sequence of first turns, and its members are the
conversations that start with it.  Identical conversations first collapse into
one weighted sequence.  Sequences that no other continues are the leaves (an
anti-join with all proper prefixes).  Counts of a node are then sums over the
weighted sequences that pass it.

A sequence is known by 128 bits: the hashes of its turns, each bound to its
place, joined by exclusive or.  A node's parent is thus its own value without
the last turn, and no text is moved after its hash is taken.

Sums over the nodes below a node need no walk through the tree.  Every node
belongs to its smallest member, whose nodes form the lower end of its path.
Below a node lie all nodes of its other members, and those of its smallest
member from there on.

Long conversations are numbered in parts of some turns, so none of them has to
fit in one task.

Defined results: turns are ordered by ``turn``, null first, and turns that share
one by a hash of role and text; a null role or text is an empty one; repeated
rows are turns of their own; without any conversation there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.sources.staging import stage

#: Turn numbers that one part of a conversation covers.
PART = 4096
NODE = ["depth", "a", "b"]


def running(df: DataFrame, key: str, order: list[str], sums: dict[str, str] = {}, marks: dict[str, str] = {}) -> DataFrame:
    """Adds running sums and running exclusive ors (new name: column) over the rows of each key.

    The first column of ``order`` is a whole number and cuts the rows of a key
    into parts.  Only keys with several parts take anything over from a part before.
    """
    parts = df.withColumn("part", F.coalesce(F.floor(F.col(order[0]) / PART), F.lit(-(1 << 60))))
    folds = [(name, F.sum, column) for name, column in sums.items()] + [(name, F.bit_xor, column) for name, column in marks.items()]
    totals = parts.groupBy(key, "part").agg(*[fold(column).alias(f"{name}_before") for name, fold, column in folds])
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = (totals.select(key, "part", (F.row_number().over(Window.partitionBy(key).orderBy("part")) > 1).alias("later"),
                                *[fold(f"{name}_before").over(earlier).alias(f"{name}_before") for name, fold, _ in folds])
                  .filter("later").drop("later"))
    inside = Window.partitionBy(key, "part").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    own = parts.select("*", *[fold(column).over(inside).alias(name) for name, fold, column in folds]).join(taken_over, [key, "part"], "left")

    def joined(name: str, is_sum: bool) -> Column:
        before = F.coalesce(f"{name}_before", F.lit(0))
        return (F.col(name) + before if is_sum else F.col(name).bitwiseXOR(before)).alias(name)
    return own.select(*df.columns, *[joined(name, name in sums) for name, _, _ in folds])


def _prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn as the end of a prefix: ``conv``, node, ``last_a`` and ``last_b`` (hashes of the turn itself) and ``bytes`` of its text."""
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    slim = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), F.xxhash64(F.lit(1), *said).alias("one"),
                        F.xxhash64(F.lit(2), *said).alias("two"), F.octet_length(said[1]).cast("long").alias("bytes"), F.lit(1).alias("each"))
    placed = running(slim, "conv", ["turn", "one", "two"], sums={"depth": "each"})
    bound = placed.select("conv", "depth", "bytes", F.xxhash64("depth", "one").alias("last_a"), F.xxhash64("two", "depth").alias("last_b"))
    return running(bound, "conv", ["depth"], marks={"a": "last_a", "b": "last_b"})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and where each conversation ends.

    ``conversations`` may list further conversations, which have no turns; they
    end at the root.  Nodes: ``depth``, ``a``, ``b`` (together the node's
    identity), ``conv_id`` (smallest member), ``parent_conv_id`` (that of the
    parent; null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``, the text bytes that members below share with another one.
    Ends: ``conv_id`` and the node.
    """
    prefixes = stage(_prefixes(turns, conv, turn, role, text), "prefixes")
    ends = prefixes.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")
    if conversations is not None:
        silent = conversations.select(F.col(conv).alias("conv")).distinct().join(ends, "conv", "left_anti")
        ends = ends.unionByName(silent.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    ends = stage(ends, "conversation-ends")

    above = [(F.col("depth") - 1).alias("depth"), F.col("a").bitwiseXOR(F.col("last_a")).alias("a"), F.col("b").bitwiseXOR(F.col("last_b")).alias("b")]
    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv").alias("first"))
    leaves = sequences.join(prefixes.select(*above).distinct(), NODE, "left_anti").select("first", F.lit(1).alias("leaf"))
    sequences = stage(sequences.join(leaves, "first", "left").select("first", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")), "sequences")
    root = sequences.select(*[F.lit(0).cast("long").alias(c) for c in [*NODE, "last_a", "last_b", "bytes"]], "first", "weight", "leaf")
    paths = root.unionByName(prefixes.join(sequences, prefixes["conv"] == sequences["first"]).select(*root.columns))

    nodes = stage(paths.groupBy(*NODE).agg(
        F.min("first").alias("conv"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.max("bytes").alias("bytes"),
        F.max("last_a").alias("last_a"), F.max("last_b").alias("last_b")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")
    owned = nodes.groupBy(F.col("conv").alias("first")).agg(F.sum("saved").alias("owned"))
    below = paths.select(*NODE, "first").join(owned, "first").groupBy(*NODE).agg(F.sum("owned").alias("owned"))
    upto = running(nodes, "conv", ["depth"], sums={"upto": "saved"})
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    whole = stage(upto.join(below, NODE).join(children, NODE, "left").select(
        *NODE, "conv", "last_a", "last_b", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("owned") - F.col("upto") + F.col("saved")).alias("saved_bytes")), "tree")

    # Only the first node of a conversation's own part of the path has a parent with another smallest member.
    top = whole.groupBy("conv").agg(F.min("depth").alias("top"))
    smallest = whole.filter("depth = 0").select("conv").first()
    tops = (whole.join(top, "conv").filter("depth = top AND depth > 1").select("conv", *above)
            .join(whole.select(*NODE, F.col("conv").alias("parent")), NODE).select("conv", "parent"))
    found = whole.join(top, "conv").join(tops, "conv", "left")
    parent = (F.when(F.col("depth") == 0, None).when(F.col("depth") == 1, F.lit(smallest and smallest.conv))
              .when(F.col("depth") == F.col("top"), F.col("parent")).otherwise(F.col("conv")))
    return (found.select(*NODE, F.col("conv").alias("conv_id"), parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes"),
            ends.select(F.col("conv").alias("conv_id"), *NODE))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at each node: ascending, in decimal digits, joined by commas.

    A digest takes its input in order, so the ids of one node pass one task; it
    reads them in batches and holds none of them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *here, conv in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if here != node:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            yield table(done)
        if node is not None:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])

    return (ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))
