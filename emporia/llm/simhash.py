"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A text's fingerprint holds, for each of 64 bits, what the hashes of most of
its word shingles hold there, so similar texts differ in few bits.  Two
fingerprints link if at most ``radius`` bits differ, and linked ones form a
component.

Finding links.  Cut into ``radius + 2`` blocks, two such fingerprints agree
in two whole blocks at least.  For every pair of blocks the distinct
fingerprints are dealt out by the value of the two; each value's share, a
shard, becomes a BK-tree, whose children are keyed by their Hamming
distance from the parent, and a search follows only edges within the
radius.  Shards hold fingerprints that share half their bits, so they stay
small however large the table is, and copies count once.  The trees travel
by shuffle, since together they grow with the corpus and no broadcast
would be bounded.

Defined results: a null text, or one without a word, has fingerprint zero
and links like any other; fewer words than a shingle make one shingle; rows
that share a key are separate rows of one component; rows without a key link
like others, and a component of such rows alone has no ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emporia.llm.components import components
from emporia.llm.words import small_batches, split_words
from emporia.sources.staging import stage

BITS = 64
SEED = 42


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The SimHash of a word sequence as an unsigned integer: a bit is 1 if set in over half the shingle hashes."""
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every document and ``bits``, the fingerprint of its whole text in lower case (A-Z) as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            found = [fingerprint([w.lower() for w in split_words(x)], shingle) for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.array(found, np.uint64).view(np.int64))], [key, "bits"])
    return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, bits long")


class BKTree:
    """Integers under Hamming distance; each child is keyed by its distance from the parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def near(self, value: int, radius: int) -> Iterator[int]:
        """The stored integers within the radius: by the triangle inequality only edges within it can lead there."""
        open_nodes = [self.root]
        while open_nodes:
            stored, children = open_nodes.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                yield stored
            for edge in range(max(distance - radius, 1), distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])

    def add(self, value: int) -> None:
        stored, children = self.root
        while distance := (stored ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            stored, children = children[distance]


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each cluster of a shard: one at most for every value, never all pairs."""
    leader: dict[int, int] = {}

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    tree = None
    for value in values:
        leader[value] = value
        if tree is None:
            tree = BKTree(value)
            continue
        for other in tree.near(value, radius):
            if (a := find(value)) != (b := find(other)):
                leader[a] = b
                yield value, other
        tree.add(value)


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints ``bits`` that connect all those within the radius."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = distinct.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed))).alias("pair", "shared"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched(pair: np.ndarray, shared: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            """Links of whole shards, which lie one after the other; most hold a single fingerprint."""
            starts = np.flatnonzero(np.concatenate([[True], (shared[1:] != shared[:-1]) | (pair[1:] != pair[:-1])]))
            ends = np.append(starts[1:], len(bits))
            several = ends - starts > 1
            found = [x for a, b in zip(starts[several].tolist(), ends[several].tolist()) for x in shard_links(bits[a:b].view(np.uint64).tolist(), radius)]
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        held = None
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("pair", "shared", "bits")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            last = np.flatnonzero((held[1] != held[1][-1]) | (held[0] != held[0][-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last shard may go on in the next batch
            if cut:
                yield searched(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield searched(*held)

    return (shards.repartition("pair", "shared").sortWithinPartitions("pair", "shared")
            .select("pair", "shared", "bits").mapInArrow(run, "a long, b long"))


def near_duplicates(df: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``fingerprint`` in 16 hexadecimal digits, and ``component_id``.

    ``component_id`` is the smallest key that links lead to, its own included.
    """
    prints = stage(fingerprints(df, shingle, key, text), "fingerprints")
    distinct = stage(prints.groupBy("bits").agg(F.min(key).alias("first")), "distinct-fingerprints")
    joined = components(links(distinct.select("bits"), radius))
    rooted = distinct.join(joined, distinct["bits"] == joined["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    roots = rooted.join(smallest, "root").select("bits", "component_id")
    return (prints.join(roots, "bits")
            .select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
