"""Token ids in ORC files: written in key order, read stripe by stripe.

Each file holds a range of keys in ascending order.  Integer columns are
run-length encoded; the row index and a Bloom filter on the key let a
lookup skip stripes and row groups, and a reader that needs only counts
never touches the ids.  A document's place in the whole sequence of tokens
is the sum of the files before its own plus its place in the file, so no
step runs over all documents in one task.

Defined results: a null text is an empty one and holds only the end id;
rows that share a key are ordered by their text; an empty table makes an
empty set of files.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.words import small_batches

#: The most parts of words whose ids a worker remembers; further ones are encoded once for each batch.
REMEMBERED = 450_000
FILE_SCHEMA = "file int, start_in_file long, n_tokens long, ids array<int>"


class WordEncoder:
    """Encodes texts with the tokenizers library, one distinct word at a time.

    It serves vocabularies whose tokens never cross white space, so that a
    text's ids are those of its words in turn, and which ignore the case of
    letters.  Arrow finds the distinct words of a batch, and numpy puts their
    ids in the places where they occur.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of a worker's executor already fill its cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        #: The ids of parts of words as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {"": b""}

    def _encoded(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part of a word and its ids.  Small plain letters pass normalisation and splitting unchanged, so the model takes them at once."""
        others = []
        for part in parts:
            if part.isascii() and part.isalpha():
                yield part, array("i", [t.id for t in self.model.tokenize(part)]).tobytes()
            else:
                others.append(part)
        for i in range(0, len(others), 10_000):
            some = others[i:i + 10_000]
            yield from zip(some, (array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)))

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Full stops and commas after plain letters are tokens of their own, so the letters are encoded once."""
        # Other letters may become signs that go together with the next one.
        letters = [x.lower() if (x := w.rstrip(".,")).isascii() and x.isalpha() else "" for w in words]
        rest = [w[len(x):] for w, x in zip(words, letters)]
        known = self.known
        new = list({*letters, *rest}.difference(known))
        room = max(REMEMBERED - len(known), 0)
        known.update(self._encoded(new))
        out = list(map(add, map(known.__getitem__, letters), map(known.__getitem__, rest)))
        for part in new[room:]:
            del known[part]
        return out

    def encode_column(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text and the end id."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        ids = [*self._words(words.dictionary.to_pylist()), array("i", [end_id]).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), np.int32)
        text_ends = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        order = np.insert(words.indices.to_numpy(), text_ends[1:], len(ids) - 1)  # the end id follows each text's words
        taken = sizes[order]
        ends = np.cumsum(taken)
        places = np.repeat(starts[order] - ends + taken, taken)
        places += np.arange(len(places))
        offsets = np.concatenate([[0], ends])[text_ends + np.arange(len(text_ends))]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat[places]))

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and the end id, as the bytes of 32-bit integers."""
        found = self.encode_column(pa.array(texts, pa.string()), end_id)
        values, ends = found.values.to_numpy(), found.offsets.to_numpy().tolist()
        return [values[a:b].tobytes() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, read once in each worker process."""
    return WordEncoder(path)


def write_tokens(df: DataFrame, vocabulary: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, appends ``end_id``, and writes the ids as ORC files in ascending key order."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, text):
            ids = encoder(vocabulary).encode_column(batch.column(text), end_id)
            ends = ids.offsets.to_numpy()[1:].astype(np.int64)
            sizes = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.full(len(ids), file, np.int32)), pa.array(start + ends - sizes), pa.array(sizes), ids],
                [key, "file", "start_in_file", "n_tokens", "ids"])
            start += int(ends[-1])

    (df.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
     .mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, {FILE_SCHEMA}")
     .write.option("orc.bloom.filter.columns", key).option("orc.create.index", "true").option("compression", "zstd")
     .orc(path))


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The stored documents: key, ``start`` (the ids of all documents before), ``n_tokens`` and ``ids``.

    The starts of the files come from their counts alone: one row for each
    file, summed in file order.
    """
    stored = spark.read.orc(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (stored.groupBy("file").agg(F.sum("n_tokens").alias("held"))
             .select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("file_start")))
    return (stored.join(F.broadcast(files), "file")
            .select(key, (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts the ids read back and adds the CRC-32 of them as little-endian unsigned 32-bit integers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy().tolist()
            sums = [zlib.crc32(values[a:b].data) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                                             [key, "start", "n_tokens", "ids_crc32"])
    return tokens.select(key, "start", "ids").mapInArrow(run, f"`{key}` {tokens.schema[key].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")
