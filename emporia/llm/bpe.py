"""Byte-level BPE encoding and decoding of texts with a public vocabulary file.

A text is cut into pieces (words with their leading space, digit runs,
punctuation, white space).  In each piece the symbols form a doubly linked
list, and a priority queue holds the rank and place of every mergeable
neighbour pair.  The lowest rank is merged first; a queue entry whose
symbols have changed since it was pushed is stale and skipped.  Decoding
concatenates the byte strings of the vocabulary.

Defined results: a null text encodes like an empty one, to no ids; bytes
that are no valid UTF-8 after decoding become U+FFFD; the strings of the
vocabulary's special tokens encode to their ids wherever they occur.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from emporia.llm.words import small_batches

#: Pieces that merges never cross: English contractions, letters, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{S}{l}{n}]+|{s}+(?!{t})|{s}+"
#: The most pieces whose ids a worker remembers; further pieces are merged each time they occur.
REMEMBERED = 300_000


def _pieces_pattern() -> regex.Pattern:
    space = r"\p{White_Space}"
    return regex.compile(PIECES.format(L=r"\p{L}", N=r"\p{N}", S=space, l=r"\p{L}", n=r"\p{N}", s=space, t=rf"[^{space}]"))


def _latin_pieces_pattern() -> re.Pattern:
    """The same pieces for texts within Latin-1, in the faster standard engine."""
    points = [chr(i) for i in range(256)]
    letters = "".join(re.escape(c) for c in points if regex.match(r"\p{L}", c))
    numbers = "".join(re.escape(c) for c in points if regex.match(r"\p{N}", c))
    space = "".join(re.escape(c) for c in points if regex.match(r"\p{White_Space}", c))
    return re.compile(PIECES.format(L=f"[{letters}]", N=f"[{numbers}]", S=space, l=letters, n=numbers, s=f"[{space}]", t=f"[^{space}]"))


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in ascending order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Known(dict):
    """The ids of pieces seen before; merges a piece that is not among them."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.merge(piece.encode("utf-8"))
        if len(self) < REMEMBERED and len(piece) < 50:
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes texts by one vocabulary file in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocabulary: dict[str, int] = stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        to_byte = {c: b for b, c in byte_characters().items()}
        self.strings: dict[int, bytes] = {i: bytes(to_byte[c] for c in s) for s, i in vocabulary.items()}
        self.strings |= {i: s.encode() for s, i in special.items()}
        self.first = [vocabulary[c] for _, c in sorted(byte_characters().items())]
        #: For each left id, the rank of its merge with a right one; and the id that each rank makes.
        #: The last entry, which -1 finds too, stays empty: it belongs to symbols that are merged away.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(self.strings) + 2)]
        self.made: list[int] = []
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left]][vocabulary[right]] = rank
            self.made.append(vocabulary[left + right])
        self.decimals = [str(i) for i in range(len(self.ranks))]
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None
        self.pattern, self.latin_pattern = _pieces_pattern(), _latin_pieces_pattern()
        self.known = _Known(self.merge)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece after all merges, lowest rank first, leftmost first among equals."""
        symbols = [self.first[b] for b in piece]
        end, ranks, made = len(symbols), self.ranks, self.made
        # An entry is the rank times the piece's length plus the place of the left symbol.
        queue = []
        left = symbols[0]
        for i in range(1, end):
            right = symbols[i]
            if (rank := ranks[left].get(right)) is not None:
                queue.append(rank * end + i - 1)
            left = right
        if len(queue) > 1:
            heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        symbols.append(-1)  # what follows the last one
        while queue:
            entry = heappop(queue)
            i = entry % end
            j, rank = after[i], entry // end
            if ranks[symbols[i]].get(symbols[j]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i] = merged = made[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks[merged].get(symbols[k])) is not None:
                    heappush(queue, rank * end + i)
            if (h := before[i]) >= 0 and (rank := ranks[symbols[h]].get(merged)) is not None:
                heappush(queue, rank * end + h)
        return tuple([s for s in symbols if s >= 0])

    def _plain(self, text: str) -> Iterator[int]:
        try:
            text.encode("latin-1")
            pieces = self.latin_pattern.findall(text)
        except UnicodeEncodeError:
            pieces = self.pattern.findall(text)
        return chain.from_iterable(map(self.known.__getitem__, pieces))

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if self.special_pattern is None or not self.special_pattern.search(text):
            return list(self._plain(text))
        parts = self.special_pattern.split(text)
        return [i for part in parts for i in ([self.special[part]] if part in self.special else self._plain(part))]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once in each worker process."""
    return BytePairCodec(path)


def _with(df: DataFrame, key: str, text: str, more: dict[str, pa.DataType], ddl: str, make) -> DataFrame:
    """Maps the text column of every row to further columns beside the key."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            rows = [make(x) for x in batch.column(text).to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(more.values())]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], [key, *more])
    return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, {ddl}")


def encode_texts(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``ids``, the token ids of its whole text."""
    return _with(df, key, text, {"ids": pa.list_(pa.int32())}, "ids array<int>", lambda x: [codec(vocabulary).encode(x)])


def round_trip(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids again, and returns digests of both.

    Columns: the key, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded text in UTF-8), and
    ``exact``: whether the decoded text equals the original one.
    """
    def make(x: str | None) -> tuple[int, str, str, bool]:
        bpe = codec(vocabulary)
        ids = bpe.encode(x)
        back = bpe.decode(ids)
        return len(ids), hashlib.sha256(",".join(map(bpe.decimals.__getitem__, ids)).encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest(), back == (x or "")

    kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "exact": pa.bool_()}
    return _with(df, key, text, kinds, "n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean", make)
