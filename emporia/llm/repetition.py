"""Quality rules for texts, above all how much of a text repeats itself.

The words of the documents of a batch form one sequence in which every word
belongs to its document.  Its suffix array is built by doubling the compared
length, refining only suffixes that are still tied.  The longest common
prefixes of neighbours in it are the maximal repeated word sequences; the
union of their spans gives the share of a text that is repeated, and their
length the longest repeat.  Whole texts are compared, never windows of them.

Defined results: a null text or one without a word has no words and fails
for its length; occurrences may overlap (``a a a`` holds ``a a`` twice);
rows that share a key are judged on their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.words import small_batches, split_words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


@dataclass(frozen=True)
class Rules:
    """What a text must meet to be kept."""

    #: The fewest words.
    min_words: int = 10
    #: From how many words on a repeated sequence counts.
    min_repeat: int = 5
    #: The largest share of words within repeated sequences, in per cent.
    max_repeated_percent: int = 20
    #: The longest single repeat in words, however long the text is.
    max_longest_repeat: int = 50


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each place, how many words from there on also occur from another place on, by suffix array.

    ``words`` holds an integer for each word.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order = np.argsort(words, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], words[order][1:] != words[order][:-1]]))
    rank = np.empty(n, np.int64)  # where the suffixes that are equal so far begin in the order
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    levels, compared = [rank.astype(np.int32)], 1
    tied = np.ones(n, bool)
    while True:
        sorted_rank = rank[order]
        same = sorted_rank[1:] == sorted_rank[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        places = np.flatnonzero(tied)
        if not len(places):
            break
        suffixes = order[places]
        further = suffixes + compared
        next_rank = np.where(further < n, rank[np.minimum(further, n - 1)] + 1, 0)
        key = rank[suffixes] * (n + 1) + next_rank
        by_key = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by_key], key[by_key]
        order[places] = suffixes
        first = np.concatenate([[True], key[1:] != key[:-1]])
        heads = places[first]
        rank[suffixes] = np.repeat(heads, np.diff(np.append(np.flatnonzero(first), len(places))))
        levels.append(rank.astype(np.int32))
        compared *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    alive = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[alive], b[alive]
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        step = same * (1 << level)
        common[alive] += step
        a, b = a + step, b + step
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def repetition(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, given as its words: how many words lie in repeats of ``least`` words or more, and the longest repeat."""
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = defaultdict(count().__next__)
    plain = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    of_text = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(of_text * max(len(codes), 1) + plain)
    longest[longest < least] = 0
    spans = np.bincount(np.arange(len(plain)), longest > 0, len(plain) + 1) - np.bincount(np.arange(len(plain)) + longest, longest > 0, len(plain) + 1)
    covered = np.cumsum(spans)[:-1] > 0
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, of_text, longest)
    return np.bincount(of_text, covered, len(texts)).astype(np.int64), most


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").encode("utf-8").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def quality(df: DataFrame, rules: Rules = Rules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures every whole text and judges it by the rules.

    Columns: the key, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``longest_repeat``, ``base_failed``
    (too short or too repetitive) and ``kept`` (passes those and the limit on
    the longest repeat).
    """
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            texts = [x or "" for x in batch.column(text).to_pylist()]
            words = [split_words(x) for x in texts]
            repeated, longest = repetition(words, rules.min_repeat)
            columns = [[len(w) for w in words], [len(x) - sum(map(x.count, SPACES)) for x in texts],
                       [sum(map(x.count, SYMBOLS)) for x in texts], [repeated_lines(x) for x in texts], repeated, longest]
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(c, pa.int64()) for c in columns)], [key, *numbers])

    measured = df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in numbers))
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= rules.max_longest_repeat))
