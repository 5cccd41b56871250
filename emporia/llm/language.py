"""Language identification of every word by a linear-chain conditional random field.

A word speaks for a language by its letter n-grams, its beginnings and ends
(n-grams that touch the word's border), and by itself if it is in the
lexicon of frequent words.  Learned transitions say how readily a text
changes its language from word to word.  Forward-backward gives the odds of
each language for each word of the whole text, so a text that switches codes
gets the languages of its parts; the document's language is the one with the
largest share of its words.

Learning takes a bounded sample of labelled documents.  Its training texts
are spliced from parts of documents in different languages, so that switches
occur in them.

Defined results: a null text or one without a letter is ``und`` with score
0; words without letters follow their neighbours; with no labelled document
at all every text is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.words import small_batches

#: The sample: documents for each language at most.
SAMPLE_DOCUMENTS = 250
#: Training texts, their words, and the fewest and most words of a part in one language.
SEQUENCES, LENGTH, PARTS = 2000, 64, (4, 60)
#: Rows of the weight table that n-grams are hashed to, and passes over the training texts.
BUCKETS, PASSES, STEP = 1 << 16, 60, 0.1
#: Sample occurrences that put a word into the lexicon.
FREQUENT = 5
#: The most words whose scores a worker remembers; the words of a batch are always scored together.
REMEMBERED = 300_000
#: Words that one block of the forward-backward pass holds.
BLOCK = 512
#: Bytes of text, times languages, that a worker scores at once: the pass holds several numbers for each word and language.
AT_ONCE = 4_000_000
UNKNOWN = "und"
PLAIN_LETTER, ANY_LETTER = re.compile(rb"[A-Za-z]"), regex.compile(r"\p{L}")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8").split()


def has_letter(word: bytes) -> bool:
    return bool(PLAIN_LETTER.search(word) or not word.isascii() and ANY_LETTER.search(word.decode("utf-8")))


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the two- to four-byte n-grams of all words, borders included, and the word of each."""
    letters = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    rows, owners = [], []
    code = letters
    for more in range(1, 4):
        code = code[:-1] * np.uint64(257) + letters[more:]
        inside = word[:-more] == word[more:]
        rows.append(((code[inside] * np.uint64(0x9E3779B97F4A7C15 + 2 * more)) >> np.uint64(48)).astype(np.int64) % BUCKETS)
        owners.append(word[:-more][inside])
    return np.concatenate(rows), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Weights of n-grams and lexicon words for each language, and the transitions between languages."""

    languages: list[str]
    grams: np.ndarray
    lexicon: dict[bytes, np.ndarray]
    change: np.ndarray
    known: dict[bytes, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": None}

    def score(self, words: list[bytes]) -> np.ndarray:
        """What each word says for each language; nothing if it has no letter.  The last column tells whether it has."""
        rows, owners = ngrams(words)
        sums = np.stack([np.bincount(owners, self.grams[rows, k], len(words)) for k in range(len(self.languages))] + [np.zeros(len(words))], axis=1)
        for i, word in enumerate(words):
            if has_letter(word):
                sums[i, -1] = 1
                if word in self.lexicon:
                    sums[i, :-1] += self.lexicon[word]
            else:
                sums[i] = 0
        return sums

    def shares(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the mean odds of every language over its words with letters, and how many those are."""
        words = list(chain.from_iterable(texts))
        if not words:
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if self.scores is None:
            self.scores = np.empty((0, len(self.languages) + 1))
        known, held = self.known, len(self.known)
        new = [w for w in set(words) if w not in known]
        known.update(zip(new, range(held, held + len(new))))
        scores = np.concatenate([self.scores, self.score(new)]) if new else self.scores
        places = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        room = max(REMEMBERED - held, 0)
        for word in new[room:]:
            del known[word]
        self.scores = scores[:held + min(room, len(new))]
        sizes = np.array([len(t) for t in texts])
        starts = np.zeros(len(places), bool)
        starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        odds = word_odds(scores[places, :-1], starts, self.change)
        lettered = scores[places, -1]
        of_text = np.repeat(np.arange(len(texts)), sizes)
        counts = np.bincount(of_text, lettered, len(texts))
        sums = np.stack([np.bincount(of_text, odds[:, k] * lettered, len(texts)) for k in range(odds.shape[1])], axis=1)
        return sums / np.maximum(counts, 1)[:, None], counts


def word_odds(scores: np.ndarray, starts: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Forward-backward over texts that lie one after the other; ``starts`` marks their first words.

    The chain is cut into blocks that advance together.  A first pass finds
    what each block makes of every language it could begin with, from which
    the true beginnings follow block by block; a second pass fills in the words.
    """
    n, k = scores.shape
    blocks = -(-n // BLOCK)
    weight = np.ones((blocks * BLOCK, k))
    weight[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    cut = np.ones(blocks * BLOCK, bool)
    cut[:n] = starts
    # By place in the block, then language, then block: each step works on whole rows.
    weight = np.ascontiguousarray(weight.reshape(blocks, BLOCK, k).transpose(1, 2, 0))
    cut = cut.reshape(blocks, BLOCK).T
    ends = np.append(cut.T.ravel()[1:], True).reshape(blocks, BLOCK).T
    move = np.exp(change - change.max())
    forward = _sweep(weight, cut, move)
    backward = _sweep(weight[::-1, :, ::-1], ends[::-1, ::-1], move.T)[::-1, :, ::-1]
    odds = forward * backward / weight  # the word itself counts in both
    odds /= odds.sum(axis=1, keepdims=True)
    return odds.transpose(2, 0, 1).reshape(-1, k)[:n]


def _sweep(weight: np.ndarray, cut: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The odds of each word by itself and all words of its text before it."""
    steps, k, blocks = weight.shape

    def advance(state: np.ndarray, t: int) -> np.ndarray:
        """``state``: by language, and for a language to begin with, by block."""
        ahead = (move.T @ state.reshape(k, -1)).reshape(state.shape)
        if (new := np.flatnonzero(cut[t])).size:
            ahead[..., new] = state[..., new].sum(axis=0)  # a new text forgets the one before
        return ahead

    through = np.repeat(np.eye(k)[:, :, None], blocks, axis=2)
    for t in range(steps):
        through = advance(through, t)
        through *= weight[t][:, None]
        through /= through.sum(axis=(0, 1))
    begin = np.full((k, blocks), 1 / k)
    for b in range(1, blocks):
        begin[:, b] = through[:, :, b - 1] @ begin[:, b - 1]
        begin[:, b] /= begin[:, b].sum()
    out = np.empty_like(weight)
    for t in range(steps):
        begin = advance(begin, t)
        begin *= weight[t]
        begin /= begin.sum(axis=0)
        out[t] = begin
    return out


def learn(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fits the field to labelled texts by gradient steps on the likelihood of the spliced training texts."""
    names = sorted(set(languages))
    k, draw = len(names), np.random.default_rng(7)
    by_language: list[list[bytes]] = [[] for _ in names]
    for text, language in sorted(zip(texts, languages)):
        by_language[names.index(language)] += words_of(text)
    usable = [i for i, words in enumerate(by_language) if any(map(has_letter, words))]
    table: dict[bytes, int] = {}
    words, labels = np.empty(SEQUENCES * LENGTH, np.int64), np.empty(SEQUENCES * LENGTH, np.int64)
    at = 0
    while usable and at < len(words):
        language = usable[draw.integers(len(usable))]
        source = by_language[language]
        start = draw.integers(len(source))
        part = source[start:start + draw.integers(*PARTS)][:len(words) - at]
        words[at:at + len(part)] = [table.setdefault(w, len(table)) for w in part]
        labels[at:at + len(part)] = language
        at += len(part)
    if not usable:
        return LanguageModel(names, np.zeros((BUCKETS, k)), {}, np.zeros((k, k)))
    words, labels = words.reshape(SEQUENCES, LENGTH), labels.reshape(SEQUENCES, LENGTH)
    distinct = list(table)
    counts = Counter(words.ravel().tolist())
    frequent = np.array([i for i in range(len(distinct)) if counts[i] >= FREQUENT and has_letter(distinct[i])], np.int64)
    lettered = np.array([has_letter(w) for w in distinct])
    rows, owners = ngrams(distinct)
    rows, owners = rows[lettered[owners]], owners[lettered[owners]]
    weights = [np.zeros((BUCKETS, k)), np.zeros((len(frequent), k)), np.eye(k)]
    squares = [np.zeros_like(w) for w in weights]
    truth = np.eye(k)[labels]
    seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(PASSES):
        grams, lexicon, change = weights
        scores = np.stack([np.bincount(owners, grams[rows, j], len(distinct)) for j in range(k)], axis=1).astype(float)
        scores[frequent] += lexicon
        by_word = scores[words]
        weight, move = np.exp(by_word - by_word.max(axis=2, keepdims=True)), np.exp(change)
        forward, backward = np.empty_like(weight), np.ones_like(weight)
        forward[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, LENGTH):
            ahead = forward[:, t - 1] @ move * weight[:, t]
            forward[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
        for t in range(LENGTH - 2, -1, -1):
            back = (backward[:, t + 1] * weight[:, t + 1]) @ move.T
            backward[:, t] = back / back.sum(axis=1, keepdims=True)
        odds = forward * backward
        error = truth - odds / odds.sum(axis=2, keepdims=True)
        pairs = forward[:, :-1, :, None] * move * (weight * backward)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        by_distinct = np.stack([np.bincount(words.ravel(), error[..., j].ravel(), len(distinct)) for j in range(k)], axis=1)
        gradients = [np.stack([np.bincount(rows, by_distinct[owners, j], BUCKETS) for j in range(k)], axis=1),
                     by_distinct[frequent], seen - pairs.sum(axis=(0, 1))]
        for w, s, g in zip(weights, squares, gradients):
            g -= 0.1 * w  # keeps weights small
            s += g * g
            w += STEP * g / np.sqrt(s + 1e-8)
    grams, lexicon, change = weights
    return LanguageModel(names, grams.astype(np.float32), {distinct[i]: lexicon[j] for j, i in enumerate(frequent)}, change)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns from ``SAMPLE_DOCUMENTS`` documents of each language, chosen by the hash of their keys.

    Rows that share a key count as one document.
    """
    known = labelled.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    chosen = (known.select(key, language).distinct().withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= SAMPLE_DOCUMENTS).select(key, language))
    sample = (known.join(F.broadcast(chosen), [key, language], "left_semi")
              .groupBy(key, language).agg(F.min(text).alias("sampled")).select("sampled", language).collect())
    return learn([r[0] for r in sample], [r[1] for r in sample])


def identify(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """The key of every document, its text if wanted, ``lang_pred``, and ``score``: the share of that language in the whole text."""
    kept = [key, text] if keep_text else [key]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, AT_ONCE // max(len(model.languages), 1)):
            shares, lettered = model.shares([words_of(x) for x in batch.column(text).to_pylist()])
            if model.languages:
                best = shares.argmax(axis=1)
                names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, lettered)]
                score = np.where(lettered > 0, np.clip(shares.max(axis=1), 0, 1), 0.0)
            else:
                names, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(names, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])
    return df.select(key, text).mapInArrow(run, df.select(kept).schema.add("lang_pred", "string").add("score", "double"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of the key's text; never without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
