"""Secrets in texts: fixed patterns, and values that would be costly to guess.

Three patterns find assignments of long values to telling names, access
keys and long hexadecimal runs.  Beyond them, every value in a credential
context (``pwd: ...``, ``login=...``) is priced by what a guesser would have
to try: dynamic programming cuts it into common words, dates, repeats,
keyboard walks and brute-force spans, and takes the cheapest cut.  Values
above a bound are secrets; placeholders such as ``password123`` are not.
The words come ranked: first those that guessers try, then, if a vocabulary file
is given, its words and word parts from frequent to rare, so that prose after
``login:`` is cheap.  Web addresses are no credentials, but what they hold may be.

Defined results: a null text is an empty one; spans count code points and
leave out their end; each occurrence counts, repeated values too; a priced
value is left out if the patterns' matches leave too little of it to be one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame

from emporia.llm.words import small_batches

KINDS = ("assign", "access", "hex", "guess")
ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_ASSIGNED = 12
#: Names before a value that make it a credential, also as the end of a longer name, and the value: at least six signs without space or quotes.
CONTEXT = re.compile(r"""(?ai:password|passwd|passphrase|passcode|pwd|secret|token|api_?key|access_?key|private_?key|credentials?|login|auth)["']?\x20*[:=]\x20*["']?(?![a-zA-Z][a-zA-Z0-9+.-]*://[^\s"'<>,;@]*+(?!@))([^\s"'<>,;]{6,})""")
SHORTEST_GUESSED = 6

#: Words that guessers try first, most common first.
COMMON_WORDS = """
password qwerty admin welcome letmein monkey dragon login princess master hello freedom whatever shadow sunshine
iloveyou football baseball superman batman trustno secret test guest root user changeme default example pass
summer winter spring autumn monday friday love money computer internet server system database token key value
null none true false your here insert redacted placeholder xxxx my the and new old company office
""".split()
#: Rows of a keyboard; a walk runs along one in either direction.
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")

#: Powers of ten of the guesses for a sign of a brute-force span, a date, and for opening another span.
BRUTE_SIGN, DATE_COST, NEW_SPAN = 1.0, 4.4, 0.3
#: A value is a secret if it takes at least ten to this power of guesses.
HARD_TO_GUESS = 9.0
_RANK = {word: i + 1 for i, word in enumerate(COMMON_WORDS)}
#: Longer words are priced by their parts.
_LONGEST_WORD = 20
_PLAIN = str.maketrans("@4310$5!7", "aaeiossit")


def word_ranks(vocabulary: str) -> dict[str, int]:
    """Ranks of the words that guessers try first, and then of those in a byte-level vocabulary file.

    Such a file numbers its entries from frequent to rare.
    """
    with open(vocabulary, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    ranks = dict(_RANK)
    for entry in sorted(ids, key=ids.get):
        if found := re.fullmatch("Ġ?([A-Za-z]{3,20})", entry):
            ranks.setdefault(found[1].lower(), len(ranks) + 1)
    return ranks


def _spans(value: str, ranks: dict[str, int]) -> Iterator[list[tuple[int, float]]]:
    """For each place, the spans from there on that cost less than brute force: end, power of ten of the guesses."""
    lower = value.lower()
    plain = lower.translate(_PLAIN)
    n, same = len(value), 0  # up to where the present sign repeats
    for start in range(n):
        spans = []
        for end in range(start + 3, min(start + _LONGEST_WORD, n) + 1):
            for form, extra in ((lower, 0.0), (plain, 0.6)):
                if rank := ranks.get(form[start:end]):
                    spans.append((end, log10(rank + 1) + extra + 0.3 * (value[start:end] != lower[start:end])))
                    break
        if found := DATE.match(value, start):
            spans.append((found.end(), DATE_COST))
        if same <= start:
            same = start + 1
            while same < n and value[same] == value[start]:
                same += 1
        if same - start > 2:
            spans.append((same, BRUTE_SIGN + log10(same - start)))
        for row in KEYBOARD_ROWS:
            at = row.find(lower[start])
            for step in (1, -1):
                end = start + 1
                while at >= 0 and end < n and 0 <= (k := at + step * (end - start)) < len(row) and row[k] == lower[end]:
                    end += 1
                if end - start > 2:
                    spans.append((end, 1.5 + log10(end - start)))
        yield spans


def guess_cost(value: str, enough: float = float("inf"), ranks: dict[str, int] = _RANK) -> float:
    """The power of ten of the guesses that the cheapest cut of a value takes.

    Once no cut can cost less than ``enough``, the rest of the value is not
    looked at, and the result is what its beginning costs at least.
    """
    least, brute = 0.0, float("inf")  # the cheapest cut up to here, and the cheapest whose last span is brute force and can go on
    ahead: dict[int, float] = {}  # the cheapest cuts that end further on; few, for all but repeats are short
    for start, spans in enumerate(_spans(value, ranks)):
        opening = NEW_SPAN * (start > 0)
        for end, cost in spans:
            ahead[end] = min(ahead.get(end, float("inf")), least + cost + opening)
        brute = BRUTE_SIGN + min(brute, least + opening)
        least = min(brute, ahead.pop(start + 1, float("inf")))
        if least >= enough and (lowest := min([least, *ahead.values()])) >= enough:
            return lowest
    return least


def find_secrets(text: str | None, ranks: dict[str, int] = _RANK) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in a text, by start and then kind."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
        base = list(found)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            known = [range(a, b) for _, a, b in base if a < end and start < b]
            if (not known or len({*range(start, end)}.difference(*known)) >= SHORTEST_GUESSED) and guess_cost(m[1], HARD_TO_GUESS, ranks) >= HARD_TO_GUESS:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(df: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """The key of every document and ``secrets``, an array of ``kind``, ``start`` and ``stop`` in code points.

    The words of ``vocabulary`` are as many as the file holds, whatever the number of documents.
    """
    words = df.sparkSession.sparkContext.broadcast(word_ranks(vocabulary) if vocabulary else _RANK)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
        for batch in small_batches(batches, text):
            rows = [[dict(zip(("kind", "start", "stop"), s)) for s in find_secrets(x, words.value)] for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(rows, kind)], [key, "secrets"])
    return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, secrets array<struct<kind:string,start:long,stop:long>>")
