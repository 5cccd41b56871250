"""White-space words of texts, shared by the operators that count or compare them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "\\x20\\x09-\\x0D"
#: A word, for Spark's regular expressions.
WORD = f"[^{SPACE}]+"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; ``bytes.split`` splits at exactly the characters of ``SPACE``."""
    return text.encode("utf-8").split() if text else []


def small_batches(batches: Iterable[pa.RecordBatch], column: str, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``size`` bytes of one text column, or a single row."""
    for batch in batches:
        start, held = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for i, n in enumerate(lengths.tolist()):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
