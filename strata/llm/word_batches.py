"""Find the words of many texts in one pass over their joined bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from strata.llm.common import runs

#: No UTF-8 text holds this byte, so it tells where one text ends and the next begins.
SENTINEL = b"\xff"
#: Words are runs of ASCII letters and digits and of anything beyond ASCII. The pattern finds the sentinels too.
FOUND = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
#: Bytes of text joined at once; a longer text is joined with no other.
AT_ONCE = 4_000_000


def joined_words(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What the pattern finds in all texts, where the words are in that list, and the text each word is from.

    Only A to Z are lower-cased. A null text has no words.
    """
    found = FOUND.findall(SENTINEL.join((t or "").encode() for t in texts).lower())
    is_end = np.fromiter(map(SENTINEL.__eq__, found), dtype=bool, count=len(found))
    at = np.flatnonzero(~is_end)
    return found, at, np.searchsorted(np.flatnonzero(is_end), at)


def text_runs(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut batches into parts whose texts are small enough to be joined, with those texts."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        for rows in runs(np.array([len(t or "") for t in texts], dtype=np.int64), AT_ONCE):
            yield batch.slice(rows.start, rows.stop - rows.start), texts[rows]
