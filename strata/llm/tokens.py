"""Token ids of whole texts with a tokenizer file, at a fraction of the plain cost.

Byte-pair tokenizers split a text into words before they merge, and a word
ends where a letter meets a full stop, a comma or white space. So a text can
be cut there, each distinct piece tokenised once, and the ids put together
again. The result equals encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.common import runs

MARK = "\x1f"
#: Pieces a worker remembers between tasks (about 100 MB); the rest are tokenised anew in each run of texts.
REMEMBERED = 500_000
#: Bytes of text handled at once.
AT_ONCE = 1_000_000
CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[.,])")
#: A space and letters that every Unicode version lower-cases one by one.
WORD = re.compile("[ ][A-Za-zÀ-ÖØ-öø-ÿŒœ]+")
END_OF_TEXT = "<|endoftext|>"

_loaded: dict[int, PieceTokenizer] = {}


class _Numbers(dict):
    """Numbers each new key on its first lookup."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def byte_letters() -> dict[int, int]:
    """Code points that stand for bytes without a printable character: 256 and up, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in printable)}


class _WordTokenizer:
    """Tokenises plain words without the normaliser and the pattern, which leave such words as they are.

    Knows two kinds of tokenizer: lower-casing ones that mark the end of each
    word, and byte-level ones that keep the space before it.
    """

    def __init__(self, tokenizer, spec: dict):
        from tokenizers import Tokenizer, pre_tokenizers

        self.lower = bool(spec["model"].get("end_of_word_suffix"))
        edge = spec["model"]["end_of_word_suffix"] if self.lower else chr(byte_letters()[32])
        self.edges = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        for token, number in tokenizer.get_vocab().items():
            self.edges[number] = token.endswith(edge) if self.lower else token.startswith(edge)
        self.edge = edge
        self.letters = {k: v for k, v in byte_letters().items() if k > 32}
        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    @staticmethod
    def knows(spec: dict) -> bool:
        names = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        before = spec.get("pre_tokenizer") or {}
        marked = names == ["NFC", "Replace", "Lowercase"] and spec["model"].get("end_of_word_suffix")
        spaced = not spec.get("normalizer") and before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        return spec["model"]["type"] == "BPE" and bool(marked or spaced)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each word; the words match ``WORD``."""
        joined = "".join(words)
        if self.lower:
            joined = joined.lower()
        if not joined.isascii():
            joined = joined.encode().decode("latin-1").translate(self.letters)
        if not self.lower:
            joined = joined.replace(" ", " " + self.edge)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint32)
        at = np.flatnonzero(self.edges[ids])
        return ids, np.diff(at, prepend=-1) if self.lower else np.diff(at, append=len(ids))


class PieceTokenizer:
    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.separator = self.tokenizer.token_to_id(END_OF_TEXT)
        content = json.loads(spec)
        self.words = _WordTokenizer(self.tokenizer, content) if _WordTokenizer.knows(content) else None
        self.pieces = _Numbers()
        self.first = np.zeros(0, dtype=np.int64)  # of each piece's ids in self.ids
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)
        # What may join a piece to the next: white space at its end, or a symbol before a full stop or comma.
        self.space = np.zeros(0, dtype=bool)
        self.symbol = np.zeros(0, dtype=bool)
        self.stop = np.zeros(0, dtype=bool)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each; None counts as empty."""
        if not texts:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        numbers = []
        for text in texts:
            text = text or ""
            for c in " \n.,":
                text = text.replace(c, MARK + c)
            numbers.append(self._numbers(text.split(MARK)))
        self._learn()
        for i, text in enumerate(texts):
            own = numbers[i]
            if text and (MARK in text or self.space[own].any() or (self.symbol[own[:-1]] & self.stop[own[1:]]).any()):
                numbers[i] = self._numbers(CUT.split(text))
        self._learn()
        sizes = np.fromiter((self.length[n].sum() for n in numbers), dtype=np.int64, count=len(numbers))
        flat = np.concatenate(numbers)
        length = self.length[flat]
        shift = self.first[flat] - (np.cumsum(length) - length)
        ids = self.ids[np.repeat(shift, length) + np.arange(length.sum())]
        self._forget()
        return ids, sizes

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.pieces.__getitem__, pieces), dtype=np.int32, count=len(pieces))

    def _learn(self) -> None:
        known = len(self.length)
        if known == len(self.pieces):
            return
        new = list(self.pieces)[known:]
        plain = np.fromiter(map(bool, map(WORD.fullmatch, new)), dtype=bool, count=len(new)) & (self.words is not None)
        length, first = np.zeros(len(new), dtype=np.int64), np.zeros(len(new), dtype=np.int64)
        ids, at = [self.ids], len(self.ids)
        for rows, encode in ((np.flatnonzero(plain), self.words and self.words.encode), (np.flatnonzero(~plain), self._encode_any)):
            for start in range(0, len(rows), 1000):
                own = rows[start : start + 1000]
                found, lengths = encode([new[i] for i in own])
                length[own] = lengths
                first[own] = at + np.cumsum(lengths) - lengths
                ids.append(found)
                at += len(found)
        self.ids = np.concatenate(ids)
        self.first, self.length = np.concatenate([self.first, first]), np.concatenate([self.length, length])
        last = [p[-1:] or "a" for p in new]
        space, letter, stop = (np.fromiter(values, dtype=bool, count=len(new)) for values in (map(str.isspace, last), map(str.isalnum, last), (p[:1] in (".", ",") for p in new)))
        self.space, self.symbol, self.stop = np.concatenate([self.space, space]), np.concatenate([self.symbol, ~letter]), np.concatenate([self.stop, stop])

    def _encode_any(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As the tokenizer has it; the end-of-text token parts the pieces, unless one of them spells it."""
        if self.separator is None or any(END_OF_TEXT in p for p in pieces):
            found = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
            return np.array([i for f in found for i in f], dtype=np.uint32), np.array([len(f) for f in found], dtype=np.int64)
        row = np.array(self.tokenizer.encode_batch_fast([END_OF_TEXT.join(pieces)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        parts = np.flatnonzero(row == self.separator)
        return np.delete(row, parts), np.diff(parts, prepend=-1, append=len(row)) - 1

    def _forget(self) -> None:
        """Drop the newest pieces beyond the limit; common ones come early."""
        if len(self.pieces) > REMEMBERED:
            while len(self.pieces) > REMEMBERED:
                self.pieces.popitem()
            for name in ("first", "length", "space", "symbol", "stop"):
                setattr(self, name, getattr(self, name)[:REMEMBERED].copy())
            end = int((self.first + self.length).max())
            self.ids = self.ids[:end].copy()


def piece_tokenizer(spec: str) -> PieceTokenizer:
    """The tokenizer of a file's content, kept by the Python worker for its next tasks."""
    key = zlib.crc32(spec.encode())
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceTokenizer(spec)
    return _loaded[key]


def encoded(batches: Iterator[pa.RecordBatch], spec: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For batches of an id and a text: ids of some rows, their token ids closed by ``end_id``, and how many each has."""
    tokenizer = piece_tokenizer(spec)
    for batch in batches:
        # Only a run's texts exist as strings at a time.
        for rows in runs(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64), AT_ONCE):
            ids, sizes = tokenizer.encode(batch.column(1)[rows].to_pylist())
            yield batch.column(0)[rows], np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1


def read_spec(path: str) -> str:
    """Content of a tokenizer file; it travels with the tasks, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
