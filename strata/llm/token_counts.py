"""Count the tokens of whole texts without making their ids.

A byte-level tokenizer never merges across the words its pattern finds, so a
text has as many tokens as its words have. The lengths of frequent words are
counted out once and broadcast; each worker tokenises any other word when it
first meets it and remembers its length. No word is ever shuffled with its text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import byte_letters

#: How byte-level tokenizers cut a text into words before they merge.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Frequent words whose lengths are broadcast, the documents they are taken from (about), and their greatest length.
FREQUENT, SAMPLE, LONGEST = 50_000, 2_000, 40
#: Lengths a worker remembers, about 100 MB.
REMEMBERED = 1_000_000
#: Longer texts are counted word by word instead of from a list of all their words.
LONG_TEXT = 1_000_000


class UnknownCharacter(Exception):
    """Raised for a character without a category yet: libraries of different age may cut a text differently at it."""


class WordLengths(dict):
    """Tokens of each word; words it lacks are tokenised on their first lookup."""

    def __init__(self, spec: str, frequent: dict[str, int]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        content = json.loads(spec)
        before = content.get("pre_tokenizer") or {}
        if content.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex") or before.get("add_prefix_space"):
            raise ValueError("only byte-level tokenizers that take texts as they are can count by words")
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {byte: byte for byte in range(256)} | byte_letters()
        self.added = [t["content"] for t in content.get("added_tokens", [])]

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            raise UnknownCharacter(word)
        length = len(self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters)))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length

    def count(self, text: str) -> int:
        """As many tokens as the tokenizer itself makes of ``text``."""
        if any(token in text for token in self.added):
            return self.whole(text)
        words = WORD.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORD.finditer(text))
        try:
            return sum(map(self.__getitem__, words))
        except UnknownCharacter:
            return self.whole(text)


_known: list[tuple[str, WordLengths]] = []


def worker_lengths(spec: str, frequent: dict[str, int]) -> WordLengths:
    """The lengths that the Python worker keeps for its next tasks."""
    if not _known or _known[0][0] != spec:
        _known[:] = [(spec, WordLengths(spec, frequent))]
    return _known[0][1]


def frequent_lengths(docs: DataFrame, spec: str, most: int = FREQUENT, sample: int = SAMPLE) -> dict[str, int]:
    """Tokens of the ``most`` frequent words of about ``sample`` documents.

    Which words these are decides how fast texts are counted, not the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w for text in batch.column(0).to_pylist() for w in WORD.findall(text) if len(w) <= LONGEST)
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    texts = docs.sample(min(1.0, sample / max(docs.count(), 1)), seed=5).select("text").where("text is not null")
    counts = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]
    lengths = WordLengths(spec, {})
    return {word: lengths.count(word) for word in words if all(unicodedata.category(c) != "Cn" for c in word)}


def token_counts(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, for the content ``spec`` of a tokenizer file.

    Tokens are those of the text alone, without begin or end tokens. Names of
    special tokens inside a text count as the tokenizer has them: one token
    each. A null text counts as empty. Repeated rows each yield a row; other
    columns are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, spec))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = worker_lengths(spec, table.value)
        for batch in batches:
            texts = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = pa.array((lengths.count(t or "") for t in texts.to_pylist()), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), n_bytes, n_tokens], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
