"""Language-model scores by stupid backoff, from counts of the corpus itself.

The counts of all word n-grams form a table partitioned by hash. Documents
are dealt into chunks; a chunk asks for each of its different n-grams once,
however often they occur, gets their counts back in the order it asked, and
sums the scores of each document. A document's own n-grams are taken off the
counts, so a text is judged by the others.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written

#: Longest n-gram counted.
ORDER = 3
BACKOFF = 0.4
#: Words are runs of letters, marks and numbers. Texts without marks take the faster pattern.
WORD, WORD_WITHOUT_MARKS = regex.compile(r"[\p{L}\p{M}\p{N}]+"), re.compile(r"[^\W_]+")
MAYBE_MARK = re.compile("[" + "".join(chr(c) for c in range(1 << 16) if unicodedata.category(chr(c))[0] == "M") + "\U00010000-\U0010ffff]")
#: Characters of text in a chunk, and behind each partition of the count table.
CHUNK = 8_000_000
#: Bits that tell n-grams of one partition apart; about one in a million is mistaken for another.
BITS = 40
REMEMBERED = 500_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return value


_words = _WordHashes()


def ngram_keys(texts: list[str | None], order: int, partition_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n from 1 to ``order``, the keys of all n-grams of the texts, and the text of each word.

    The n-grams are in order of their first word; where one would reach into
    the next text its key is -1. The top bits of a key name its partition.
    """
    if len(_words) > REMEMBERED:
        _words.clear()
    sizes, hashes = [], []
    for text in texts:
        text = (text or "").lower()
        plain = text.isascii() or not MAYBE_MARK.search(text)
        words = (WORD_WITHOUT_MARKS if plain else WORD).findall(text)
        sizes.append(len(words))
        hashes.append(np.fromiter(map(_words.__getitem__, words), dtype=np.uint64, count=len(words)))
    word = np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)])
    of = np.repeat(np.arange(len(texts)), sizes)
    keys, gram = [], word
    for n in range(1, order + 1):
        if n > 1:
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word[n - 1 :]
        mixed = (gram ^ (gram >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(n)
        key = ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(64 - BITS - partition_bits)).astype(np.int64)
        keys.append(np.where(of[: len(key)] == of[n - 1 :], key, -1))
    return keys, of


def _planes(values: np.ndarray, width: int) -> bytes:
    """The last ``width`` bytes of each number, byte by byte, so that leading bytes compress away."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T.tobytes()


def _from_planes(data: bytes, width: int, start: int = 0) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    values = np.full(planes.shape[1], start, dtype=np.int64)
    for plane in planes:
        values = (values << 8) | plane
    return values


def word_scores(keys: list[np.ndarray], of: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's log score but for the corpus size, and whether it was scored by its own count alone.

    ``totals`` are the counts in the corpus of the different keys, in the order of the keys.
    """
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.concatenate([np.zeros(len(known) - len(totals), dtype=np.int64), totals])  # -1 comes first
    others = []
    for key, at in zip(keys, np.split(place, np.cumsum([len(k) for k in keys])[:-1])):
        own = totals[at]
        # Only n-grams that occur again can be in another text.
        again = np.flatnonzero((key >= 0) & (own > 1))
        _, inverse, here = np.unique(at[again] * (int(of[-1]) + 1) + of[again], return_inverse=True, return_counts=True)
        count = np.zeros(len(key), dtype=np.int64)
        count[again] = own[again] - here[inverse]
        others.append(count)
    n_words = len(of)
    score, left = np.zeros(n_words), np.ones(n_words, dtype=bool)
    for n in range(len(keys), 1, -1):
        # Words that have n - 1 others before them in their text.
        able = np.flatnonzero(keys[n - 1] >= 0)
        able = able[left[able + n - 1]]
        ending, context = others[n - 1][able], others[n - 2][able]
        seen = ending > 0
        word = able + n - 1
        score[word[seen]] += np.log(ending[seen] / np.maximum(context[seen], ending[seen]))
        score[word[~seen]] += np.log(BACKOFF)
        left[word[seen]] = False
    score[left] += np.log(others[0][left] + 1)
    return score, left


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum over the words) and ``score`` (per word) of every row.

    Scores are natural logarithms, higher for texts made of common n-grams and
    never above 0. With the counts in all other rows, a word scores its n-gram's
    share of the n-gram before it, or ``BACKOFF`` times its score after one word
    less; alone it scores its own share, both counts raised by one. A text
    without words, or null, has a ``log_score`` of 0 and a null ``score``.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = max(1, -(-size // CHUNK))
    partition_bits = max(1, (chunks - 1).bit_length())
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk")).repartition("chunk")

    def ask(texts: pa.Table) -> pa.Table:
        keys, _ = ngram_keys(texts.column("text").to_pylist(), order, partition_bits)
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        real = np.searchsorted(found, 0)
        found, counts = found[real:], counts[real:]
        partitions, starts = np.unique(found >> BITS, return_index=True)
        cuts = list(zip(starts, [*starts[1:], len(found)]))
        return pa.table(
            {
                "partition": pa.array(partitions, pa.int64()),
                "chunk": pa.array([texts.column("chunk")[0].as_py()] * len(cuts), pa.int64()),
                "keys": pa.array([_planes(found[a:b], BITS // 8) for a, b in cuts], pa.binary()),
                "counts": pa.array([_planes(counts[a:b], 8) for a, b in cuts], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        asked = [_from_planes(k, BITS // 8) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([_from_planes(c, 8) for c in table.column("counts").to_pylist()])
        keys, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.zeros(len(keys), dtype=np.int64)
        np.add.at(totals, inverse, counts)
        ends = np.cumsum([len(own) for own in asked])
        replies = [_planes(totals[inverse[end - len(own) : end]], 8) for own, end in zip(asked, ends)]
        return pa.table({"partition": table.column("partition"), "chunk": table.column("chunk"), "totals": pa.array(replies, pa.binary())})

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, of = ngram_keys(texts.column("text").to_pylist(), order, partition_bits)
        answers = answers.sort_by("partition")
        totals = np.concatenate([*(_from_planes(t, 8) for t in answers.column("totals").to_pylist()), np.zeros(0, dtype=np.int64)])
        n_words = np.bincount(of, minlength=len(texts))
        partial, alone = word_scores(keys, of, totals) if len(of) else (np.zeros(0), np.zeros(0))
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "n_words": pa.array(n_words),
                "partial": pa.array(np.bincount(of, weights=partial, minlength=len(texts)).astype(np.float64)),
                "alone": pa.array(np.bincount(of, weights=alone, minlength=len(texts)).astype(np.int64)),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Both uses of the dealt documents take the same columns, so that Spark shuffles them once.
    questions = dealt.groupBy("chunk").applyInArrow(ask, "partition bigint, chunk bigint, keys binary, counts binary")
    answers = questions.groupBy("partition").applyInArrow(answer, "partition bigint, chunk bigint, totals binary")
    summed = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(add_up, f"doc_id {kind}, n_words bigint, partial double, alone bigint")
    summed = written(summed, "scores")
    words = summed.agg(F.sum("n_words")).first()[0] or 0
    log_score = F.when(F.col("n_words") > 0, F.col("partial") - F.col("alone") * F.log(words - F.col("n_words") + 1.0)).otherwise(0.0)
    return summed.select("doc_id", "n_words", log_score.alias("log_score"), F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("score"))
