"""Draw documents that resemble a target collection, by importance resampling.

Runs of one to three words are hashed into buckets. A bucket's gain says how
much more common it is in the target than in the corpus, a document's weight
is the sum of its runs' gains, and documents are drawn without replacement in
proportion to the exponential of their weight: those with the highest weight
plus Gumbel noise.

Texts are hashed many at a time: they are joined, one pass finds all words,
and runs that reach from one text into the next are masked out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.word_batches import joined_words, text_runs

BUCKETS = 10_000
#: Words below this length are appended to a checksum by table; longer ones one by one.
SHORT = 64


def _shifts() -> np.ndarray:
    """By number of bytes, place and value of a byte: what it adds to a checksum after so many more bytes."""
    table = np.zeros((SHORT + 1, 4, 256), dtype=np.uint32)
    for n in range(SHORT + 1):
        zeros = bytes(n)
        nothing = zlib.crc32(zeros)
        for place in range(4):
            table[n, place] = [zlib.crc32(zeros, value << 8 * place) ^ nothing for value in range(256)]
    return table


class RunHasher:
    """Buckets of all runs of one to three words, by the CRC-32 of the words joined by single spaces."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self.shifts = _shifts()

    def _shifted(self, sums: np.ndarray, n: np.ndarray) -> np.ndarray:
        out = self.shifts[n, 0, sums & 255]
        for place in (1, 2, 3):
            out ^= self.shifts[n, place, sums >> 8 * place & 255]
        return out

    def runs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket and the text of every run, and each text's number of words."""
        found, at, text = joined_words(texts)
        sums = np.fromiter(map(zlib.crc32, found), dtype=np.uint32, count=len(found))[at]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))[at]
        short = np.minimum(sizes, SHORT - 1)
        spaced = self._shifted(np.full(len(at), zlib.crc32(b" "), dtype=np.uint32), short) ^ sums
        hashed, of = [sums], [text]
        for further in (1, 2):
            # Each run of the last length, continued by a space and the next word.
            longer = self._shifted(hashed[-1][:-1], short[further:] + 1) ^ spaced[further:]
            for i in np.flatnonzero(sizes[further:] >= SHORT):
                longer[i] = zlib.crc32(b" " + found[at[i + further]], int(hashed[-1][i]))
            hashed.append(longer)
            of.append(text[: len(longer)])
        whole = [np.ones(len(text), dtype=bool), *(text[:-n] == text[n:] for n in (1, 2))]
        buckets = np.concatenate([h[w] for h, w in zip(hashed, whole)]) % self.buckets
        return buckets, np.concatenate([o[w] for o, w in zip(of, whole)]), np.bincount(text, minlength=len(texts))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, totals = RunHasher(buckets), np.zeros(buckets, dtype=np.int64)
        for _, texts in text_runs(batches):
            totals += np.bincount(hasher.runs(texts)[0], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(held), pa.array(totals[held])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for row in counts.collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, each count raised by one."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and ``weight`` (their gains) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher(len(gains))
        for rows, texts in text_runs(batches):
            buckets, text, n_words = hasher.runs(texts)
            n = np.bincount(text, minlength=len(texts))
            # Sums of whole numbers, exact in doubles.
            weight = np.bincount(text, weights=gains[buckets], minlength=len(texts)).astype(np.int64)
            yield pa.record_batch([rows.column("doc_id"), *map(pa.array, (n_words, n, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` or more, by likeness to ``target``'s texts.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``
    (weight plus noise) and ``rank`` for every row of ``docs``; rows that are
    not drawn have a null rank. Equal scores rank by ascending id. A null or
    wordless text weighs 0 and is never drawn if ``least_words`` is above 0.
    Repeated rows count as documents of their own, with the same noise. Other
    columns are ignored; an empty table gives an empty one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    rows = written(weighed(docs, gains).withColumn("score", F.col("weight") + noise), "weights")

    enough = F.col("n_words") >= least_words
    drawn = rows.where(enough).count() * percent // 100
    # Sorted ranges: a row's rank is its place in its range after the rows of earlier ranges.
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id")]
    place = F.monotonically_increasing_id()
    sorted_rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "ranks")
    part = F.shiftright("place", 33)
    sizes = sorted_rows.groupBy(part.alias("part")).count()
    # One row per range.
    earlier = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("earlier"))
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = sorted_rows.withColumn("part", part).join(F.broadcast(earlier), "part")
    return ranked.select(*rows.columns, F.when(enough & (rank <= drawn), rank).alias("rank"))
