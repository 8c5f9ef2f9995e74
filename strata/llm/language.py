"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit, a linear classifier over hashed
letter sequences tells the languages with that bit from the others; the
codeword with the least loss over all bits wins, so single wrong bits do no
harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import runs

#: Documents to learn each language from, about, at most.
SAMPLE = 8_000
BUCKETS = 1 << 16
UNKNOWN = "und"


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three bytes that start in each lower-cased text, and their number per text."""
    packed = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b"  ".join([*packed, b""]), dtype=np.uint8).astype(np.uint32)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    sizes = np.array([len(p) for p in packed], dtype=np.int64)
    # Runs that start in the two spaces after a text belong to none.
    own = np.ones(len(code), dtype=bool)
    ends = np.cumsum(sizes + 2)[:-1]
    own[ends - 1], own[ends - 2] = False, False
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16))[own], sizes


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages: every way to part up to 5 of them, else the best of random codes."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 5:
        bits = [[1 if (k >> i) & 1 else -1 for i in range(n)] for k in range(1, 1 << (n - 1))]
        return np.array(bits, dtype=np.float64).reshape(-1, n).T
    random, width = np.random.default_rng(11), int(np.ceil(10 * np.log2(n)))
    drawn = []
    while len(drawn) < 50:
        code = random.choice([-1.0, 1.0], size=(n, width))
        if (np.abs(code.sum(axis=0)) < n).all():
            drawn.append(code)
    return max(drawn, key=lambda c: -(c @ c.T - np.eye(n) * width * 2).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # one column per bit

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """From the bucket counts of each language."""
        languages = sorted(counts)
        code = codewords(len(languages))
        share = np.stack([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages]) if languages else np.zeros((0, BUCKETS))
        weights = np.zeros((BUCKETS, code.shape[1]), dtype=np.float32)
        for bit in range(code.shape[1]):
            one = code[:, bit] > 0
            odds = np.log(share[one].mean(axis=0)) - np.log(share[~one].mean(axis=0))
            # A text of average clarity gets a margin of 1.
            weights[:, bit] = odds / np.abs(share @ odds).mean()
        return cls(languages, code, weights)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether two codewords fit about as well."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        buckets, sizes = _sequences(texts)
        ends = np.cumsum(sizes)
        margins = np.zeros((len(texts), self.code.shape[1]))
        for bit in range(self.code.shape[1]):
            total = np.concatenate([[0.0], np.cumsum(self.weights[:, bit][buckets], dtype=np.float64)])
            margins[:, bit] = (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)
        loss = np.log1p(np.exp(-4 * margins[:, None, :] * self.code)).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        unknown = np.array([not any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        best = np.where(unknown, 0.0, chance.max(axis=1))
        names = [UNKNOWN if u else self.languages[i] for u, i in zip(unknown, chance.argmax(axis=1))]
        return names, best, best < 0.6


def fit_languages(docs: DataFrame, most: int = SAMPLE) -> LanguageModel:
    """Learn from about ``most`` documents of each language, picked by a hash, or from all if it has fewer.

    Every language of a document with a text is learned, however rare it is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, texts = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1).to_pylist()
            for language in set(languages):
                buckets, _ = _sequences([texts[i] for i in np.flatnonzero(languages == language)])
                totals[language] = totals.get(language, 0) + np.bincount(buckets, minlength=BUCKETS)
        for language, found in totals.items():
            held = np.flatnonzero(found)
            yield pa.record_batch([pa.array([language] * len(held), pa.string()), pa.array(held), pa.array(found[held])], names=["lang", "bucket", "n"])

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    known = known.select("lang", "text", (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(2**53)).alias("place"))
    # The least place counts too, so that no language is left without a document.
    bounds = known.groupBy(F.col("lang").alias("of")).agg(F.greatest(F.lit(most) / F.count("*"), F.min("place")).alias("bound"))
    sample = known.join(F.broadcast(bounds), (F.col("lang") == F.col("of")) & (F.col("place") <= F.col("bound"))).select("lang", "text")
    found = sample.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # a row per language and bucket at most
    counts = {lang: np.bincount(own["bucket"], weights=own["n"], minlength=BUCKETS) for lang, own in found.groupby("lang")}
    return LanguageModel.fit(counts)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for rows in runs(np.array([len(t or "") for t in texts], dtype=np.int64), 1_000_000):
                names, score, ambiguous = shared.value.predict(texts[rows])
                yield pa.record_batch([batch.column(0)[rows], pa.array(names), pa.array(score), pa.array(ambiguous)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
