"""Rank all documents for each of a set of queries by the terms they share.

Documents are kept as vectors of impacts, one for each query term they hold.
A term's documents are clustered by likeness into blocks, and each block is
summed up by the greatest impact of every term in it. What a query gives for
that summary bounds the score of every document of the block, so a block is
skipped only if it cannot hold one of the best documents. The result is exact.

Tasks search their own documents and pass on the best of them for each query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import binary_column, binary_values, runs, written
from strata.llm.word_batches import joined_words, text_runs

#: Characters of query texts searched for at once; more queries take more passes.
QUERIES_AT_ONCE = 2_000_000
#: Impacts of documents that are clustered and searched together.
IMPACTS_AT_ONCE = 500_000
#: Documents in a block, about.
BLOCK = 64
#: Directions that documents are compared in when they are clustered.
DIRECTIONS = 16
#: The best documents of a query are first sought in so many parts.
PARTS = 64


@dataclass
class Query:
    terms: np.ndarray  # by falling weight
    weights: np.ndarray  # times the term's occurrences in the query
    best: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))  # highest scores so far

    def least(self, most: int) -> int:
        """The score a document needs to be among the best."""
        return int(self.best[0]) if len(self.best) == most else 1


def term_vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and, of the given ``terms``, which the text holds and how often."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches):
            found, at, text = joined_words(texts)
            term = np.fromiter(map(known.value.get, found, repeat(-1)), dtype=np.int64, count=len(found))[at]
            held = term >= 0
            pairs, times = np.unique(text[held] * len(terms) + term[held], return_counts=True)
            sizes = np.bincount(pairs // len(terms), minlength=len(texts))
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(np.bincount(text, minlength=len(texts))), binary_column((pairs % len(terms)).astype("<u4"), sizes), binary_column(times.astype("<u4"), sizes)],
                names=["doc_id", "n", "terms", "times"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(vectors, f"doc_id {kind}, n bigint, terms binary, times binary")


def collection_statistics(vectors: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms of all documents, and how many documents hold each of the given terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            holding += np.bincount(binary_values(batch.column(0), "<u4")[0], minlength=n_terms)
        held = np.flatnonzero(holding)
        yield pa.record_batch([pa.array(held), pa.array(holding[held])], names=["term", "n"])

    row = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    holding = np.zeros(n_terms, dtype=np.int64)
    counts = vectors.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    for r in counts.collect():  # one row per query term at most
        holding[r["term"]] = r["n"]
    return row["docs"], row["n"], holding


class Impacts:
    """Vectors of some documents, with each term's documents in blocks of similar ones."""

    def __init__(self, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray, weight: np.ndarray):
        self.sizes, self.term, self.impact = sizes, term, impact
        self.first = np.cumsum(sizes) - sizes
        by_term = np.argsort(term, kind="stable")
        self.docs = np.repeat(np.arange(len(sizes)), sizes)[by_term]
        self.ends = np.searchsorted(term[by_term], np.arange(len(weight) + 1))
        self.greatest = np.zeros(len(weight), dtype=np.int64)
        np.maximum.at(self.greatest, term, impact)
        directions = np.random.default_rng(3).choice(np.array([-1, 1], dtype=np.float32), (len(weight), DIRECTIONS))
        spread = directions[term] * (impact * weight[term]).astype(np.float32)[:, None]
        at = np.add.reduceat(spread, self.first) if len(sizes) else spread
        self.at = at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def _entries(self, docs: np.ndarray) -> np.ndarray:
        sizes = self.sizes[docs]
        return np.repeat(self.first[docs] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents, the block of each, and every block's greatest impacts."""
        docs = self.docs[self.ends[term] : self.ends[term + 1]]
        n = -(-len(docs) // BLOCK)
        centres = self.at[docs[np.linspace(0, len(docs) - 1, n).astype(np.int64)]]
        block = np.argmax(self.at[docs] @ centres.T, axis=1)
        summary = np.zeros((n, len(self.greatest)), dtype=np.int64)
        entries = self._entries(docs)
        np.maximum.at(summary, (np.repeat(block, self.sizes[docs]), self.term[entries]), self.impact[entries])
        return docs, block, summary

    def scores(self, docs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores, given the query's weight of every term. Each document holds a term."""
        entries = self._entries(docs)
        sizes = self.sizes[docs]
        return np.add.reduceat(weight[self.term[entries]] * self.impact[entries], np.cumsum(sizes) - sizes)


def search(impacts: Impacts, queries: list[Query], order: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, documents that may be among its ``most`` best, and their scores.

    Terms are taken in the given order, rarest first. A query is done once its
    remaining terms together cannot lift a document to the score it needs.
    """
    place = np.argsort(order)
    asking = defaultdict(list)
    for number, query in enumerate(queries):
        rest = np.cumsum((query.weights * impacts.greatest[query.terms])[::-1])[::-1]
        for term, reach in zip(query.terms.tolist(), rest.tolist()):
            if impacts.greatest[term]:
                asking[term].append((number, reach))
    seen = np.zeros((len(queries), len(impacts.sizes)), dtype=bool)
    found = defaultdict(list)
    weight = np.zeros(len(order), dtype=np.int64)
    for term in sorted(asking, key=place.__getitem__):
        going = [number for number, reach in asking[term] if reach >= queries[number].least(most)]
        if not going:
            continue
        docs, block, summary = impacts.blocks(term)
        for number in going:
            query = queries[number]
            bound = summary[:, query.terms] @ query.weights
            best_first = np.argsort(-bound, kind="stable")
            weight[query.terms] = query.weights
            start, step = 0, 1
            while start < len(best_first) and bound[best_first[start]] >= query.least(most):
                some = np.isin(block, best_first[start : start + step]) & ~seen[number, docs]
                start, step = start + step, step * 2
                new = docs[some]
                if len(new):
                    seen[number, new] = True
                    scores = impacts.scores(new, weight)
                    good = scores >= query.least(most)
                    found[number].append((new[good], scores[good]))
                    query.best = np.sort(np.concatenate([query.best, scores[good]]))[-most:]
            weight[query.terms] = 0
    for number, parts in found.items():
        yield number, np.concatenate([d for d, _ in parts]), np.concatenate([s for _, s in parts])


def _best(rows: DataFrame, by: list[str], most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= most)


def _ranked(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame:
    """``query`` (place in ``texts``), ``rank``, ``doc_id`` and ``score``."""
    found, at, text = joined_words(texts)
    held = [Counter() for _ in texts]
    for i, number in zip(at.tolist(), text.tolist()):
        held[number][found[i]] += 1
    terms = {term: i for i, term in enumerate(sorted(set().union(*held)))}
    vectors = written(term_vectors(docs, terms), "term-vectors")
    n_docs, n_terms, holding = collection_statistics(vectors, len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    order = np.argsort(-weight, kind="stable")
    place = np.argsort(order)
    asked = []
    for counts in held:
        own = np.array(sorted((terms[t] for t in counts), key=place.__getitem__), dtype=np.int64)
        names = {terms[t]: n for t, n in counts.items()}
        asked.append((own, weight[own] * np.array([names[t] for t in own.tolist()], dtype=np.int64)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [Query(*q) for q in asked]
        for batch in batches:
            term, sizes = binary_values(batch.column("terms"), "<u4")
            times, _ = binary_values(batch.column("times"), "<u4")
            ends = np.cumsum(sizes)
            length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            for rows in runs(sizes, IMPACTS_AT_ONCE):
                own = slice(ends[rows.start] - sizes[rows.start], ends[rows.stop - 1])
                tf = times[own].astype(np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length[rows], sizes[rows]))
                holds = np.flatnonzero(sizes[rows])
                if not len(holds):
                    continue
                ids = batch.column("doc_id")[rows.start : rows.stop].take(pa.array(holds))
                by_id = pc.rank(ids, null_placement="at_start", tiebreaker="first").to_numpy()
                for number, docs, scores in search(Impacts(sizes[rows][holds], term[own].astype(np.int64), impact, weight), queries, order, most):
                    first = np.lexsort([by_id[docs], -scores])[:most]
                    yield pa.record_batch([pa.array(np.full(len(first), number)), ids.take(pa.array(docs[first])), pa.array(scores[first])], names=["query", "doc_id", "score"])

    if not n_terms:
        vectors = vectors.limit(0)
    rows = vectors.select("doc_id", "n", "terms", "times").mapInArrow(best, f"query bigint, doc_id {kind}, score bigint")
    parts = _best(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), ["query", "part"], most)
    return _best(parts, ["query"], most).select("query", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A term
    counts once for each time the query holds it, rare terms more, and less
    the longer the document. Equal scores rank by ascending id, null first. Null or
    wordless texts find nothing and are never found. Repeated rows of either
    table count as documents or queries of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", "text").where("text is not null")
    chars = asked.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    parts = -(-chars // QUERIES_AT_ONCE) or 1
    kind = queries.schema["item_id"].dataType.simpleString()
    results = []
    for part in range(parts):
        # About `QUERIES_AT_ONCE` characters of text.
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query bigint, item_id {kind}")
        found = _ranked(docs, [r["text"] for r in rows], most)
        results.append(found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)
