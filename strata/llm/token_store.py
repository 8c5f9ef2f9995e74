"""Token ids of a corpus in compact binary files, in order of document id.

A store is a folder with three parquet tables: ``codebook`` (code length of
every id that occurs), ``documents`` (one row per document: number of tokens,
bits, and the bit offset of every block of tokens) and ``parts`` (how many
tokens come before each part file's first document). Code lengths follow
from the counts of ids in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import binary_column, binary_values, runs, written
from strata.llm.huffman import BLOCK, Codebook, code_lengths
from strata.llm.tokens import encoded

#: Longest code in bits: the decoding table has two to this power entries.
LONGEST_CODE = 16
#: Tokens handled at once in a task.
AT_ONCE = 1_000_000


def token_ids(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 4-byte integers, closed by ``end_id``) of every row.

    A null text counts as empty and yields the end id alone. Repeated rows
    each yield a row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, sizes in encoded(batches, spec, end_id):
            yield pa.record_batch([doc_ids, pa.array(sizes), binary_column(ids, sizes)], names=["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, ids binary")


def write_token_store(tokens: DataFrame, path: str) -> None:
    """Write rows of ``token_ids`` as a store at ``path``. Rows with a null id come first."""
    spark = tokens.sparkSession

    def narrow(batches):  # two bytes for each id where they suffice
        for batch in batches:
            ids, sizes = binary_values(batch.column(2), "<u4")
            small = ids.max(initial=0) < 1 << 16
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(np.full(len(sizes), small)), binary_column(ids.astype("<u2") if small else ids, sizes)],
                names=["doc_id", "n_tokens", "short", "ids"],
            )

    def widened(batch):
        ids = [np.frombuffer(v, dtype="<u2" if s else "<u4") for v, s in zip(batch.column("ids").to_pylist(), batch.column("short").to_pylist())]
        return np.concatenate(ids) if ids else np.zeros(0, dtype="<u2")

    def count(batches):
        totals = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(widened(batch), minlength=len(totals))
            found[: len(totals)] += totals
            totals = found
        ids = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(ids), pa.array(totals[ids])], names=["id", "n"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    staged = written(tokens.mapInArrow(narrow, f"doc_id {kind}, n_tokens bigint, short boolean, ids binary"), "tokens")
    # As many rows as the vocabulary has ids at most.
    counts = staged.select("short", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id")
    symbols = counts["id"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts["n"].to_numpy(dtype=np.int64), max(LONGEST_CODE, len(symbols).bit_length()))
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id bigint, length bigint").coalesce(1).write.parquet(f"{path}/codebook")

    def encode(batches):
        book, part, before = Codebook(symbols, lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for rows in runs(sizes, AT_ONCE):
                some, n = batch.slice(rows.start, rows.stop - rows.start), sizes[rows]
                data, n_bytes, marks = book.encode(widened(some), n)
                earlier = before + np.cumsum(n) - n
                before += int(n.sum())
                yield pa.record_batch(
                    [some.column("doc_id"), pa.array(np.full(len(n), part)), pa.array(earlier), pa.array(n), binary_column(marks, (n + BLOCK - 1) // BLOCK), binary_column(data, n_bytes)],
                    names=["doc_id", "part", "before", "n_tokens", "blocks", "bits"],
                )

    (
        staged.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "n_tokens", "ids")
        .mapInArrow(encode, f"doc_id {kind}, part bigint, before bigint, n_tokens bigint, blocks binary, bits binary")
        .write.option("compression", "none")
        .parquet(f"{path}/documents")
    )
    # One row per part file.
    sizes = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sizes.select("part", earlier.alias("part_start")).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids`` (4-byte integers)."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    symbols, lengths = book["id"].to_numpy(dtype=np.int64), book["length"].to_numpy(dtype=np.int64)

    def decode(batches):
        book = Codebook(symbols, lengths)
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for rows in runs(sizes, AT_ONCE):
                some, n = batch.slice(rows.start, rows.stop - rows.start), sizes[rows]
                data, n_bytes = binary_values(some.column("bits"), "u1")
                marks, _ = binary_values(some.column("blocks"), "<u4")
                ids = book.decode(data, n_bytes, n, marks)
                yield pa.record_batch([*(some.column(c) for c in ("doc_id", "part", "before", "n_tokens")), binary_column(ids.astype("<u4"), n)], names=["doc_id", "part", "before", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/documents")
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.mapInArrow(decode, f"doc_id {kind}, part bigint, before bigint, n_tokens bigint, ids binary")
    parts = spark.read.parquet(f"{path}/parts")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids")
