"""Exact duplicates by naming blocks of text with integers.

A text without its white space is cut into blocks of fixed size. Sorting puts
equal blocks side by side, and each takes the number of the first. Pairs of
neighbouring names are then named in the same way, level by level, until one
name stands for the whole document. Names compare contents, not hashes, so
different texts never share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

#: Bytes in a block.
BLOCK = 16384
SPACES = b" \t\n\x0b\x0c\r"


def _blocks(docs: DataFrame, block: int) -> DataFrame:
    """One row per document with the numbers of its blocks, and the blocks it is the first of its batch to hold.

    A block thus leaves a batch once, however many documents repeat it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = row = TaskContext.get().partitionId() << 33
        for batch in batches:
            numbers: dict[bytes, int] = {}
            out = {c: [] for c in ("row", "n_chars", "sha", "numbers", "new", "blocks")}
            for text in batch.column(1).to_pylist():
                bare = (text or "").encode().translate(None, SPACES)
                own, new, blocks = [], [], []
                for i in range(0, max(1, len(bare)), block):
                    part = bare[i : i + block]
                    if part not in numbers:
                        numbers[part] = following
                        new.append(following)
                        blocks.append(part)
                        following += 1
                    own.append(numbers[part])
                for c, value in zip(out, (row, len(text or ""), hashlib.sha256(bare).hexdigest(), own, new, blocks)):
                    out[c].append(value)
                row += 1
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            yield pa.record_batch([batch.column(0), *(pa.array(v, k) for v, k in zip(out.values(), kinds))], names=["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row bigint, n_chars bigint, sha string, numbers array<bigint>, new array<bigint>, blocks array<binary>"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _named_documents(rows: DataFrame) -> DataFrame:
    """``row``, ``level`` and ``name``: equal level and name mean equal texts."""
    first = F.first("number").over(Window.partitionBy("block").orderBy("number"))
    blocks = rows.select(F.explode(F.arrays_zip("new", "blocks")).alias("b")).select(F.col("b.new").alias("number"), F.col("b.blocks").alias("block"))
    names = blocks.select("number", first.alias("name"))
    width = F.size("numbers").alias("width")
    names = written(rows.select("row", width, F.posexplode("numbers").alias("at", "number")).join(names, "number").select("row", "width", "at", "name"), "block-names")

    done, level = names.where("width = 1").select("row", F.lit(0).alias("level"), "name"), 0
    widest = names.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        level, widest = level + 1, (widest + 1) // 2
        pairs = (
            names.where("width > 1")
            .groupBy("row", "width", F.expr("at div 2").alias("at"))
            .agg(F.max(F.expr("if(at % 2 = 0, name, null)")).alias("left"), F.coalesce(F.max(F.expr("if(at % 2 = 1, name, null)")), F.lit(-1)).alias("right"))
        )
        named = written(pairs.select("left", "right").distinct().sort("left", "right").withColumn("name", F.monotonically_increasing_id()), "pair-names")
        names = written(pairs.join(named, ["left", "right"]).select("row", F.expr("(width + 1) div 2").alias("width"), "at", "name"), "block-names")
        done = done.union(names.where("width = 1").select("row", F.lit(level), "name"))
    return done


def exact_copies(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Find documents whose texts are identical without ASCII white space.

    Of equal texts the row with the most characters stays, then the smallest
    ``doc_id``. Returns for every row ``doc_id``, ``keep_id`` (of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the compared text.
    A null text counts as empty. Of repeated rows with one id, one is kept.
    """
    rows = written(_blocks(docs, block), "blocks")
    named = rows.select("row", "doc_id", "n_chars", "sha").join(_named_documents(rows), "row")
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id", "row")).alias("best")
    groups = named.groupBy("level", "name").agg(F.count("*").alias("group_size"), best)
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256")
    )
