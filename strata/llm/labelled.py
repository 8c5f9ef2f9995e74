"""Bounded samples of documents to learn from, and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether the checksum of a row's ``doc_id`` as text puts it in ``fold``; never null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents, picked by a hash of their id.

    The picked labels are broadcast (at most ``most`` narrow rows), so texts
    are not shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    picked = known.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
