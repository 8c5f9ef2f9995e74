"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that are left and the folder of
tables, and returns the documents that go on; the last one returns where each
piece of text lies in the packed sequences. Every row counts as a document of
its own, also if it shares its ``doc_id`` with others or has none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs
from strata.llm.common import ROW, numbered, written
from strata.llm.exact_dedup import exact_copies
from strata.llm.mixing import mixed_documents
from strata.llm.near_dedup import near_copies


def _kept(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``copies`` keeps. It gets ids that hold the row's number too, so that each is decided on alone."""
    rows = numbered(docs)
    decisions = copies(rows.select(F.struct("document.doc_id", ROW).alias("doc_id"), "document.text"))
    return rows.join(decisions.where("kept").select(f"doc_id.{ROW}"), ROW, "left_semi").select("document.*")


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return docs.where(jobs.quality_rules(docs, tables).text_score(F.col("text")) >= 0.5)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each set of equal texts."""
    return _kept(docs, exact_copies)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _kept(docs, near_copies)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of all pieces in sequences of 1024 tokens."""
    return jobs.packed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again by the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
