"""The operators applied to whole tables of a folder, one function per job.

Each takes a session and the folder that holds the tables, and returns one
row per document or vector with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.backoff_scores import backoff_scores
from strata.llm.exact_dedup import exact_copies
from strata.llm.labelled import held_out
from strata.llm.language import fit_languages, with_language
from strata.llm.lexical_search import best_documents
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_copies
from strata.llm.packing import pack, token_pieces
from strata.llm.quality_rules import RuleEnsemble, fit_rules, with_quality
from strata.llm.target_sampling import resample_to_target
from strata.llm.token_counts import token_counts
from strata.llm.token_store import read_token_store, token_ids, write_token_store
from strata.llm.tokens import read_spec
from strata.llm.toxicity import fit_grammar, with_toxicity
from strata.llm.vector_links import linked_vectors
from strata.session import run_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _tokenizer(name: str) -> str:
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids as a Huffman-coded store and read them back, with a checksum each."""
    path = run_dir(spark, "token-store")
    write_token_store(token_ids(_documents(spark, tables), _tokenizer("word_bpe_49k.json"), end_id=2), path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text but for white space, and which of them stays."""
    return exact_copies(_documents(spark, tables))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix by source weights 1, 2, 3 takes of each document."""
    return mix_sources(_documents(spark, tables)).select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Place all documents' token pieces in sequences of 1024 tokens; a checksum stands for each piece's ids."""
    pieces = token_pieces(docs, _tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packed_documents(_documents(spark, tables))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_copies(_documents(spark, tables))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return linked_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def quality_rules(docs: DataFrame, tables: str) -> RuleEnsemble:
    """Rules learned from the labels outside the held-out third."""
    labels = docs.sparkSession.read.parquet(f"{tables}/labels.parquet")
    return fit_rules(docs, labels.where(~held_out(3, 1)))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = _documents(spark, tables)
    scored = with_quality(docs.select("doc_id", "text"), quality_rules(docs, tables))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labels outside the held-out quarter."""
    docs = _documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(4, 2))
    scored = with_toxicity(docs, fit_grammar(docs, labels))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from the documents outside the held-out fifth."""
    docs = _documents(spark, tables)
    found = with_language(docs, fit_languages(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well the runs of up to three words of all other documents predict each document."""
    return backoff_scores(_documents(spark, tables)).select("doc_id", F.col("n_words").alias("word_count"), "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return best_documents(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weight every document by its likeness to the benchmark texts and draw a twentieth of them."""
    drawn = resample_to_target(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    counts = token_counts(_documents(spark, tables), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
