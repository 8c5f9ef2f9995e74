"""strata: lakehouse ingestion and curation operators for Apache Spark.

The library extracts source data in full or past a high-water mark, lands it as
files, loads landed files into bronze tables with lineage columns and evolving
schemas, applies change-aware upserts and snapshot replacement, standardises,
deduplicates and pivots records, and reconciles row counts between layers.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column); the heavy lifting is left to Catalyst and Spark's shuffle.
"""

__version__ = "0.1.0"
