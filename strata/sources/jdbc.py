"""Relational sources read in parallel over JDBC.

A full or incremental extract is split into ranges of a numeric or date
column; each range is one task and one source query. The bounds come from a
single ``min``/``max`` query pushed to the source, and the incremental
predicate is pushed as part of the query rather than appended as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source queries are abandoned after two hours.
DEFAULT_QUERY_TIMEOUT_SECONDS = 2 * 60 * 60


def extract_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    timeout_seconds: int = DEFAULT_QUERY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Read the rows of ``query`` from a relational source.

    With ``partition_column`` the read is split into ``num_partitions``
    ranges between the column's least and greatest values (every row is read
    exactly once: the first and last ranges are open-ended). Filters applied
    to the result, such as the high-water-mark filter of
    :func:`strata.operators.incremental.extract_incremental`, are pushed into
    each range's source query by Spark.
    """
    props = dict(properties or {})
    base = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("fetchsize", str(fetch_size))
        .option("queryTimeout", str(timeout_seconds))
        .options(**props)
    )
    if not partition_column:
        return base.option("query", query).load()
    bounds = (
        base.option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) b")
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return base.option("query", query).load()
    return (
        base.option("dbtable", f"({query}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(num_partitions))
        .load()
    )
