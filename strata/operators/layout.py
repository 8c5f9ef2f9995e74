"""Table layout rewrites: compaction, clustering and maintenance.

Each rewrite reads the current version, writes a new one and repoints the
catalog table only after the write succeeded, so readers never see a
half-written table and the multiset of rows is unchanged.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.catalog import analyze_table, table_location, write_table
from strata.sources.files import folder_size

# Target size of rewritten files.
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
# Bits per clustering column in the interleaved (Z-order) key: 1,024 buckets.
ZORDER_BITS = 10


def file_count_for(spark: SparkSession, name: str, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` the table's current data fills."""
    size = folder_size(spark, table_location(spark, name))
    return max(1, math.ceil(size / target_bytes))


def _common_prefix(df: DataFrame, column: str) -> int:
    """How many characters all texts of a column begin with."""
    c = F.col(f"`{column}`").cast("string")
    low, high = df.agg(F.min(c), F.max(c)).first()
    return len(os.path.commonprefix([low or "", high or ""]))


def _ordinal(c: Column, dtype: T.DataType, skip: int = 0) -> Column:
    """An order-preserving 64-bit value for a clustering column; texts count from character ``skip`` on."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.floor(c.cast("double")).cast("long")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    # Text: the first seven UTF-8 bytes after the common beginning as a big-endian number, right-padded so
    # shorter strings sort first, which keeps the byte order of the prefixes.
    prefix = F.hex(F.substring(F.encode(F.substr(c.cast("string"), F.lit(skip + 1)), "UTF-8"), 1, 7))
    return F.conv(F.rpad(prefix, 14, "0"), 16, 10).cast("long")


def zorder_key(df: DataFrame, columns: list[str], bits: int = ZORDER_BITS) -> DataFrame:
    """``df`` with ``__z``: an interleaved-bit key over ``columns``.

    Each column is first mapped to an order-preserving number, then to one of
    ``2**bits`` buckets of about equal row count, using approximate quantiles
    (one pass for all columns; the boundaries are ``2**bits`` numbers per
    column) and a binary-search bucketizer. Equal-count buckets keep the key
    fine-grained however skewed a column's values are, for example date text
    whose byte values cluster.
    """
    from pyspark.ml.feature import Bucketizer

    types = {f.name: f.dataType for f in df.schema.fields}
    skip = {c: _common_prefix(df, c) for c in columns if isinstance(types[c], T.StringType)}
    staged = df.withColumns({f"__o{i}": _ordinal(F.col(f"`{c}`"), types[c], skip.get(c, 0)).cast("double") for i, c in enumerate(columns)})
    n = 1 << bits
    probs = [j / n for j in range(1, n)]
    quantiles = staged.approxQuantile([f"__o{i}" for i in range(len(columns))], probs, 1.0 / (4 * n))
    for i, qs in enumerate(quantiles):
        splits = [float("-inf")] + sorted(set(qs)) + [float("inf")]
        if len(splits) < 3:
            splits = [float("-inf"), 0.0, float("inf")]
        staged = Bucketizer(splits=splits, inputCol=f"__o{i}", outputCol=f"__b{i}", handleInvalid="keep").transform(
            staged
        )
        # A column with few values has fewer buckets; spread over all numbers, they count as much as another's.
        spread = n / (len(splits) - 1)
        staged = staged.withColumn(f"__b{i}", F.floor(F.col(f"__b{i}") * spread))
    key = F.lit(0).cast("long")
    k = len(columns)
    for b in range(bits):
        for i in range(k):
            bucket = F.coalesce(F.col(f"__b{i}").cast("long"), F.lit(0).cast("long"))
            bit = F.shiftright(bucket, b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * k + i))
    helpers = [f"__o{i}" for i in range(k)] + [f"__b{i}" for i in range(k)]
    return staged.withColumn("__z", key).drop(*helpers)


def compact_table(spark: SparkSession, name: str, root: str, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a table of many small files into fewer files near ``target_bytes``.

    No shuffle: the scan packs small files into read partitions of up to
    ``target_bytes`` (``spark.sql.files.maxPartitionBytes`` for this read), and
    ``coalesce`` merges neighbouring partitions down to the file count the
    table's size calls for. Each task writes one file.
    """
    n = file_count_for(spark, name, target_bytes)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(target_bytes))
    try:
        df = spark.table(name)
        write_table(spark, name, df.coalesce(n), root)
    finally:
        spark.conf.set(key, before)
    return spark.table(name)


def cluster_table(
    spark: SparkSession,
    name: str,
    columns: list[str],
    root: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a table clustered on ``columns`` so each file covers narrow
    ranges of every column: one column is range-partitioned and sorted, several
    are ordered by their interleaved-bit (Z-order) key."""
    n = file_count_for(spark, name, target_bytes)
    df = spark.table(name)
    keyed = df.withColumn("__z", F.col(f"`{columns[0]}`")) if len(columns) == 1 else zorder_key(df, columns)
    # The hash splits a value that fills more than one file.
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ordered = keyed.repartitionByRange(n, F.col("__z"), spread).sortWithinPartitions("__z").drop("__z")
    write_table(spark, name, ordered, root)
    return spark.table(name)


def maintain_table(
    spark: SparkSession,
    name: str,
    cluster_by: list[str],
    root: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> DataFrame:
    """Cluster the table's rows, compact them into target-size files in the same
    rewrite, then refresh table and column statistics on the new version."""
    out = cluster_table(spark, name, cluster_by, root, target_bytes)
    analyze_table(spark, name)
    return out
