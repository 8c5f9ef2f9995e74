"""High-water marks: compute, log, read back and apply.

A mark is stored as text in an append-only log keyed by source system, object
and incremental column. It is always compared in its declared type, never as
text (so '10' beats '9' for integers).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import format_mark

LOG_KEYS = ["source_system", "object_name", "incremental_column"]

# Declared types of the incremental columns the mark log knows about.
DEFAULT_MARK_TYPES = {"ModifiedDate": "timestamp", "CreatedHumanTime": "timestamp", "EntryNo": "bigint"}


def mark_text(value: Column, dtype: str) -> Column:
    """Text form of a mark: timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, others as is."""
    return format_mark(value) if dtype == "timestamp" else value.cast("string")


def typed_mark(text: Column, dtype: str) -> Column:
    """A mark's text read in its declared type; unreadable text gives NULL."""
    return text.try_cast(dtype)


def batch_high_water_mark(df: DataFrame, column: str, dtype: str = "timestamp", by: list[str] | None = None) -> DataFrame:
    """Greatest non-NULL value of ``column`` per group (or overall), as mark text.

    Groups without a non-NULL value give no row. The maximum is a partial
    aggregate, so repeated rows and hot groups cost nothing extra.
    """
    by = by or []
    agg = df.where(F.col(column).isNotNull()).groupBy(*by).agg(F.max(column).alias("__max"))
    return agg.select(*by, mark_text(F.col("__max"), dtype).alias("incremental_value"))


def next_log_rows(
    log: DataFrame,
    marks: DataFrame,
    source_system: str,
    object_name: str,
    incremental_column: str,
    now: _dt.datetime,
    order_by: str = "file_name",
) -> DataFrame:
    """Mark-log rows to append for ``marks`` (``file_name``, ``incremental_value``).

    ``log_pk`` continues from the log's greatest key, numbered in ``order_by``
    order. The greatest key is one value read back to the driver. The marks
    are numbered as one group (see :func:`strata.operators.reshape.group_ordinal`),
    which stays a single small window for the usual one row per landed file
    and spreads over many tasks for very many marks.
    """
    from strata.operators.reshape import group_ordinal

    base = log.agg(F.max("log_pk")).first()[0] or 0
    present = marks.where(F.col("incremental_value").isNotNull()).withColumn("__all", F.lit(1))
    numbered = group_ordinal(present, ["__all"], [F.col(order_by).asc()], out="__n")
    return numbered.select(
        (F.lit(base) + F.col("__n")).cast("bigint").alias("log_pk"),
        F.lit(source_system).alias("source_system"),
        F.lit(incremental_column).alias("incremental_column"),
        F.lit(object_name).alias("object_name"),
        F.col("file_name"),
        F.col("incremental_value"),
        F.lit(now).cast("timestamp").alias("ingestion_dtc"),
    )


def current_high_water_mark(log: DataFrame, types: dict[str, str] = DEFAULT_MARK_TYPES) -> DataFrame:
    """Current mark of every (source system, object, column) in the log.

    The stored text of the greatest value in the column's declared type wins;
    ties go to the greatest ``log_pk``; unreadable values are ignored and a
    key with no usable value gives ''.
    """
    micros = None
    for col_name, dtype in types.items():
        if dtype == "timestamp":
            v = F.unix_micros(F.col("incremental_value").try_cast("timestamp"))
        else:
            v = F.col("incremental_value").try_cast("bigint")
        micros = (F.when(F.col("incremental_column") == col_name, v)) if micros is None else micros.when(
            F.col("incremental_column") == col_name, v
        )
    rank = F.when(micros.isNotNull(), F.struct(micros.alias("v"), F.col("log_pk").alias("pk")))
    agg = log.groupBy(*LOG_KEYS).agg(F.max_by(F.col("incremental_value"), rank).alias("__v"))
    return agg.select(*LOG_KEYS, F.coalesce(F.col("__v"), F.lit("")).alias("incremental_value"))


def read_mark(
    log: DataFrame,
    source_system: str | None,
    object_name: str,
    column: str,
    dtype: str,
    before: _dt.datetime | None = None,
):
    """The greatest usable mark of one object, compared in its type and returned
    as mark text (None if there is none).

    A mark is a single value, so it is brought to the driver and applied as a
    literal filter that reaches the source scan.
    """
    rows = log.where((F.col("object_name") == object_name) & (F.col("incremental_column") == column))
    if source_system is not None:
        rows = rows.where(F.col("source_system") == source_system)
    if before is not None:
        rows = rows.where(F.col("ingestion_dtc") < F.lit(before).cast("timestamp"))
    top = F.max(typed_mark(F.col("incremental_value"), dtype))
    return rows.agg(mark_text(top, dtype)).first()[0]


def extract_incremental(df: DataFrame, column: str, mark, dtype: str = "timestamp") -> DataFrame:
    """Rows strictly above the mark (text read in ``dtype``, or a typed value);
    every row when there is no mark ('' or None). NULL values never pass.

    The literal mark becomes a filter pushed down to the parquet or JDBC scan.
    """
    if mark is None or mark == "":
        return df
    value = F.lit(mark).cast(dtype) if isinstance(mark, str) else F.lit(mark)
    return df.where(F.col(column) > value)
