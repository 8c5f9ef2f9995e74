"""Frame-level name and schema alignment.

Everything here is metadata work on the driver plus one ``select``: no
operator adds a shuffle, and all expressions stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import filename_load_date
from strata.functions.names import check_unique, sanitize_name, snake_case_name
from strata.functions.values import surrogate_key

# Lineage columns every bronze row carries, in table order.
LINEAGE_COLUMNS = (
    "raw_pk",
    "raw_filename",
    "raw_fileloaddate",
    "raw_ingestiondtc",
    "raw_updatedtc",
    "raw_changestatus",
)
# Audit columns of transformed tables; alignment never invents them.
AUDIT_COLUMNS = ("change_status", "ingestion_dtc", "update_dtc", "raw_table_id")


def sanitize_columns(df: DataFrame, upper: bool = False, check: bool = True) -> DataFrame:
    """Clean every column name (optionally upper-cased first) in one projection."""
    names = [sanitize_name(c.upper() if upper else c) for c in df.columns]
    if check:
        check_unique(names)
    return df.toDF(*names)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Snake-case every column name in one projection."""
    names = [snake_case_name(c) for c in df.columns]
    check_unique(names)
    return df.toDF(*names)


def add_lineage(df: DataFrame, file_name: Column | str, now: _dt.datetime) -> DataFrame:
    """Append the six lineage columns to rows read from landed files.

    ``file_name`` is a literal file name or a Column (for example the landed
    file's name from ``_metadata``); the load date is derived from it.
    """
    name = F.lit(file_name) if isinstance(file_name, str) else file_name
    return df.withColumns(
        {
            "raw_pk": surrogate_key(),
            "raw_filename": name,
            "raw_fileloaddate": filename_load_date(name),
            "raw_ingestiondtc": F.lit(now).cast("timestamp"),
            "raw_updatedtc": F.lit(None).cast("timestamp"),
            "raw_changestatus": F.lit("I"),
        }
    )


def sync_columns(df: DataFrame, table_schema: T.StructType, audit: tuple[str, ...] = AUDIT_COLUMNS) -> DataFrame:
    """Align a frame with a table's columns, names matched exactly.

    Frame columns the table lacks are dropped (frame order kept), then table
    columns the frame lacks are appended as NULL of the table's type in table
    order, audit columns excepted. Nothing is cast or reordered.
    """
    table_names = set(table_schema.fieldNames())
    kept = [F.col(f"`{c}`") for c in df.columns if c in table_names]
    have = set(df.columns)
    padded = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in table_schema.fields
        if f.name not in have and f.name not in audit
    ]
    return df.select(*kept, *padded)


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(source, T.StringType) and isinstance(target, integral):
        # Text such as '1.0' is a valid integer once read as a decimal first.
        return c.try_cast(T.DecimalType(38, 18)).try_cast(target)
    return c.try_cast(target)


def impose_schema(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Impose a table's types on a frame, matching names ignoring case.

    Shared columns keep the frame's name and position and take the table's
    type (text that does not convert becomes NULL); table columns the frame
    lacks are appended as typed NULLs; extra frame columns are kept unchanged.
    """
    by_lower = {f.name.lower(): f for f in table_schema.fields}
    src_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in df.columns:
        f = by_lower.get(c.lower())
        col = F.col(f"`{c}`")
        cols.append(_convert(col, src_types[c], f.dataType).alias(c) if f else col)
    have = {c.lower() for c in df.columns}
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema.fields if f.name.lower() not in have]
    return df.select(*cols, *missing)


def evolve_schema(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Widen ``table`` with ``batch``'s new columns and append the batch.

    Columns are the table's in order, then the batch's new columns in batch
    order; earlier rows read NULL in them. Shared columns keep the table's
    type (batch values are converted), so nothing is dropped or retyped.
    """
    types = {f.name.lower(): f.dataType for f in table.schema.fields}
    src = {f.name: f.dataType for f in batch.schema.fields}
    aligned = batch.select(
        *[
            (_convert(F.col(f"`{c}`"), src[c], types[c.lower()]) if c.lower() in types else F.col(f"`{c}`")).alias(c)
            for c in batch.columns
        ]
    )
    return table.unionByName(aligned, allowMissingColumns=True)


def new_columns(table_schema: T.StructType, batch_schema: T.StructType) -> list[T.StructField]:
    """Fields of ``batch_schema`` the table lacks (names compared ignoring case)."""
    have = {n.lower() for n in table_schema.fieldNames()}
    return [f for f in batch_schema.fields if f.name.lower() not in have]


def standardize_raw(
    df: DataFrame,
    renames: dict[str, str] | None = None,
    drop_temporal: bool = True,
) -> DataFrame:
    """Reshape a bronze frame for the transformed layer.

    ``raw_pk`` becomes ``raw_table_id``; the other lineage columns (names
    matched ignoring case) and, when ``drop_temporal``, columns whose name
    contains 'Temporal' are dropped; names are snake-cased and then renamed by
    ``renames`` (absent names ignored). Column order and values are kept.
    """
    renames = renames or {}
    lineage = {c.lower() for c in LINEAGE_COLUMNS if c != "raw_pk"}
    out = []
    for c in df.columns:
        low = c.lower()
        if low in lineage or (drop_temporal and "Temporal" in c):
            continue
        name = "raw_table_id" if low == "raw_pk" else snake_case_name(c)
        name = renames.get(name, name)
        out.append((c, name))
    check_unique([n for _, n in out])
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in out])


def product_of_table(table_name: str) -> str:
    """The product a bronze table belongs to: its name up to the first '_'."""
    return table_name.split(".")[-1].split("_", 1)[0]


def tag_source(
    df: DataFrame,
    table_name: str,
    renames: dict[str, str] | None = None,
    drop_temporal: bool = True,
    product_column: str = "healthcare_product_name",
) -> DataFrame:
    """:func:`standardize_raw` plus a last column naming the table's product."""
    out = standardize_raw(df, renames, drop_temporal)
    return out.withColumn(product_column, F.lit(product_of_table(table_name)))
