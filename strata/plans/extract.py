"""Extract jobs: land source rows past the high-water mark and log the new mark.

The order is the one that never loses rows: read the mark, extract strictly
above it, land the rows, then compute the new mark from the landed file and
append it to the log. A failure before the log write repeats rows on the
next run instead of skipping them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import documents as docs
from strata.operators.incremental import (
    batch_high_water_mark,
    extract_incremental,
    next_log_rows,
    read_mark,
)
from strata.sources.catalog import append_rows
from strata.sources.landing import land_extract


def log_marks(
    spark: SparkSession,
    log_table: str,
    marks: DataFrame,
    source_system: str,
    object_name: str,
    incremental_column: str,
    now: _dt.datetime,
) -> DataFrame:
    """Append one log row per (``file_name``, ``incremental_value``) mark, in file
    name order, and return the appended rows. Empty batches log nothing."""
    log = spark.table(log_table)
    base = log.agg(F.max("log_pk")).first()[0] or 0
    rows = next_log_rows(log, marks, source_system, object_name, incremental_column, now)
    append_rows(spark, log_table, rows)
    return spark.table(log_table).where(F.col("log_pk") > F.lit(base))


def extract_and_land(
    spark: SparkSession,
    source: DataFrame,
    log_table: str,
    landing_root: str,
    folder: str,
    source_system: str | None,
    object_name: str,
    column: str,
    now: _dt.datetime,
    mark_before: _dt.datetime | None = None,
    dtype: str = "timestamp",
    log_system: str | None = None,
) -> DataFrame:
    """Extract ``source`` rows strictly above the logged mark, land them as one
    dated parquet extract and log the greatest landed value as the new mark.

    Returns the landed rows as read back from the landing folder.
    """
    mark = read_mark(spark.table(log_table), source_system, object_name, column, dtype, before=mark_before)
    rows = extract_incremental(source, column, mark, dtype)
    rel = land_extract(rows, landing_root, folder, object_name, now)
    landed = spark.read.parquet(f"{landing_root.rstrip('/')}/{rel}")
    new_mark = batch_high_water_mark(landed, column, dtype).withColumn("file_name", F.lit(rel.rsplit("/", 1)[-1]))
    log_marks(spark, log_table, new_mark, log_system or source_system or "", object_name, column, now)
    return landed


def assessment_event_columns() -> dict[str, Column]:
    """Mapping of an assessment event document to its landed columns."""
    return {
        "EventTypeName": docs.json_field("__doc", "$.EventTypeName"),
        "CreatedHumanTime": docs.created_time("__doc"),
        "StreamName": docs.json_field("__doc", "$.StreamName"),
        "Payload": docs.json_text("__doc", "$.Payload"),
        "SourceSystemIdentifier": docs.json_field("__doc", "$.SourceSystemIdentifier"),
        "id": docs.json_field("__doc", "$.id"),
        "_rid": docs.json_field("__doc", "$._rid"),
        "_self": docs.json_field("__doc", "$._self"),
        "_etag": docs.json_field("__doc", "$._etag"),
        "_ts": docs.json_field("__doc", "$._ts", "bigint"),
    }


def map_event_documents(collection: DataFrame, event_type: str, mappings: dict[str, Column] | None = None) -> DataFrame:
    """Valid JSON documents of one event type mapped to named columns."""
    return docs.extract_documents(
        collection, mappings or assessment_event_columns(), where=docs.event_type_is("__doc", event_type)
    )


def land_order_details(
    spark: SparkSession,
    tables_dir: str,
    landing_root: str | None = None,
    folder: str = "raw/orderstore/unprocessed",
    object_name: str = "orderdetail",
    now: _dt.datetime = _dt.datetime(2024, 7, 1, 6, 0, 0),
) -> DataFrame:
    """Land the order-detail extract rows as one dated snappy parquet extract and
    report the landed path with the row count read back from it."""
    from strata.session import run_dir
    from strata.tables import read_table

    root = landing_root or run_dir(spark, "landing")
    rel = land_extract(read_table(spark, tables_dir, "order_detail_extracts"), root, folder, object_name, now)
    back = spark.read.parquet(f"{root.rstrip('/')}/{rel}")
    return back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(rel).alias("landed_path"), "row_count"
    )


# The landed extract's path and the rows it holds.
LANDED_ORDER_DETAILS_SQL = """
SELECT 'raw/orderstore/unprocessed/orderdetail_20240701T060000.parquet' AS landed_path, count(*) AS row_count
FROM order_detail_extracts
"""


def fetch_new_files(
    spark: SparkSession,
    listing: DataFrame,
    source_root: str,
    landing_root: str,
    landing_folder: str = "raw/reports/unprocessed",
    load_type: str = "new_files",
    unzip: bool = False,
    keep_extension: str = "",
    rule: str = "member",
) -> DataFrame:
    """Copy source files whose base name is not landed yet into the landing folder.

    ``listing`` holds relative ``path`` (``source/...`` for source files,
    ``raw/reports/...`` for landed ones), ``base_name``, ``size`` and
    ``modified``. With ``unzip`` the kept members of new zip archives are
    written instead of the archives. Returns the new source files.
    """
    from strata.sources.archives import expand_archives
    from strata.sources.files import copy_files, new_files, write_blobs

    source = listing.where(F.col("path").startswith("source/"))
    landed = listing.where(F.col("path").startswith("raw/reports/"))
    fresh = new_files(source, landed, load_type).select("path", "base_name", "size", "modified").cache()
    is_zip = F.lower(F.col("base_name")).endswith(".zip")
    plain = fresh.where(~is_zip) if unzip else fresh
    target = f"{landing_root.rstrip('/')}/{landing_folder.strip('/')}"
    pairs = plain.select(
        F.concat(F.lit(source_root.rstrip("/") + "/"), F.col("path")).alias("src"),
        F.concat(F.lit(target + "/"), F.col("base_name")).alias("dst"),
    )
    copy_files(spark, pairs).count()
    if unzip:
        zips = [f"{source_root.rstrip('/')}/{r['path']}" for r in fresh.where(is_zip).select("path").collect()]
        if zips:
            members = expand_archives(spark, zips, keep_extension, rule)
            write_blobs(spark, members, target).count()
    return fresh
