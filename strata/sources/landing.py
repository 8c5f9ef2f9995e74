"""Landing extracts as dated parquet, and publishing reporting tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.sources.catalog import write_table

LANDED_STAMP = "%Y%m%dT%H%M%S"


def landed_name(object_name: str, now: _dt.datetime) -> str:
    """``<object>_<yyyyMMddTHHmmss>.parquet``."""
    return f"{object_name}_{now.strftime(LANDED_STAMP)}.parquet"


def land_extract(df: DataFrame, landing_root: str, folder: str, object_name: str, now: _dt.datetime) -> str:
    """Write ``df`` as snappy parquet at ``<folder>/<object>_<stamp>.parquet`` under
    ``landing_root`` and return that relative path.

    The landed name is a folder of part files written in parallel; readers
    and loaders treat it as one landed file.
    """
    rel = f"{folder.strip('/')}/{landed_name(object_name, now)}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(f"{landing_root.rstrip('/')}/{rel}")
    return rel


def publish_table(spark: SparkSession, name: str, query: DataFrame | str, root: str) -> DataFrame:
    """Create the reporting table ``name`` from a query, or replace both its rows
    and its schema; returns the table as read back."""
    df = spark.sql(query) if isinstance(query, str) else query
    write_table(spark, name, df, root)
    return spark.table(name)
