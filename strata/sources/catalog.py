"""Catalog tables backed by parquet folders, replaced only after a rewrite succeeds.

Plain parquet has no transaction log, so a table's next state is written to a
new folder under the table's root and the catalog entry is repointed to it
afterwards. A failed or killed job therefore leaves the previous version in
place, and no job ever overwrites the folder it is reading. One writer per
table is assumed; earlier versions are left for a retention job to remove.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def version_path(root: str, name: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, list[str]] | None = None,
) -> None:
    """Register an existing version folder as table ``name`` (schema read from its files).

    Tables live in the session's catalog; with a persistent metastore they
    outlive the application, otherwise a new application re-registers the
    newest version folder with this before loading into it again.
    """
    schema = spark.read.parquet(location).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    clauses = ""
    if partition_by:
        clauses += f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})"
    if bucket_by:
        n, keys = bucket_by
        cols = ", ".join(f"`{k}`" for k in keys)
        clauses += f" CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {n} BUCKETS"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet{clauses} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def table_buckets(spark: SparkSession, name: str) -> int | None:
    """The bucket count of a bucketed table, or None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"]) if rows else None


def buckets_for(total_bytes: int, bytes_per_bucket: int = 256 << 20, least: int = 16, most: int = 1 << 16) -> int:
    """A power-of-two bucket count giving about ``bytes_per_bucket`` of input per bucket."""
    wanted = max(least, -(-total_bytes // bytes_per_bucket))
    n = 1
    while n < wanted:
        n <<= 1
    return min(n, most)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _same_shape(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str]) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    current = spark.table(name).schema
    same_fields = [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return same_fields and parts == list(partition_by)


def _register(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    if _same_shape(spark, name, schema, partition_by) and not partition_by:
        # Same columns: move the table to the new folder in one catalog update,
        # so readers never find it missing.
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        return
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        # The catalog tracks partitions of the table; register the ones on disk.
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")


def write_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    bucket_by: tuple[int, list[str]] | None = None,
) -> str:
    """Create ``name`` from ``df`` or replace both its rows and its schema.

    The rows go to a fresh version folder first; the catalog entry moves to
    it only after the write succeeded. Returns the new folder.

    ``bucket_by=(n, keys)`` stores the table in ``n`` buckets hashed on the
    keys (sorted within buckets), so later joins and merges on those keys read
    it already partitioned and only the other side is shuffled.
    """
    path = version_path(root, name.split(".")[-1])
    if bucket_by:
        return _write_bucketed(spark, name, df, path, bucket_by)
    writer = df.write.format("parquet").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)
    schema = df.schema
    if partition_by:
        # Partition columns come last in a partitioned table's schema.
        rest = [f for f in schema.fields if f.name not in partition_by]
        schema = T.StructType(rest + [schema[c] for c in partition_by])
    _register(spark, name, path, schema, partition_by or [])
    spark.catalog.refreshTable(name)
    return path


def _write_bucketed(spark: SparkSession, name: str, df: DataFrame, path: str, bucket_by: tuple[int, list[str]]) -> str:
    n, keys = bucket_by
    staged = f"{name}__next_{uuid.uuid4().hex[:8]}"
    (
        df.write.format("parquet")
        .option("compression", "snappy")
        .option("path", path)
        .bucketBy(n, *keys)
        .sortBy(*keys)
        .saveAsTable(staged)
    )
    if _same_shape(spark, name, spark.table(staged).schema, []) and table_buckets(spark, name) == n:
        # Same columns and buckets: repoint the table and forget the staging entry
        # (an external table, so its files stay).
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {_quote(staged)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.sql(f"ALTER TABLE {_quote(staged)} RENAME TO {_quote(name)}")
    spark.catalog.refreshTable(name)
    return path


def append_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows to an existing table, matched to its columns by name."""
    cols = spark.table(name).columns
    df.select(*[f"`{c}`" for c in cols]).write.insertInto(name)
    spark.catalog.refreshTable(name)


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def replace_partitions(spark: SparkSession, name: str, df: DataFrame, root: str, column: str, values: list[str] = ()) -> str:
    """Replace the partitions of ``column`` present in ``df`` and add new ones.

    The rows are written to a fresh version folder, partitioned by
    ``column``; each partition of the catalog table is then pointed at its new
    folder (or added). ``values`` that ``df`` has no row of lose their
    partition. Other partitions absent from ``df`` keep their files, and no
    file is deleted, so a failed run leaves the table as it was.
    """
    import urllib.parse

    cols = spark.table(name).columns
    path = version_path(root, name.split(".")[-1])
    df.select(*[f"`{c}`" for c in cols]).write.format("parquet").option("compression", "snappy").partitionBy(
        column
    ).save(path)
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix, found = column + "=", set()
    for status in fs.listStatus(folder):
        dir_name = status.getPath().getName()
        if not status.isDirectory() or not dir_name.startswith(prefix):
            continue
        found.add(urllib.parse.unquote(dir_name[len(prefix):]))
        value = _sql_text(urllib.parse.unquote(dir_name[len(prefix):]))
        location = f"{path}/{dir_name}"
        spark.sql(
            f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION (`{column}` = '{value}') LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {_quote(name)} PARTITION (`{column}` = '{value}') SET LOCATION '{location}'")
    for value in set(values) - found:
        # An empty folder takes the partition's place; its files stay.
        empty = f"{path}/empty-{uuid.uuid4().hex}"
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(empty))
        spec = f"PARTITION (`{column}` = '{_sql_text(value)}')"
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {spec} LOCATION '{empty}'")
        spark.sql(f"ALTER TABLE {_quote(name)} {spec} SET LOCATION '{empty}'")
    spark.catalog.refreshTable(name)
    return path


def add_columns(spark: SparkSession, name: str, fields: list[T.StructField]) -> None:
    """Widen a table; rows written earlier read NULL in the new columns.

    Columns the table already has (names compared ignoring case) are left
    alone, so adding an existing column does nothing.
    """
    have = {c.lower() for c in spark.table(name).columns}
    fields = [f for f in fields if f.name.lower() not in have]
    if not fields:
        return
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({ddl})")
    spark.catalog.refreshTable(name)


def analyze_table(spark: SparkSession, name: str) -> None:
    """Refresh table and column statistics used by the cost-based optimizer."""
    spark.sql(f"ANALYZE TABLE {_quote(name)} COMPUTE STATISTICS FOR ALL COLUMNS")
