"""Jobs that mirror bronze tables into stored transformed tables.

The target is stored in buckets of its keys (see :mod:`strata.sources.keyed`),
so the next run's join reads it without shuffling it, and a run rewrites only
the buckets in which a row was inserted, changed or deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import TRANSFORMED_STAMPS, mirror_multi_source, mirror_table, upsert
from strata.operators.schema import new_columns, standardize_raw
from strata.sources.catalog import add_columns as widen_table
from strata.sources.catalog import table_buckets, table_exists
from strata.sources.keyed import BUCKET, DEFAULT_BUCKETS, key_bucket, keyed_rows, replace_buckets, touched_buckets, write_keyed


def _changed_buckets(spark: SparkSession, table: str, mirrored: DataFrame, keys: list[str], now: _dt.datetime) -> list[int]:
    """Buckets whose rows differ between the stored table and its next state: some were stamped just now, or are gone."""
    n = table_buckets(spark, table) or DEFAULT_BUCKETS
    if BUCKET not in spark.table(table).columns:
        return list(range(n))
    stamped = F.lit(now).cast("timestamp").isin(F.col(TRANSFORMED_STAMPS.inserted), F.coalesce(TRANSFORMED_STAMPS.updated, TRANSFORMED_STAMPS.inserted))
    after = mirrored.groupBy(key_bucket(keys, n).alias(BUCKET)).agg(F.count("*").alias("rows"), F.max(stamped).alias("stamped"))
    before = spark.table(table).groupBy(BUCKET).agg(F.count("*").alias("stored"))
    changed = F.col("stamped") | ~F.col("rows").eqNullSafe(F.col("stored"))
    return sorted(r[0] for r in after.join(before, BUCKET, "full_outer").where(F.coalesce(changed, F.lit(True))).select(BUCKET).collect())


def _mirrored(spark: SparkSession, table: str, root: str, now: _dt.datetime, keys: list[str], buckets: int | None, mirror) -> DataFrame:
    """Store what ``mirror`` makes of the target (None on the first run) and return the table."""
    if not table_exists(spark, table):
        n = buckets or DEFAULT_BUCKETS
        write_keyed(spark, table, mirror(None).repartition(n, *keys), root, keys, n)
        return keyed_rows(spark, table)
    changed = _changed_buckets(spark, table, mirror(keyed_rows(spark, table)), keys, now)
    if changed:
        n = table_buckets(spark, table) or DEFAULT_BUCKETS
        state = mirror(keyed_rows(spark, table, changed)).where(key_bucket(keys, n).isin(changed))
        replace_buckets(spark, table, state.repartition(n, *keys), root, keys, changed)
    return keyed_rows(spark, table)


def mirror_into(
    spark: SparkSession,
    bronze: DataFrame,
    table: str,
    root: str,
    now: _dt.datetime,
    keys: tuple[str, ...] = ("id",),
    renames: dict[str, str] | None = None,
    add_columns: dict[str, Column] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Mirror one bronze table into ``table`` (created on the first run) and return it.

    A stored table keeps its columns: those the source lacks become NULL, new ones are ignored.
    """
    source = standardize_raw(bronze, renames).withColumns(add_columns or {})
    return _mirrored(spark, table, root, now, list(keys), buckets, lambda target: mirror_table(source, target, list(keys), now, widen=False))


def mirror_products_into(
    spark: SparkSession,
    sources: dict[str, DataFrame | None],
    table: str,
    root: str,
    now: _dt.datetime,
    keys: tuple[str, ...] = ("id", "healthcare_product_name"),
    renames: dict[str, str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Mirror per-product bronze tables into ``table``, deleting only within the
    products supplied, and return it. Columns are treated as :func:`mirror_into` does."""
    return _mirrored(spark, table, root, now, list(keys), buckets, lambda target: mirror_multi_source(sources, target, now, keys, renames=renames, widen=False))


def upsert_into(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    root: str,
    now: _dt.datetime,
    keys: list[str],
    ignore: tuple[str, ...] = (),
    order_by: list[Column] | None = None,
    buckets: int | None = None,
    **options,
) -> DataFrame:
    """Type-1 upsert of ``source`` into ``table`` (created on the first run) and return it.

    ``options`` are passed to :func:`strata.operators.merge.upsert` (added,
    generated columns, stamps, NULL-key handling).
    """
    if not table_exists(spark, table):
        n = buckets or DEFAULT_BUCKETS
        out = upsert(source, None, keys, now, ignore=ignore, order_by=order_by, **options)
        write_keyed(spark, table, out.repartition(n, *keys), root, keys, n)
        return keyed_rows(spark, table)
    touched = touched_buckets(spark, table, source, keys)
    if touched:
        out = upsert(source, keyed_rows(spark, table, touched), keys, now, ignore=ignore, order_by=order_by, **options)
        widen_table(spark, table, new_columns(spark.table(table).schema, out.schema))
        replace_buckets(spark, table, out, root, keys, touched)
    return keyed_rows(spark, table)
