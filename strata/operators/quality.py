"""Data-quality checks: count reconciliation, table census and column profiles.

Counts are computed as one-row aggregates and combined with a union and a
group-by, never collected to the driver one check at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.snapshots import latest_snapshot


def count_rows(df: DataFrame) -> DataFrame:
    """One-row frame ``n``: all rows."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def count_distinct(df: DataFrame, columns: list[str], keep_nulls: bool = False) -> DataFrame:
    """One-row frame ``n``: distinct combinations of ``columns``.

    Combinations containing NULL are skipped unless ``keep_nulls``. The
    distinct step is partially aggregated on the map side.
    """
    combos = df.select(*columns)
    if not keep_nulls:
        combos = combos.dropna(how="any")
    return combos.distinct().agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def count_latest(df: DataFrame, load_date: str = "raw_fileloaddate") -> DataFrame:
    """One-row frame ``n``: rows of the newest snapshot."""
    return count_rows(latest_snapshot(df, load_date))


def reconcile(checks: list[tuple[dict[str, str], DataFrame, DataFrame]], label_columns: list[str]) -> DataFrame:
    """One row per check with both counts and 'Pass' or 'Fail'.

    Each check is (labels, actual one-row frame ``n``, expected one-row frame
    ``n``). The counts are unioned and pivoted by a group-by, so every check is
    a distributed aggregate and the result stays a DataFrame.
    """
    parts = []
    for i, (labels, actual, expected) in enumerate(checks):
        tag = [F.lit(i).alias("__check")] + [F.lit(labels[c]).alias(c) for c in label_columns]
        parts.append(actual.select(*tag, F.lit("actual").alias("__kind"), "n"))
        parts.append(expected.select(*tag, F.lit("expected").alias("__kind"), "n"))
    stacked = reduce(DataFrame.unionByName, parts)
    out = stacked.groupBy("__check", *label_columns).agg(
        F.max(F.when(F.col("__kind") == "actual", F.col("n"))).alias("actual_count"),
        F.max(F.when(F.col("__kind") == "expected", F.col("n"))).alias("expected_count"),
    )
    result = F.when(F.col("actual_count").eqNullSafe(F.col("expected_count")), F.lit("Pass")).otherwise(F.lit("Fail"))
    return out.withColumn("result", result).drop("__check")


def table_census(tables: dict[str, DataFrame], sample_size: int = 3) -> DataFrame:
    """Per table: row count, column count and the ``sample_size`` smallest values of
    its first column as text (ascending, duplicates kept, NULLs excluded).

    The sample is a top-k per partition merged by Spark, never a full sort.
    """
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        counts = count_rows(df).select(
            F.lit(name).alias("table_name"),
            F.col("n").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(None).cast("string").alias("value"),
        )
        smallest = (
            df.select(F.col(f"`{first}`").cast("string").alias("value"))
            .where(F.col("value").isNotNull())
            .orderBy("value")
            .limit(sample_size)
        )
        sample = smallest.select(
            F.lit(name).alias("table_name"),
            F.lit(None).cast("bigint").alias("row_count"),
            F.lit(None).cast("int").alias("column_count"),
            "value",
        )
        parts.append(counts.unionByName(sample))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("column_count").alias("column_count"),
        F.array_sort(F.collect_list("value")).alias("sample"),
    )


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.value")


def column_statistics(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact statistics per text column: NULL count, distinct non-NULL values,
    least and greatest value (code-point order) and longest length.

    The table is turned into (column, value) pairs and reduced to distinct
    pairs with their counts; map-side partial aggregation collapses repeated
    values before the shuffle, and the per-column totals are partial too.
    """
    columns = columns or _string_columns(df)
    pairs = _long_form(df, columns)
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    stats = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    return stats


def approx_column_profile(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Column statistics with a HyperLogLog++ distinct estimate, in a single pass
    with no shuffle of the data: every aggregate is partial per task.

    ``rsd`` is the target relative standard deviation of the estimate.
    """
    columns = columns or _string_columns(df)
    aggs = []
    for c in columns:
        col = F.col(f"`{c}`")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.when(col.isNull(), 1)).cast("bigint").alias("null_count"),
                F.approx_count_distinct(col, rsd).cast("double").alias("distinct_estimate"),
                F.min(col).alias("min_value"),
                F.max(col).alias("max_value"),
                F.max(F.char_length(col)).cast("int").alias("max_length"),
            ).alias(f"s{len(aggs)}")
        )
    one_row = df.agg(*aggs)
    return one_row.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(aggs))])).alias("s")).select("s.*")


def change_status_counts(table: DataFrame, load_date: str = "raw_fileloaddate", status: str = "raw_changestatus") -> DataFrame:
    """How many rows of a keyed table each load date inserted ('I') or last updated ('U')."""
    return table.groupBy(load_date, status).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def compare_extracts(full: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row comparing a full extract with one rebuilt from incremental ones:
    row counts, rows missing from the rebuilt extract, rows it holds that the
    full one lacks, and 'Pass' when both are zero. Rows compare as whole
    multisets (``exceptAll``)."""
    cols = full.columns
    missing = full.exceptAll(rebuilt.select(*cols))
    extra = rebuilt.select(*cols).exceptAll(full)
    parts = [
        count_rows(full).select(F.lit("full").alias("__kind"), "n"),
        count_rows(rebuilt).select(F.lit("rebuilt").alias("__kind"), "n"),
        count_rows(missing).select(F.lit("missing").alias("__kind"), "n"),
        count_rows(extra).select(F.lit("extra").alias("__kind"), "n"),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    wide = stacked.groupBy().pivot("__kind", ["full", "rebuilt", "missing", "extra"]).agg(F.max("n"))
    result = F.when((F.col("missing") == 0) & (F.col("extra") == 0), F.lit("Pass")).otherwise(F.lit("Fail"))
    return wide.select(
        F.col("full").alias("full_rows"),
        F.col("rebuilt").alias("rebuilt_rows"),
        F.col("missing").alias("missing_rows"),
        F.col("extra").alias("extra_rows"),
        result.alias("result"),
    )
