"""Reconciliation with a seeded failure; layout rewrites keep rows and narrow file ranges."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.operators.layout import cluster_table, compact_table
from strata.session import run_dir, unique_name
from strata.sources.catalog import table_location, write_table


def test_report_shows_a_seeded_failure(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    lines = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    report = q.reconcile(
        [
            ({"layer": "raw", "table_name": "orders"}, q.count_rows(orders), q.count_distinct(orders, ["k"])),
            ({"layer": "raw", "table_name": "lines"}, q.count_rows(lines), q.count_distinct(lines, ["k"])),
            ({"layer": "raw", "table_name": "lines_nulls"}, q.count_distinct(lines, ["k"], keep_nulls=True),
             q.count_rows(lines.dropDuplicates())),
        ],
        ["layer", "table_name"],
    )
    got = {r["table_name"]: (r["actual_count"], r["expected_count"], r["result"]) for r in report.collect()}
    assert got == {"orders": (3, 3, "Pass"), "lines": (4, 2, "Fail"), "lines_nulls": (3, 3, "Pass")}


def _file_ranges(spark, table, column):
    loc = table_location(spark, table).replace("file:", "")
    files = [f for f in os.listdir(loc) if f.endswith(".parquet")]
    ranges = []
    for f in files:
        r = spark.read.parquet(os.path.join(loc, f)).agg(F.min(column), F.max(column)).first()
        ranges.append((r[0], r[1]))
    return ranges


def test_cluster_and_compact_keep_rows(spark):
    rows = [(f"2024{m:02d}{d:02d}", f"{s:03d}", i) for i, (m, d, s) in enumerate(
        (m, d, s) for m in range(1, 13) for d in range(1, 29, 3) for s in range(1, 40, 4))]
    df = spark.createDataFrame(rows, "load_date string, site string, n int")
    root = run_dir(spark, "layout_test")
    table = unique_name("layout_t")
    write_table(spark, table, df.repartition(24), root)
    before = Counter(map(tuple, spark.table(table).collect()))
    # Small target files force several files so ranges can be compared.
    clustered = cluster_table(spark, table, ["load_date", "site"], root, target_bytes=2_000)
    assert Counter(map(tuple, clustered.collect())) == before
    dates = _file_ranges(spark, table, "load_date")
    sites = _file_ranges(spark, table, "site")
    assert len(dates) > 4
    # Unclustered files would each span all 12 months and all 10 sites.
    month_span = sum(int(hi[4:6]) - int(lo[4:6]) + 1 for lo, hi in dates) / len(dates)
    site_span = sum((int(hi) - int(lo)) // 4 + 1 for lo, hi in sites) / len(sites)
    assert month_span <= 6 and site_span <= 6, (month_span, site_span)
    compacted = compact_table(spark, table, root, target_bytes=10 << 20)
    assert Counter(map(tuple, compacted.collect())) == before
    loc = table_location(spark, table).replace("file:", "")
    assert len([f for f in os.listdir(loc) if f.endswith(".parquet")]) == 1
