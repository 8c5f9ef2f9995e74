"""Ordinals equal those of a plain window, also for a group spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.reshape import group_ordinal


def test_ordinal_paths_agree_on_a_hot_group(spark):
    rows = [("hot", None if i % 7 == 0 else f"{i % 50:03d}", i, None if i % 3 else 9007199254740993) for i in range(3000)]
    rows += [("cold", f"{i:03d}", 10_000 + i, 1) for i in range(5)] + [(None, "001", 20_000 + i, None) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, d string, pk int, big long")
    order = [F.col("d").asc_nulls_first(), F.col("pk").asc()]
    window = df.withColumn("__n", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    split = group_ordinal(df, ["g"], order, partitions=13).collect()
    assert sorted(map(tuple, window), key=str) == sorted(map(tuple, split), key=str)
    hot = sorted(r["__n"] for r in split if r["g"] == "hot")
    assert hot == list(range(1, 3001))


def test_split_path_matches_sql_on_the_odd_tables(spark, odd_dir):
    from strata.operators.reshape import fill_missing_ids
    from strata.plans.table_jobs import FILLED_VISIT_FORM_IDS_SQL, FORM_KEY_PARTS
    from tests.oracle import assert_same, duck

    forms = spark.read.parquet(f"{odd_dir}/form_reports.parquet")
    out = fill_missing_ids(
        forms, "VISIT_FORM_ID", FORM_KEY_PARTS,
        [F.col("FIRST_COMPLETED_EDITED_DATE").asc_nulls_first(), F.col("raw_pk").asc()],
    ).select("raw_pk", "visit_form_id")
    assert_same(out, duck(odd_dir), FILLED_VISIT_FORM_IDS_SQL)
