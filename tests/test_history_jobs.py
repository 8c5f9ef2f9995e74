"""Versions, baselines, repairs and erasure: against SQL on the tables, and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import history_jobs as hj
from tests.oracle import assert_same, duck

T = [dt.datetime(2024, 1, d) for d in range(1, 8)]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(hj.build_order_history, hj.BUILD_ORDER_HISTORY_SQL), (hj.change_from_baseline, hj.CHANGE_FROM_BASELINE_SQL)])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_values_that_return_are_a_new_version(spark):
    rows = [("f1", 1, "a", T[0]), ("f2", 1, "b", T[2]), ("f3", 1, "a", T[3]), ("f4", 1, "a", T[4]), ("f5", 1, None, T[1]), ("f5", 1, None, T[1])]
    df = spark.createDataFrame(rows, "file_name string, k int, v string, changed timestamp")
    found = sorted(map(tuple, hj.value_history(df, "k", "changed").collect()), key=lambda r: r[2])
    assert found == [(1, "a", T[0], T[1]), (1, None, T[1], T[2]), (1, "b", T[2], T[3]), (1, "a", T[3], None)]
