"""Pivot jobs against their SQL statements."""

from __future__ import annotations

import pytest

from strata.plans import table_jobs as tj
from tests.oracle import assert_same, duck




@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pattern_recall_results(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(tj.pattern_recall_results(spark, tables_dir), duck(tables_dir), tj.PATTERN_RECALL_RESULTS_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scale_form_answers(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(tj.scale_form_answers(spark, tables_dir), duck(tables_dir), tj.SCALE_FORM_ANSWERS_SQL)


def test_spellings_of_a_study_share_an_instance(spark, small_dir):
    found = tj.scale_form_answers(spark, small_dir)
    keys = ["study_name", "site_number", "screening_number", "visit_name", "form_name"]
    assert found.count() == found.select(*keys).distinct().count()
    mapped = tj.study_name_standards(spark, small_dir).where("source_name != standard_name")
    assert found.join(mapped, found["study_name"] == mapped["source_name"], "left_semi").isEmpty()
