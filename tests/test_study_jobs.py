"""Jobs over studies, events and outcomes: against SQL on the tables, and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.plans import audit_jobs as aj
from strata.plans import study_jobs as sj
from tests.oracle import assert_same, duck

CASES = [
    (sj.track_answer_changes, sj.TRACK_ANSWER_CHANGES_SQL),
    (sj.build_study_tables, sj.BUILD_STUDY_TABLES_SQL),
    (sj.match_forms_to_answers, sj.MATCH_FORMS_TO_ANSWERS_SQL),
    (sj.suggest_name_mappings, sj.SUGGEST_NAME_MAPPINGS_SQL),
    (aj.audit_missed_events, aj.AUDIT_MISSED_EVENTS_SQL),
    (aj.explain_dropped_outcomes, aj.EXPLAIN_DROPPED_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    found = job(spark, tables_dir)
    assert found.count() > 0
    assert_same(found, duck(tables_dir), sql)


def test_a_write_is_missed_only_if_no_version_was_fetched(spark):
    hour = 3600
    at = lambda h: dt.datetime(1970, 1, 1) + dt.timedelta(hours=h)
    writes = [("early", at(1), 2 * hour), ("late", at(3), 13 * hour), ("again", at(2), 13 * hour), ("again", at(20), 23 * hour), ("newest", at(10), 12 * hour)]
    df = spark.createDataFrame(writes, "id string, created timestamp, stored bigint")
    assert [tuple(r) for r in aj.missed_writes(df.union(df)).collect()] == [("late", at(3), at(13), at(24), at(10))]


def test_study_tables_hold_their_own_columns(spark, small_dir, tmp_path):
    levels = sj.study_levels(*(spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("qs_answers", "study_mapping")))
    sj.write_study_tables(spark, levels, str(tmp_path), {"site": "own_sites", "visit": "own_visits"})
    assert spark.table("own_sites").columns == ["study_name", "site_number", "answer_count"]
    totals = [spark.table(t).agg(F.sum("answer_count")).first()[0] for t in ("own_sites", "own_visits")]
    assert totals[0] == totals[1] > 0


def test_names_match_by_letters_and_digits(spark):
    names = spark.createDataFrame([("ABC-12 34",), ("abc_1234 ",), ("É½-x",), ("--",), (None,)], "n string")
    assert [r[0] for r in names.select(sj.letters_and_digits("n")).collect()] == ["abc1234", "abc1234", "éx", None, None]
