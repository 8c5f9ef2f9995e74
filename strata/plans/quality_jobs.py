"""Quality jobs over the layer's tables: reconciliation, census and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.operators.snapshots import latest_snapshot, latest_snapshot_per_group, standardize_values
from strata.plans.table_jobs import study_name
from strata.tables import read_table

ANSWER_GRAIN = ["study", "SITENUM", "SCRNUM", "VISITNM", "FORMNM", "QSTESTCD"]

# Row count of each study's newest answers against their distinct answer grain.
ANSWERS_GRAIN_CHECK_SQL = """
WITH m AS (
  SELECT SOURCE_NAME, max(STANDARDISED_NAME) AS std FROM study_mapping
  WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping) AND SOURCE_NAME IS NOT NULL
  GROUP BY SOURCE_NAME
), a AS (
  SELECT q.*, coalesce(m.std, coalesce(q.STDYNM, q.STUDYNM)) AS study
  FROM qs_answers q LEFT JOIN m ON m.SOURCE_NAME = coalesce(q.STDYNM, q.STUDYNM)
), r AS (
  SELECT * FROM a WHERE study IS NOT NULL
    AND raw_fileloaddate = (SELECT max(b.raw_fileloaddate) FROM a b WHERE b.study = a.study)
), c AS (
  SELECT (SELECT count(*) FROM r) AS actual_count,
         (SELECT count(*) FROM (SELECT DISTINCT study, SITENUM, SCRNUM, VISITNM, FORMNM, QSTESTCD FROM r
                                WHERE study IS NOT NULL AND SITENUM IS NOT NULL AND SCRNUM IS NOT NULL
                                  AND VISITNM IS NOT NULL AND FORMNM IS NOT NULL AND QSTESTCD IS NOT NULL))
           AS expected_count
)
SELECT 'answers_grain' AS check_name, actual_count, expected_count,
       CASE WHEN actual_count = expected_count THEN 'Pass' ELSE 'Fail' END AS result
FROM c
"""


def answers_grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the newest answers hold exactly one row per answer grain?"""
    answers = read_table(spark, tables_dir, "qs_answers")
    mapping = read_table(spark, tables_dir, "study_mapping")
    named = standardize_values(answers, study_name(answers), latest_snapshot(mapping), out="study")
    rows = latest_snapshot_per_group(named, "study").cache()
    check = q.reconcile(
        [({"check_name": "answers_grain"}, q.count_rows(rows), q.count_distinct(rows, ANSWER_GRAIN))],
        ["check_name"],
    )
    return check.select("check_name", "actual_count", "expected_count", "result")


# Raw-layer reconciliation report.
RAW_RECONCILIATION_SQL = """
WITH sl AS (SELECT * FROM study_list WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_list)),
     sm AS (SELECT * FROM study_mapping WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping)),
     c AS (
  SELECT 'study_list' AS table_name, (SELECT count(*) FROM sl) AS actual_count,
         (SELECT count(DISTINCT PROTOCOL_NUMBER) FROM sl) AS expected_count
  UNION ALL
  SELECT 'study_mapping', (SELECT count(*) FROM sm), (SELECT count(DISTINCT SOURCE_NAME) FROM sm)
  UNION ALL
  SELECT 'result_base', (SELECT count(*) FROM result_base), (SELECT count(DISTINCT result_base_pk) FROM result_base)
  UNION ALL
  SELECT 'test_outcomes',
         (SELECT count(*) FROM (SELECT DISTINCT assessment_test_id, outcome_id FROM test_outcomes
                                WHERE assessment_test_id IS NOT NULL AND outcome_id IS NOT NULL)),
         (SELECT count(*) FROM test_outcomes)
  UNION ALL
  SELECT 'order_detail_extracts', (SELECT count(DISTINCT OrderDetailID) FROM order_detail_extracts),
         (SELECT count(DISTINCT OrderDetailID) FROM order_detail_extracts WHERE ModifiedDate IS NOT NULL)
)
SELECT 'raw' AS layer, table_name, actual_count, expected_count,
       CASE WHEN actual_count = expected_count THEN 'Pass' ELSE 'Fail' END AS result
FROM c
"""


def raw_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count reconciliation of the raw layer, one row per check."""
    t = {n: read_table(spark, tables_dir, n) for n in
         ["study_list", "study_mapping", "result_base", "test_outcomes", "order_detail_extracts"]}
    sl = latest_snapshot(t["study_list"])
    sm = latest_snapshot(t["study_mapping"])
    ode = t["order_detail_extracts"]
    checks = [
        ("study_list", q.count_rows(sl), q.count_distinct(sl, ["PROTOCOL_NUMBER"])),
        ("study_mapping", q.count_rows(sm), q.count_distinct(sm, ["SOURCE_NAME"])),
        ("result_base", q.count_rows(t["result_base"]), q.count_distinct(t["result_base"], ["result_base_pk"])),
        (
            "test_outcomes",
            q.count_distinct(t["test_outcomes"], ["assessment_test_id", "outcome_id"]),
            q.count_rows(t["test_outcomes"]),
        ),
        (
            "order_detail_extracts",
            q.count_distinct(ode, ["OrderDetailID"]),
            q.count_distinct(ode.where(F.col("ModifiedDate").isNotNull()), ["OrderDetailID"]),
        ),
    ]
    report = q.reconcile(
        [({"layer": "raw", "table_name": name}, a, e) for name, a, e in checks], ["layer", "table_name"]
    )
    return report.select("layer", "table_name", "actual_count", "expected_count", "result")


LOOKUP_TABLES = ["study_list", "study_mapping", "mark_log", "outcome_labels"]

# Census of the lookup tables: counts and the three smallest first-column values.
LOOKUP_CENSUS_SQL = """
SELECT 'study_list' AS table_name, (SELECT count(*) FROM study_list) AS row_count, 8 AS column_count,
       (SELECT list(v ORDER BY v) FROM (SELECT CAST(raw_pk AS VARCHAR) AS v FROM study_list
                                        WHERE raw_pk IS NOT NULL ORDER BY v LIMIT 3)) AS sample
UNION ALL
SELECT 'study_mapping', (SELECT count(*) FROM study_mapping), 6,
       (SELECT list(v ORDER BY v) FROM (SELECT CAST(raw_pk AS VARCHAR) AS v FROM study_mapping
                                        WHERE raw_pk IS NOT NULL ORDER BY v LIMIT 3))
UNION ALL
SELECT 'mark_log', (SELECT count(*) FROM mark_log), 7,
       (SELECT list(v ORDER BY v) FROM (SELECT CAST(log_pk AS VARCHAR) AS v FROM mark_log
                                        WHERE log_pk IS NOT NULL ORDER BY v LIMIT 3))
UNION ALL
SELECT 'outcome_labels', (SELECT count(*) FROM outcome_labels), 3,
       (SELECT list(v ORDER BY v) FROM (SELECT CAST(id AS VARCHAR) AS v FROM outcome_labels
                                        WHERE id IS NOT NULL ORDER BY v LIMIT 3))
"""


def lookup_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts and a small ordered sample of each lookup table."""
    tables = {n: read_table(spark, tables_dir, n) for n in LOOKUP_TABLES}
    return q.table_census(tables).select("table_name", "row_count", "column_count", "sample")


# Exact statistics of the form reports' text columns.
FORM_COLUMN_STATISTICS_SQL = """
WITH p AS (
  SELECT unnest(['raw_pk', 'PROTOCOL_NUMBER', 'SITE_NUMBER', 'SCREENING_NUMBER', 'VISIT_NAME', 'FORM_NAME',
                 'VISIT_FORM_ID', 'FIRST_COMPLETED_EDITED_DATE', 'FORM_STATUS', 'RATER_ID', 'SOURCE_DEVICE',
                 'raw_filename', 'raw_fileloaddate', 'raw_changestatus']) AS column_name,
         unnest([raw_pk, PROTOCOL_NUMBER, SITE_NUMBER, SCREENING_NUMBER, VISIT_NAME, FORM_NAME,
                 VISIT_FORM_ID, FIRST_COMPLETED_EDITED_DATE, FORM_STATUS, RATER_ID, SOURCE_DEVICE,
                 raw_filename, raw_fileloaddate, raw_changestatus]) AS value
  FROM form_reports
)
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count, count(DISTINCT value) AS distinct_count,
       min(value COLLATE "C") AS min_value, max(value COLLATE "C") AS max_value,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM p GROUP BY column_name
"""


def form_column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column statistics of the form reports' text columns."""
    return q.column_statistics(read_table(spark, tables_dir, "form_reports"))


def answer_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the answers' text columns with an approximate distinct count."""
    return q.approx_column_profile(read_table(spark, tables_dir, "qs_answers"))
