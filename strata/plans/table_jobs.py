"""Jobs over whole tables: snapshots, lookups, row selection, documents,
marks and file listings. Each returns a lazy DataFrame; the SQL constants
state the same results in plain SQL over tables registered by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import base_name
from strata.operators import documents as docs
from strata.operators.filters import filter_contains_any, filter_present
from strata.operators.incremental import batch_high_water_mark, current_high_water_mark, extract_incremental
from strata.operators.reshape import (
    count_distinct_grain,
    distinct_rows,
    fill_missing_ids,
    join_header_detail,
    keep_best_row,
    rate_per_group,
    union_sources,
)
from strata.operators.schema import standardize_raw, sync_columns, tag_source
from strata.operators.snapshots import (
    enrich_from_snapshot,
    latest_snapshot,
    latest_snapshot_per_group,
    standardize_values,
)
from strata.sources.files import new_files, select_landing_files
from strata.tables import read_table

# ---------------------------------------------------------------- snapshots

# Rows of the study register's newest snapshot.
LATEST_STUDY_LIST_SQL = """
SELECT * FROM study_list WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_list)
"""


def latest_study_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the study register carrying its greatest load date."""
    return latest_snapshot(read_table(spark, tables_dir, "study_list"))


def study_name(answers: DataFrame):
    """Study name of an answer row: the newer column, else the older one."""
    return F.coalesce(answers["STDYNM"], answers["STUDYNM"])


# Answer rows of each standardised study's newest load.
LATEST_ANSWERS_PER_STUDY_SQL = """
WITH m AS (
  SELECT SOURCE_NAME, max(STANDARDISED_NAME) AS std FROM study_mapping
  WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping) AND SOURCE_NAME IS NOT NULL
  GROUP BY SOURCE_NAME
), a AS (
  SELECT q.raw_pk, coalesce(m.std, coalesce(q.STDYNM, q.STUDYNM)) AS study, q.raw_filename, q.raw_fileloaddate
  FROM qs_answers q LEFT JOIN m ON m.SOURCE_NAME = coalesce(q.STDYNM, q.STUDYNM)
)
SELECT raw_pk, study, raw_filename, raw_fileloaddate FROM a
WHERE study IS NOT NULL
  AND raw_fileloaddate = (SELECT max(b.raw_fileloaddate) FROM a b WHERE b.study = a.study)
"""


def latest_answers_per_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows of each study's newest load, studies grouped after name standardisation."""
    answers = read_table(spark, tables_dir, "qs_answers")
    mapping = latest_snapshot(read_table(spark, tables_dir, "study_mapping"))
    named = standardize_values(answers, study_name(answers), mapping, out="study")
    kept = latest_snapshot_per_group(named, "study")
    return kept.select("raw_pk", "study", "raw_filename", "raw_fileloaddate")


# Standard form of every study name used by the answers.
STUDY_NAME_STANDARDS_SQL = """
WITH m AS (
  SELECT SOURCE_NAME, max(STANDARDISED_NAME) AS std FROM study_mapping
  WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping) AND SOURCE_NAME IS NOT NULL
  GROUP BY SOURCE_NAME
), n AS (
  SELECT DISTINCT coalesce(STDYNM, STUDYNM) AS source_name FROM qs_answers
  WHERE coalesce(STDYNM, STUDYNM) IS NOT NULL
)
SELECT n.source_name, coalesce(m.std, n.source_name) AS standard_name, m.SOURCE_NAME IS NOT NULL AS mapped
FROM n LEFT JOIN m ON m.SOURCE_NAME = n.source_name
"""


def study_name_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct answer study name with its standard form and whether a mapping exists."""
    answers = read_table(spark, tables_dir, "qs_answers")
    mapping = latest_snapshot(read_table(spark, tables_dir, "study_mapping"))
    names = answers.select(study_name(answers).alias("source_name")).where("source_name IS NOT NULL").distinct()
    return standardize_values(names, "source_name", mapping, out="standard_name", mapped_flag="mapped")


# Form report rows with the attributes of the register's newest snapshot.
FORMS_WITH_STUDY_ATTRIBUTES_SQL = """
WITH d AS (SELECT * FROM study_list WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_list))
SELECT f.raw_pk, f.PROTOCOL_NUMBER, d.INTERNAL_STUDY_NAME AS internal_study_name,
       d.IS_GENERAL_RESEARCH_ACCESS_ALLOWED_FOR_THIS_STUDY_DATA AS general_research_access,
       d.IS_THIS_STUDY_CURRENTLY_ACTIVE AS active_study
FROM form_reports f LEFT JOIN d ON d.PROTOCOL_NUMBER = f.PROTOCOL_NUMBER
"""

STUDY_ATTRIBUTES = {
    "internal_study_name": "INTERNAL_STUDY_NAME",
    "general_research_access": "IS_GENERAL_RESEARCH_ACCESS_ALLOWED_FOR_THIS_STUDY_DATA",
    "active_study": "IS_THIS_STUDY_CURRENTLY_ACTIVE",
}


def forms_with_study_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rows enriched from the study register's newest snapshot; unmatched rows kept."""
    forms = read_table(spark, tables_dir, "form_reports")
    studies = read_table(spark, tables_dir, "study_list")
    out = enrich_from_snapshot(forms, studies, "PROTOCOL_NUMBER", "PROTOCOL_NUMBER", STUDY_ATTRIBUTES)
    return out.select("raw_pk", "PROTOCOL_NUMBER", *STUDY_ATTRIBUTES)


# ---------------------------------------------------------------- joins and rows

# Result headers joined to their outcome rows.
RESULT_OUTCOME_PAIRS_SQL = """
SELECT r.result_base_pk, r.test, o.id AS outcome_row_id, o.outcome_id, o.value
FROM result_base r JOIN test_outcomes o
  ON r.assessment_id = o.assessment_test_id AND r.healthcare_product_name = o.healthcare_product_name
"""


def result_outcome_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result headers inner-joined to outcome details on assessment and product."""
    header = read_table(spark, tables_dir, "result_base")
    detail = read_table(spark, tables_dir, "test_outcomes")
    j = join_header_detail(
        header,
        detail,
        [("assessment_id", "assessment_test_id"), ("healthcare_product_name", "healthcare_product_name")],
    )
    return j.select(
        F.col("h.result_base_pk"), F.col("h.test"), F.col("d.id").alias("outcome_row_id"),
        F.col("d.outcome_id"), F.col("d.value"),
    )


# Newest report row per visit form id.
NEWEST_FORM_ROWS_SQL = """
SELECT VISIT_FORM_ID, raw_pk, FORM_STATUS, raw_ingestiondtc FROM (
  SELECT *, row_number() OVER (PARTITION BY VISIT_FORM_ID ORDER BY raw_ingestiondtc DESC NULLS LAST, raw_pk) AS rn
  FROM form_reports WHERE VISIT_FORM_ID IS NOT NULL
) WHERE rn = 1
"""


def newest_form_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per visit form id: the last ingested, smallest raw_pk on ties."""
    forms = read_table(spark, tables_dir, "form_reports")
    best = keep_best_row(
        forms, ["VISIT_FORM_ID"], [F.col("raw_ingestiondtc").desc_nulls_last(), F.col("raw_pk").asc()]
    )
    return best.select("VISIT_FORM_ID", "raw_pk", "FORM_STATUS", "raw_ingestiondtc")


FORM_KEY_PARTS = ["PROTOCOL_NUMBER", "SITE_NUMBER", "SCREENING_NUMBER", "VISIT_NAME", "FORM_NAME"]

# Visit form ids, filled with a hash of the key parts and ordinal where missing.
FILLED_VISIT_FORM_IDS_SQL = """
SELECT raw_pk,
       coalesce(VISIT_FORM_ID,
                md5(PROTOCOL_NUMBER || SITE_NUMBER || SCREENING_NUMBER || VISIT_NAME || FORM_NAME ||
                    CAST(row_number() OVER (
                      PARTITION BY PROTOCOL_NUMBER, SITE_NUMBER, SCREENING_NUMBER, VISIT_NAME, FORM_NAME
                      ORDER BY FIRST_COMPLETED_EDITED_DATE ASC NULLS FIRST, raw_pk) AS VARCHAR))) AS visit_form_id
FROM form_reports
"""


def filled_visit_form_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row's visit form id, made repeatable where it is missing."""
    forms = read_table(spark, tables_dir, "form_reports")
    filled = fill_missing_ids(
        forms,
        "VISIT_FORM_ID",
        FORM_KEY_PARTS,
        [F.col("FIRST_COMPLETED_EDITED_DATE").asc_nulls_first(), F.col("raw_pk").asc()],
    )
    return filled.select("raw_pk", "visit_form_id")


# Both study lookups stacked by column name.
STUDY_LOOKUPS_UNION_SQL = """
SELECT raw_pk, INTERNAL_STUDY_NAME, PROTOCOL_NUMBER, IS_GENERAL_RESEARCH_ACCESS_ALLOWED_FOR_THIS_STUDY_DATA,
       IS_THIS_STUDY_CURRENTLY_ACTIVE, raw_filename, raw_fileloaddate, raw_ingestiondtc,
       NULL::VARCHAR AS SOURCE_NAME, NULL::VARCHAR AS STANDARDISED_NAME FROM study_list
UNION ALL
SELECT raw_pk, NULL, NULL, NULL, NULL, raw_filename, raw_fileloaddate, raw_ingestiondtc,
       SOURCE_NAME, STANDARDISED_NAME FROM study_mapping
"""


def study_lookups_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study register and name mapping as one bag of rows, with an absent source skipped."""
    absent = None
    return union_sources(
        read_table(spark, tables_dir, "study_list"), absent, read_table(spark, tables_dir, "study_mapping")
    )


# Distinct product and test pairs of the result headers.
PRODUCT_TESTS_SQL = "SELECT DISTINCT healthcare_product_name, test FROM result_base"


def product_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product, test) pairs of result headers."""
    return distinct_rows(read_table(spark, tables_dir, "result_base"), ["healthcare_product_name", "test"])


FORM_GRAIN = ["SITE_NUMBER", "SCREENING_NUMBER", "VISIT_NAME", "FORM_NAME"]

# Distinct form grains, counted skipping and keeping NULLs.
FORM_GRAIN_COUNTS_SQL = """
SELECT count(DISTINCT (SITE_NUMBER, SCREENING_NUMBER, VISIT_NAME, FORM_NAME))
         FILTER (WHERE SITE_NUMBER IS NOT NULL AND SCREENING_NUMBER IS NOT NULL
                       AND VISIT_NAME IS NOT NULL AND FORM_NAME IS NOT NULL) AS skip_nulls,
       (SELECT count(*) FROM (SELECT DISTINCT SITE_NUMBER, SCREENING_NUMBER, VISIT_NAME, FORM_NAME
                              FROM form_reports)) AS keep_nulls
FROM form_reports
"""


def form_grain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (site, subject, visit, form) combinations of the reports, two ways."""
    return count_distinct_grain(read_table(spark, tables_dir, "form_reports"), FORM_GRAIN)


# Run seconds, litres and litres per second per pump.
PUMP_RATES_SQL = """
SELECT pump_id, total_seconds, total_litres,
       CASE WHEN total_seconds <> 0 THEN total_litres / total_seconds END AS litres_per_second
FROM (SELECT pump_id, sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds,
             sum(litres_pumped) AS total_litres
      FROM pump_runs GROUP BY pump_id)
"""


def pump_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pump: total run seconds, total litres and litres per second."""
    return rate_per_group(read_table(spark, tables_dir, "pump_runs"))


# Answers on forms named like a scale or an index.
SCALE_OR_INDEX_FORMS_SQL = """
SELECT raw_pk, FORMNM FROM qs_answers WHERE contains(FORMNM, 'Scale') OR contains(FORMNM, 'Index')
"""


def scale_or_index_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose form name contains 'Scale' or 'Index' (case-sensitive)."""
    answers = read_table(spark, tables_dir, "qs_answers").select("raw_pk", "FORMNM")
    return filter_contains_any(answers, "FORMNM", ["Scale", "Index"])


# Answers with a present result.
PRESENT_ANSWERS_SQL = "SELECT raw_pk, QSORRES FROM qs_answers WHERE QSORRES IS NOT NULL AND QSORRES NOT IN ('', 'nan')"


def present_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose result is neither NULL nor a blank or 'nan' sentinel."""
    answers = read_table(spark, tables_dir, "qs_answers").select("raw_pk", "QSORRES")
    return filter_present(answers, "QSORRES", ["", "nan"])


# ---------------------------------------------------------------- shapes

ANSWER_RENAMES = {"stdynm": "study_name", "scrnum": "screening_number", "visitdy": "visit_day"}


# The answers in transformed shape.
STANDARDIZED_ANSWERS_SQL = """
SELECT raw_pk AS raw_table_id, STDYNM AS study_name, STUDYNM AS studynm, SITENUM AS sitenum, COUNTRY AS country,
       SCRNUM AS screening_number, VISITNUM AS visitnum, VISITNM AS visitnm, FORMNM AS formnm, QSLANG AS qslang,
       VERSION AS version, QSDTC AS qsdtc, QSTESTCD AS qstestcd, QSTEST AS qstest, QSORRES AS qsorres,
       QSND AS qsnd, QSREASND AS qsreasnd, QSRATER AS qsrater
FROM qs_answers
"""


def standardized_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answers bronze table in transformed shape (raw key kept, names standardised)."""
    return standardize_raw(read_table(spark, tables_dir, "qs_answers"), ANSWER_RENAMES)


# The form reports in transformed shape, tagged with their product.
TAGGED_FORM_REPORTS_SQL = """
SELECT raw_pk AS raw_table_id, PROTOCOL_NUMBER AS protocol_number, SITE_NUMBER AS site_number,
       SCREENING_NUMBER AS screening_number, VISIT_NAME AS visit_name, FORM_NAME AS form_name,
       VISIT_FORM_ID AS visit_form_id, FIRST_COMPLETED_EDITED_DATE AS first_completed_edited_date,
       FORM_STATUS AS form_status, RATER_ID AS rater_id, SOURCE_DEVICE AS source_device,
       'mindscan' AS healthcare_product_name
FROM form_reports
"""


def tagged_form_reports(spark: SparkSession, tables_dir: str, table_name: str = "mindscan_form_reports") -> DataFrame:
    """The form reports standardised and tagged with the product named by ``table_name``."""
    return tag_source(read_table(spark, tables_dir, "form_reports"), table_name)


# Columns of the subject-status table the form reports are aligned with.
SUBJECT_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("PROTOCOL_NUMBER", T.StringType()),
        T.StructField("VISIT_NAME", T.StringType()),
        T.StructField("SITE_NUMBER", T.StringType()),
        T.StructField("SUBJECT_STATUS", T.StringType()),
        T.StructField("change_status", T.StringType()),
        T.StructField("ingestion_dtc", T.TimestampType()),
        T.StructField("update_dtc", T.TimestampType()),
    ]
)

FORMS_SYNCED_TO_STATUS_SQL = """
SELECT PROTOCOL_NUMBER, SITE_NUMBER, VISIT_NAME, NULL::VARCHAR AS SUBJECT_STATUS FROM form_reports
"""


def forms_synced_to_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form reports aligned with the subject-status table's columns."""
    return sync_columns(read_table(spark, tables_dir, "form_reports"), SUBJECT_STATUS_SCHEMA)


# ---------------------------------------------------------------- documents

# Current version of every event document.
CURRENT_EVENT_DOCUMENTS_SQL = """
SELECT id, _ts, body FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ts DESC, body DESC) AS rn FROM hub_documents
) WHERE rn = 1
"""


def current_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document id: the latest store write, greatest body on ties."""
    return docs.dedupe_event_documents(read_table(spark, tables_dir, "hub_documents"))


QUEUE_EVENT_TYPES = ("QueueReassigned", "AssessmentMoveCompleted")

# Queue events mapped from their JSON documents.
QUEUE_EVENTS_SQL = """
SELECT json_extract_string(body, '$.EventTypeName') AS event_type,
       try_cast(replace(replace(json_extract_string(body, '$.CreatedHumanTime'), 'T', ' '), 'Z', '') AS TIMESTAMP)
         AS created,
       json_extract_string(body, '$.Payload.toQueue') AS to_queue,
       CAST(json_extract(body, '$.Payload.scores') AS VARCHAR) AS scores,
       json_extract_string(body, '$.id') AS doc_id,
       CAST(json_extract(body, '$._ts') AS BIGINT) AS ts
FROM hub_documents
WHERE json_valid(body)
  AND json_extract_string(body, '$.EventTypeName') IN ('QueueReassigned', 'AssessmentMoveCompleted')
"""


def queue_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue-related event documents mapped to typed columns; nested scores kept as JSON."""
    rows = read_table(spark, tables_dir, "hub_documents")
    return docs.extract_documents(
        rows,
        {
            "event_type": docs.json_field("__doc", "$.EventTypeName"),
            "created": docs.created_time("__doc"),
            "to_queue": docs.json_field("__doc", "$.Payload.toQueue"),
            "scores": docs.json_text("__doc", "$.Payload.scores"),
            "doc_id": docs.json_field("__doc", "$.id"),
            "ts": docs.json_field("__doc", "$._ts", "bigint"),
        },
        where=docs.event_type_is("__doc", *QUEUE_EVENT_TYPES),
    )


# ---------------------------------------------------------------- marks

# Extract rows changed after a fixed mark.
ROWS_AFTER_MARK_SQL = """
SELECT * FROM order_detail_extracts WHERE ModifiedDate > TIMESTAMPTZ '2024-06-30 12:00:00+00'
"""


def rows_after_mark(spark: SparkSession, tables_dir: str, mark: str = "2024-06-30 12:00:00.000000") -> DataFrame:
    """Extract rows whose ModifiedDate is strictly above the mark ('' keeps all)."""
    return extract_incremental(read_table(spark, tables_dir, "order_detail_extracts"), "ModifiedDate", mark)


# High-water mark of every landed extract file.
FILE_MARKS_SQL = """
SELECT file_name, strftime(max(ModifiedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS incremental_value
FROM order_detail_extracts WHERE ModifiedDate IS NOT NULL GROUP BY file_name
"""


def file_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest ModifiedDate of each landed extract file, as mark text."""
    rows = read_table(spark, tables_dir, "order_detail_extracts")
    return batch_high_water_mark(rows, "ModifiedDate", "timestamp", by=["file_name"])


# Current mark of every logged object, compared in the column's type.
CURRENT_MARKS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN incremental_column IN ('ModifiedDate', 'CreatedHumanTime')
                 THEN epoch_us(try_cast(incremental_value AS TIMESTAMP))
                 WHEN incremental_column = 'EntryNo' THEN try_cast(incremental_value AS BIGINT) END AS v
  FROM mark_log
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_system, object_name, incremental_column
                               ORDER BY v DESC NULLS LAST, log_pk DESC) AS rn FROM t
)
SELECT source_system, object_name, incremental_column,
       coalesce(max(CASE WHEN rn = 1 AND v IS NOT NULL THEN incremental_value END), '') AS incremental_value
FROM r GROUP BY source_system, object_name, incremental_column
"""


def current_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current high-water mark of every source object in the mark log."""
    return current_high_water_mark(read_table(spark, tables_dir, "mark_log"))


# ---------------------------------------------------------------- file listings

# Form status workbooks waiting in the report landing folder.
PENDING_FORM_REPORT_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS base_name, size, modified FROM landing_files
WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = 'raw/reports/unprocessed'
  AND starts_with(lower(regexp_extract(path, '[^/]*$')), 'form status report')
  AND ends_with(lower(regexp_extract(path, '[^/]*$')), '.xlsx')
"""


def pending_form_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the form-report task in the landing folder, matched by prefix and extension."""
    listing = read_table(spark, tables_dir, "landing_files").withColumn("base_name", base_name("path"))
    picked = select_landing_files(listing, "raw/reports/unprocessed", "form status report", "xlsx")
    return picked.select("path", "base_name", "size", "modified")


# Source report files whose base name was never landed.
NEW_SOURCE_FILES_SQL = """
WITH f AS (SELECT *, regexp_extract(path, '[^/]*$') AS base_name FROM landing_files)
SELECT path, base_name, size, modified FROM f
WHERE starts_with(path, 'source/')
  AND base_name NOT IN (SELECT base_name FROM f WHERE starts_with(path, 'raw/reports/'))
"""


def new_source_files(spark: SparkSession, tables_dir: str, load_type: str = "new_files") -> DataFrame:
    """Source files to copy: those whose base name is not in the landing area yet."""
    listing = read_table(spark, tables_dir, "landing_files").withColumn("base_name", base_name("path"))
    source = listing.where(F.col("path").startswith("source/"))
    landed = listing.where(F.col("path").startswith("raw/reports/"))
    return new_files(source, landed, load_type).select("path", "base_name", "size", "modified")


# ---------------------------------------------------------------- pivots

# Pattern Recall results with one column per outcome label.
PATTERN_RECALL_RESULTS_SQL = """
WITH v AS (
  SELECT r.result_base_pk, r.raw_table_id, r.healthcare_product_name, o.value,
         translate(lower(regexp_replace(l.description, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')),
                   '/ [],;{}()=+''.-?' || chr(9) || chr(10), '__') AS label
  FROM result_base r
  JOIN test_outcomes o ON r.assessment_id = o.assessment_test_id AND r.healthcare_product_name = o.healthcare_product_name
  JOIN outcome_labels l ON o.outcome_id = l.id AND l.healthcare_product_name = r.healthcare_product_name
  WHERE r.test = 'Pattern Recall'
), w AS (
  SELECT result_base_pk, raw_table_id, healthcare_product_name,
         max(value) FILTER (WHERE label = 'accuracy') AS accuracy,
         max(value) FILTER (WHERE label = 'legal_errors') AS legal_errors,
         max(value) FILTER (WHERE label = 'mean_reaction_time') AS mean_reaction_time,
         max(value) FILTER (WHERE label = 'speed_accuracy') AS speed_accuracy,
         max(value) FILTER (WHERE label = 'test_completion') AS test_completion,
         max(value) FILTER (WHERE label = 'test_integrity') AS test_integrity,
         max(value) FILTER (WHERE label = 'test_performance') AS test_performance,
         max(value) FILTER (WHERE label = 'total_correct') AS total_correct,
         max(value) FILTER (WHERE label = 'total_moves') AS total_moves
  FROM v GROUP BY result_base_pk, raw_table_id, healthcare_product_name
)
SELECT result_base_pk, raw_table_id, healthcare_product_name, accuracy, legal_errors, mean_reaction_time,
       speed_accuracy,
       CASE WHEN test_completion = 1 THEN 'Yes' WHEN test_completion = 0 THEN 'No' END AS test_completion,
       CASE WHEN test_integrity = 1 THEN 'Yes' WHEN test_integrity = 0 THEN 'No' END AS test_integrity,
       CASE WHEN test_performance = 1 THEN 'Yes' WHEN test_performance = 0 THEN 'No' END AS test_performance,
       total_correct, total_moves
FROM w
"""


def pattern_recall_results(spark: SparkSession, tables_dir: str, test_name: str = "Pattern Recall") -> DataFrame:
    """Results of one test with one column per outcome label; flags as Yes/No."""
    from strata.operators.reshape import pivot_outcomes

    return pivot_outcomes(
        read_table(spark, tables_dir, "result_base"),
        read_table(spark, tables_dir, "test_outcomes"),
        read_table(spark, tables_dir, "outcome_labels"),
        test_name,
    )


def scale_form_answers(spark: SparkSession, tables_dir: str, form_contains: str = "Scale") -> DataFrame:
    """Newest answer of every question of 'Scale' forms, one row per form instance.

    Spellings of a study's name count as one study. The study's attributes in
    the register's newest snapshot come before the answers.
    """
    from strata.operators.reshape import pivot_latest_answers

    answers = read_table(spark, tables_dir, "qs_answers")
    mapping = latest_snapshot(read_table(spark, tables_dir, "study_mapping"))
    answers = standardize_values(answers, study_name(answers), mapping, out="__study")
    instance = {
        "study_name": F.col("__study"),
        "site_number": F.col("SITENUM"),
        "screening_number": F.col("SCRNUM"),
        "visit_name": F.col("VISITNM"),
        "form_name": F.col("FORMNM"),
    }
    forms = pivot_latest_answers(answers, form_contains, instance)
    studies = read_table(spark, tables_dir, "study_list")
    out = enrich_from_snapshot(forms, studies, "study_name", "PROTOCOL_NUMBER", STUDY_ATTRIBUTES, one_per_key=True)
    return out.select(*instance, *STUDY_ATTRIBUTES, *[c for c in forms.columns if c not in instance])


# Newest answer per question of 'Scale' forms, pivoted by question code, with the study's attributes.
SCALE_FORM_ANSWERS_SQL = """
WITH m AS (
  SELECT SOURCE_NAME, max(STANDARDISED_NAME) AS std FROM study_mapping
  WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping) GROUP BY SOURCE_NAME
), a AS (
  SELECT q.*, coalesce(m.std, q.STDYNM, q.STUDYNM) AS study_name
  FROM qs_answers q LEFT JOIN m ON m.SOURCE_NAME = coalesce(q.STDYNM, q.STUDYNM)
), r AS (
  SELECT study_name, SITENUM AS site_number, SCRNUM AS screening_number,
         VISITNM AS visit_name, FORMNM AS form_name,
         translate(lower(QSTESTCD), '/ [],;{}()=+''.-?' || chr(9) || chr(10), '__') AS q, QSORRES,
         row_number() OVER (PARTITION BY study_name, SITENUM, SCRNUM, VISITNM, FORMNM, lower(QSTESTCD)
                            ORDER BY raw_fileloaddate DESC, raw_ingestiondtc DESC, raw_pk) AS rn
  FROM a WHERE contains(FORMNM, 'Scale') AND QSTESTCD IS NOT NULL
), s AS (
  SELECT PROTOCOL_NUMBER AS protocol, INTERNAL_STUDY_NAME AS internal_study_name,
         IS_GENERAL_RESEARCH_ACCESS_ALLOWED_FOR_THIS_STUDY_DATA AS general_research_access,
         IS_THIS_STUDY_CURRENTLY_ACTIVE AS active_study
  FROM study_list WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_list)
  QUALIFY row_number() OVER (PARTITION BY protocol ORDER BY internal_study_name DESC NULLS LAST,
                             general_research_access DESC NULLS LAST, active_study DESC NULLS LAST) = 1
)
PIVOT (SELECT * EXCLUDE (rn, protocol) FROM r LEFT JOIN s ON protocol = study_name WHERE rn = 1)
ON q USING first(QSORRES)
GROUP BY study_name, site_number, screening_number, visit_name, form_name,
         internal_study_name, general_research_access, active_study
"""
