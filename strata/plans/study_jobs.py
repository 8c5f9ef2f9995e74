"""Jobs that compare and condense the answers, forms and names of all studies.

Each row first gets the standard name of its study: the one that the newest
snapshot of the name lookup holds for it, else the name itself. Of a name
mapped more than once, the smallest standard name counts. Every job has the
same result stated in SQL beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.values import blank_to_null
from strata.operators.snapshots import latest_snapshot, latest_snapshot_per_group, snapshot_changes, standardize_values
from strata.session import run_dir, unique_name
from strata.sources.catalog import version_path
from strata.tables import read_table

FORM_KEYS = ["study_name", "site_number", "screening_number", "visit_name", "form_name"]
ANSWER_PARTS = {"site_number": "SITENUM", "screening_number": "SCRNUM", "visit_name": "VISITNM", "form_name": "FORMNM"}
REPORT_PARTS = {"site_number": "SITE_NUMBER", "screening_number": "SCREENING_NUMBER", "visit_name": "VISIT_NAME", "form_name": "FORM_NAME"}
#: The levels of the study tables, each with the columns that identify its rows.
LEVELS = {"site": FORM_KEYS[:2], "subject": FORM_KEYS[:3], "visit": FORM_KEYS[:4], "form": FORM_KEYS}


def _answer_study() -> Column:
    return F.coalesce("STDYNM", "STUDYNM")


def _named(rows: DataFrame, name: Column | str, mapping: DataFrame, parts: dict[str, str]) -> DataFrame:
    """``rows`` with ``study_name`` and the given parts under their common names."""
    named = standardize_values(rows, name, latest_snapshot(mapping), out="study_name", pick=F.min)
    return named.withColumns({new: F.col(old) for new, old in parts.items()})


def _complete(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.where(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns)))


def answer_changes(answers: DataFrame, mapping: DataFrame) -> DataFrame:
    """How the answers of each study changed from one snapshot to the next.

    An answer left blank counts as missing text; rows without a study, site,
    subject, visit, form or question code are left out.
    """
    rows = _named(answers, _answer_study(), mapping, ANSWER_PARTS | {"question_code": "QSTESTCD"})
    rows = _complete(rows, [*FORM_KEYS, "question_code"]).withColumn("answer", blank_to_null("QSORRES"))
    changes = snapshot_changes(rows, "study_name", [*FORM_KEYS[1:], "question_code"], "answer")
    return changes.withColumnsRenamed({"old_value": "old_answer", "new_value": "new_answer"})


def track_answer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_changes(read_table(spark, tables_dir, "qs_answers"), read_table(spark, tables_dir, "study_mapping"))


def study_levels(answers: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per site, subject, visit and form of each study's newest snapshot, with its number of answered questions.

    The answers are reduced to distinct questions once, which all four levels count.
    """
    rows = _named(answers, _answer_study(), mapping, ANSWER_PARTS | {"question_code": "QSTESTCD"})
    newest = _complete(latest_snapshot_per_group(rows, "study_name"), [*FORM_KEYS, "question_code"])
    questions = newest.select(*FORM_KEYS, "question_code").distinct()
    counts = questions.groupingSets([[F.col(c) for c in keys] for keys in LEVELS.values()], *FORM_KEYS).agg(
        F.count("*").alias("answer_count"), F.grouping_id(*FORM_KEYS).alias("__set")
    )
    # The bits of the set number are the columns left out of it.
    level = reduce(lambda c, x: c.when(F.col("__set") == (1 << len(FORM_KEYS) - len(x[1])) - 1, x[0]), LEVELS.items(), F)
    return counts.select(level.alias("level"), *FORM_KEYS, "answer_count")


def write_study_tables(spark: SparkSession, levels: DataFrame, root: str, names: dict[str, str]) -> None:
    """Store each level of :func:`study_levels` as a table of its own, all in one write.

    ``names`` gives the tables' names by level. A table holds the columns of
    its level and moves to its new folder after the write succeeded.
    """
    path = version_path(root, "study_tables")
    levels.write.partitionBy("level").parquet(path)
    kinds = {f.name: f.dataType.simpleString() for f in levels.schema.fields}
    for level, name in names.items():
        columns = ", ".join(f"`{c}` {kinds[c]}" for c in [*LEVELS[level], "answer_count"])
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}/level={level}'")


def build_study_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the site, subject, visit and form tables and return all their rows, marked by level."""
    levels = study_levels(read_table(spark, tables_dir, "qs_answers"), read_table(spark, tables_dir, "study_mapping"))
    names = {level: unique_name(f"study_{level}s") for level in LEVELS}
    write_study_tables(spark, levels, run_dir(spark, "build_study_tables"), names)
    tables = [spark.table(name).withColumn("level", F.lit(level)) for level, name in names.items()]
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reversed(tables))
    return united.select("level", *FORM_KEYS, "answer_count")


def match_forms_to_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each form instance has in the status reports and among the answers.

    One aggregate over the rows of both tables, each marked with its origin: a
    form found on one side only has 0 for the other.
    """
    mapping = read_table(spark, tables_dir, "study_mapping")
    reports = _named(read_table(spark, tables_dir, "form_reports"), "PROTOCOL_NUMBER", mapping, REPORT_PARTS)
    answers = _named(read_table(spark, tables_dir, "qs_answers"), _answer_study(), mapping, ANSWER_PARTS)
    both = reports.select(*FORM_KEYS, F.lit(1).alias("report")).union(answers.select(*FORM_KEYS, F.lit(0)))
    return _complete(both, FORM_KEYS).groupBy(*FORM_KEYS).agg(
        F.sum("report").alias("report_rows"), F.sum(1 - F.col("report")).alias("answer_rows")
    )


def letters_and_digits(name: Column | str) -> Column:
    """What is left of a name when case and all other characters are ignored; NULL if nothing is."""
    return F.nullif(F.lower(F.regexp_replace(name, r"[^\p{L}\p{Nd}]", "")), F.lit(""))


def suggest_name_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study names that the newest lookup leaves unmapped, each with the one standard name that is spelled alike.

    The raw tables are counted by name first, so only distinct names are compared.
    """
    mapping = latest_snapshot(read_table(spark, tables_dir, "study_mapping"))
    studies = latest_snapshot(read_table(spark, tables_dir, "study_list"))
    answers = read_table(spark, tables_dir, "qs_answers").select(_answer_study().alias("source_name"), F.lit(1).alias("answer"), F.lit(0).alias("report"))
    reports = read_table(spark, tables_dir, "form_reports").select("PROTOCOL_NUMBER", F.lit(0), F.lit(1))
    raw = answers.union(reports).where("source_name is not null").groupBy("source_name")
    names = raw.agg(F.sum("answer").alias("answer_rows"), F.sum("report").alias("report_rows"))
    standard = mapping.select(F.col("STANDARDISED_NAME").alias("name")).union(studies.select("PROTOCOL_NUMBER")).where("name is not null").distinct()
    mapped = mapping.where("STANDARDISED_NAME is not null").select(F.col("SOURCE_NAME").alias("name"))
    unmapped = names.join(standard.union(mapped), F.col("source_name") == F.col("name"), "left_anti")
    alike = standard.groupBy(letters_and_digits("name").alias("spelled")).agg(F.min("name").alias("only"), F.count("*").alias("n")).where("n = 1")
    return unmapped.join(alike, letters_and_digits("source_name") == F.col("spelled"), "left").select(
        "source_name", F.col("only").alias("suggested_name"), "answer_rows", "report_rows"
    )


STANDARD_NAMES_SQL = """
m AS (SELECT SOURCE_NAME AS src, min(STANDARDISED_NAME) AS std FROM study_mapping
      WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping) GROUP BY ALL),
a AS (SELECT coalesce(std, STDYNM, STUDYNM) AS s, q.* FROM qs_answers q LEFT JOIN m ON coalesce(STDYNM, STUDYNM) = src)
"""

TRACK_ANSWER_CHANGES_SQL = f"""
WITH {STANDARD_NAMES_SQL},
v AS (SELECT s, SITENUM, SCRNUM, VISITNM, FORMNM, QSTESTCD, raw_fileloaddate AS d, max(nullif(QSORRES, '')) AS answer FROM a
      WHERE s IS NOT NULL AND SITENUM IS NOT NULL AND SCRNUM IS NOT NULL AND VISITNM IS NOT NULL AND FORMNM IS NOT NULL
        AND QSTESTCD IS NOT NULL GROUP BY ALL),
p AS (SELECT s, d, lag(d) OVER (PARTITION BY s ORDER BY d) AS before FROM (SELECT DISTINCT s, d FROM v)),
o AS (SELECT v.* REPLACE (p.d AS d) FROM v JOIN p ON v.s = p.s AND v.d = p.before),
n AS (SELECT v.* FROM v JOIN p USING (s, d) WHERE p.before IS NOT NULL)
SELECT coalesce(n.s, o.s) AS study_name, coalesce(n.SITENUM, o.SITENUM) AS site_number, coalesce(n.SCRNUM, o.SCRNUM) AS screening_number,
       coalesce(n.VISITNM, o.VISITNM) AS visit_name, coalesce(n.FORMNM, o.FORMNM) AS form_name, coalesce(n.QSTESTCD, o.QSTESTCD) AS question_code,
       coalesce(n.d, o.d) AS snapshot_date,
       CASE WHEN o.s IS NULL THEN 'added' WHEN n.s IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.answer AS old_answer, n.answer AS new_answer
FROM n FULL JOIN o ON n.s = o.s AND n.SITENUM = o.SITENUM AND n.SCRNUM = o.SCRNUM AND n.VISITNM = o.VISITNM AND n.FORMNM = o.FORMNM
  AND n.QSTESTCD = o.QSTESTCD AND n.d = o.d
WHERE n.s IS NULL OR o.s IS NULL OR n.answer IS DISTINCT FROM o.answer
"""

BUILD_STUDY_TABLES_SQL = f"""
WITH {STANDARD_NAMES_SQL},
q AS (SELECT DISTINCT s, SITENUM, SCRNUM, VISITNM, FORMNM, QSTESTCD FROM a
      WHERE s IS NOT NULL AND (s, raw_fileloaddate) IN (SELECT (s, max(raw_fileloaddate)) FROM a GROUP BY s)
        AND SITENUM IS NOT NULL AND SCRNUM IS NOT NULL AND VISITNM IS NOT NULL AND FORMNM IS NOT NULL AND QSTESTCD IS NOT NULL)
SELECT 'site' AS level, s AS study_name, SITENUM AS site_number, NULL AS screening_number, NULL AS visit_name, NULL AS form_name,
       count(*) AS answer_count FROM q GROUP BY ALL
UNION ALL SELECT 'subject', s, SITENUM, SCRNUM, NULL, NULL, count(*) FROM q GROUP BY ALL
UNION ALL SELECT 'visit', s, SITENUM, SCRNUM, VISITNM, NULL, count(*) FROM q GROUP BY ALL
UNION ALL SELECT 'form', s, SITENUM, SCRNUM, VISITNM, FORMNM, count(*) FROM q GROUP BY ALL
"""

MATCH_FORMS_TO_ANSWERS_SQL = f"""
WITH {STANDARD_NAMES_SQL},
b AS (SELECT s, SITENUM AS site, SCRNUM AS subject, VISITNM AS visit, FORMNM AS form, 0 AS r FROM a
      UNION ALL SELECT coalesce(std, PROTOCOL_NUMBER), SITE_NUMBER, SCREENING_NUMBER, VISIT_NAME, FORM_NAME, 1
      FROM form_reports LEFT JOIN m ON PROTOCOL_NUMBER = src)
SELECT s AS study_name, site AS site_number, subject AS screening_number, visit AS visit_name, form AS form_name,
       count(*) FILTER (r = 1) AS report_rows, count(*) FILTER (r = 0) AS answer_rows
FROM b WHERE s IS NOT NULL AND site IS NOT NULL AND subject IS NOT NULL AND visit IS NOT NULL AND form IS NOT NULL GROUP BY ALL
"""

SUGGEST_NAME_MAPPINGS_SQL = r"""
WITH m AS (SELECT * FROM study_mapping WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_mapping)),
st AS (SELECT STANDARDISED_NAME AS name FROM m WHERE name IS NOT NULL
       UNION SELECT PROTOCOL_NUMBER FROM study_list
       WHERE raw_fileloaddate = (SELECT max(raw_fileloaddate) FROM study_list) AND PROTOCOL_NUMBER IS NOT NULL),
r AS (SELECT coalesce(STDYNM, STUDYNM) AS name, 1 AS a FROM qs_answers UNION ALL SELECT PROTOCOL_NUMBER, 0 FROM form_reports),
u AS (SELECT name, sum(a) AS answer_rows, sum(1 - a) AS report_rows FROM r WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM st)
        AND name NOT IN (SELECT SOURCE_NAME FROM m WHERE STANDARDISED_NAME IS NOT NULL AND SOURCE_NAME IS NOT NULL) GROUP BY name)
SELECT name AS source_name,
       (SELECT CASE WHEN count(*) = 1 THEN min(st.name) END FROM st
        WHERE lower(regexp_replace(st.name, '[^\p{L}\p{Nd}]', '', 'g')) = lower(regexp_replace(u.name, '[^\p{L}\p{Nd}]', '', 'g'))
          AND regexp_matches(u.name, '[\p{L}\p{Nd}]')) AS suggested_name,
       CAST(answer_rows AS BIGINT) AS answer_rows, CAST(report_rows AS BIGINT) AS report_rows
FROM u
"""
