"""Jobs over how records changed: versions of order details, scores since the first result, missed changes, and erasure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.transform import upsert_into
from strata.session import run_dir, unique_name
from strata.sources.catalog import write_table
from strata.sources.keyed import DEFAULT_BUCKETS, keyed_rows, replace_buckets, touched_buckets, write_keyed
from strata.tables import read_table


def value_history(rows: DataFrame, key: str, changed: str, file: str = "file_name") -> DataFrame:
    """Which values of each key held from when to when, rebuilt from all files that ever brought it.

    Of rows with equal key and time the greatest counts (by file, then values).
    A version starts where a value differs from the row before it in time; its
    ``valid_to`` is the start of the next one, NULL for the newest. Repeated
    rows are merged before the keys are brought together.
    """
    values = [c for c in rows.columns if c not in (key, changed, file)]
    one = rows.groupBy(key, changed).agg(F.max(F.struct(file, *values)).alias("__row"))
    in_time = Window.partitionBy(key).orderBy(changed)
    now = F.struct(*[F.col(f"__row.{c}") for c in values])
    starts = one.withColumn("__new", (F.row_number().over(in_time) == 1) | ~now.eqNullSafe(F.lag(now).over(in_time))).where("__new")
    return starts.select(key, *[F.col(f"__row.{c}") for c in values], F.col(changed).alias("valid_from"), F.lead(changed).over(in_time).alias("valid_to"))


def build_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the versions of all order details as a table and return it."""
    history = value_history(read_table(spark, tables_dir, "order_detail_extracts"), "OrderDetailID", "ModifiedDate")
    name = unique_name("order_history")
    write_keyed(spark, name, history.repartition(DEFAULT_BUCKETS, "OrderDetailID"), run_dir(spark, "build_order_history"), ["OrderDetailID"], DEFAULT_BUCKETS)
    return keyed_rows(spark, name)


def change_from_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result's scores against those of the subject's first result in the same test that has them."""
    product = "healthcare_product_name"
    results = read_table(spark, tables_dir, "result_base").where("subject_code is not null and completed_at is not null")
    labels = read_table(spark, tables_dir, "outcome_labels").select(F.col("id").alias("outcome_id"), "description", product).distinct()
    outcomes = read_table(spark, tables_dir, "test_outcomes").where("value is not null and not isnan(value)")
    scores = outcomes.join(labels, ["outcome_id", product]).groupBy(F.col("assessment_test_id").alias("assessment_id"), product, "description").agg(F.max("value").alias("score"))
    scored = results.select("result_base_pk", "assessment_id", product, "test", "subject_code", "completed_at").join(scores, ["assessment_id", product])
    same = ["subject_code", product, "test", "description"]
    first = scored.groupBy(*same).agg(F.min_by("score", F.struct("completed_at", "result_base_pk")).alias("baseline"))
    return scored.join(first, same).select(
        "result_base_pk", "description", product, "test", "subject_code", "completed_at", "score", "baseline", (F.col("score") - F.col("baseline")).alias("change")
    )


def fetched_rows(rows: DataFrame, changed: str, run: str) -> DataFrame:
    """The rows that incremental runs fetch when each takes only what changed after the latest time offered to earlier runs."""
    earlier = Window.orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    # One row per run.
    marks = rows.groupBy(run).agg(F.max(changed).alias("latest")).select(run, F.max("latest").over(earlier).alias("__mark"))
    return rows.join(marks, run).where(F.col("__mark").isNull() | (F.col(changed) > F.col("__mark"))).drop("__mark")


def missed_changes(source: DataFrame, stored: DataFrame, key: str, changed: str) -> DataFrame:
    """Keys whose stored row is missing or older than the source's, with both times. Both hold one row per key."""
    both = source.select(key, F.col(changed).alias("source_modified")).join(stored.select(key, F.col(changed).alias("stored_modified")), key, "left")
    repair = F.when(F.col("stored_modified").isNull(), "missing").when(F.col("stored_modified") < F.col("source_modified"), "outdated")
    return both.select(key, repair.alias("repair"), "stored_modified", "source_modified").where("repair is not null")


def repair_table(spark: SparkSession, table: str, source: DataFrame, key: str, changed: str, root: str, now) -> DataFrame:
    """Merge what ``table`` missed of ``source`` into it and return what was repaired.

    Only the buckets that hold a repaired key are rewritten. The findings are
    stored first, so that a run cut off in between can be repeated.
    """
    findings = unique_name("repairs")
    write_table(spark, findings, missed_changes(source, keyed_rows(spark, table), key, changed), root)
    found = spark.table(findings)
    upsert_into(spark, source.join(found.select(key), key, "left_semi"), table, root, now, [key])
    return found


@dataclass(frozen=True)
class SubjectTables:
    """Stored tables that hold subjects' data, each in buckets of the column that is erased by."""

    answers: str  # by SCRNUM
    reports: str  # by SCREENING_NUMBER
    results: str  # by subject_code
    outcomes: str  # by assessment_test_id and healthcare_product_name


def _erase(spark: SparkSession, table: str, root: str, keys: list[str], gone: DataFrame) -> None:
    """Rewrite the buckets of ``table`` that hold any of the ``gone`` keys, without their rows."""
    touched = touched_buckets(spark, table, gone, keys)
    if touched:
        replace_buckets(spark, table, keyed_rows(spark, table, touched).join(gone, keys, "left_anti"), root, keys, touched)


def erase_subjects(spark: SparkSession, tables: SubjectTables, requests: DataFrame, root: str) -> DataFrame:
    """Erase the subjects of ``requests`` (``subject_code``) from every table and return a receipt for each.

    Outcomes go when all results they belong to are erased. The receipts are
    stored before anything is erased. Raises RuntimeError if a requested code
    is left in any table afterwards.
    """
    product = "healthcare_product_name"
    requests_name = unique_name("erasure_requests")
    # Stored first: the requests may come from the tables that are about to change.
    write_table(spark, requests_name, requests.where("subject_code is not null").select("subject_code").distinct(), root)
    requests = spark.table(requests_name)
    by_code = {"answer_rows": (tables.answers, "SCRNUM"), "report_rows": (tables.reports, "SCREENING_NUMBER"), "result_rows": (tables.results, "subject_code")}
    results = keyed_rows(spark, tables.results).select(F.col("assessment_id").alias("assessment_test_id"), product, "subject_code")
    asked = results.join(requests.withColumn("asked", F.lit(True)), "subject_code", "left")
    headers = asked.groupBy("assessment_test_id", product).agg(F.min(F.coalesce("asked", F.lit(False))).alias("all"))
    gone_name, receipts_name = unique_name("erased_assessments"), unique_name("erasure_receipts")
    write_table(spark, gone_name, headers.where("all").drop("all"), root)
    gone = spark.table(gone_name)

    outcomes = keyed_rows(spark, tables.outcomes).join(gone, ["assessment_test_id", product], "left_semi")
    per_assessment = outcomes.groupBy("assessment_test_id", product).agg(F.count("*").alias("n"))
    counts = [(requests, "outcome_rows", F.lit(0))]
    counts += [(keyed_rows(spark, t).select(F.col(c).alias("subject_code")).join(requests, "subject_code", "left_semi"), name, F.lit(1)) for name, (t, c) in by_code.items()]
    counts.append((results.distinct().join(per_assessment, ["assessment_test_id", product]), "outcome_rows", F.col("n")))
    names = [*by_code, "outcome_rows"]
    united = None
    for rows, own, n in counts:
        part = rows.select("subject_code", *[(n if name == own else F.lit(0)).cast("bigint").alias(name) for name in names])
        united = part if united is None else united.union(part)
    write_table(spark, receipts_name, united.groupBy("subject_code").agg(*[F.sum(name).alias(name) for name in names]), root)

    _erase(spark, tables.outcomes, root, ["assessment_test_id", product], gone)
    for table, column in by_code.values():
        gone = requests.select(F.col("subject_code").alias(column))
        _erase(spark, table, root, [column], gone)
        if keyed_rows(spark, table).join(gone, column, "left_semi").limit(1).count():
            raise RuntimeError(f"{table} still holds requested subjects")
    return spark.table(receipts_name)


BUILD_ORDER_HISTORY_SQL = """
WITH o AS (SELECT * FROM order_detail_extracts QUALIFY row_number() OVER (PARTITION BY OrderDetailID, ModifiedDate
             ORDER BY file_name DESC, OrderID DESC NULLS LAST, ProductID DESC NULLS LAST, OrderQty DESC NULLS LAST, UnitPrice DESC NULLS LAST,
                      UnitPriceDiscount DESC NULLS LAST, LineTotal DESC NULLS LAST, rowguid DESC NULLS LAST) = 1),
v AS (SELECT *, row(OrderID, ProductID, OrderQty, UnitPrice, UnitPriceDiscount, LineTotal, rowguid) AS r FROM o),
s AS (SELECT * FROM v WINDOW w AS (PARTITION BY OrderDetailID ORDER BY ModifiedDate)
      QUALIFY row_number() OVER w = 1 OR r IS DISTINCT FROM lag(r) OVER w)
SELECT OrderDetailID, OrderID, ProductID, OrderQty, UnitPrice, UnitPriceDiscount, LineTotal, rowguid, ModifiedDate AS valid_from,
       lead(ModifiedDate) OVER (PARTITION BY OrderDetailID ORDER BY ModifiedDate) AS valid_to FROM s
"""

CHANGE_FROM_BASELINE_SQL = """
WITH s AS (SELECT b.result_base_pk, l.description, b.healthcare_product_name, b.test, b.subject_code, b.completed_at, max(o.value) AS score
           FROM result_base b JOIN test_outcomes o ON o.assessment_test_id = b.assessment_id AND o.healthcare_product_name = b.healthcare_product_name
           JOIN outcome_labels l ON l.id = o.outcome_id AND l.healthcare_product_name = o.healthcare_product_name
           WHERE b.subject_code IS NOT NULL AND b.completed_at IS NOT NULL AND o.value IS NOT NULL AND NOT isnan(o.value) GROUP BY ALL),
f AS (SELECT *, first_value(score) OVER (PARTITION BY subject_code, healthcare_product_name, test, description ORDER BY completed_at, result_base_pk) AS baseline FROM s)
SELECT *, score - baseline AS change FROM f
"""
