"""Jobs that trace rows which a pipeline step lost: missed events and dropped outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.documents import created_time, event_type_is, valid_documents
from strata.tables import read_table

#: Seconds from one extraction run to the next; runs start at multiples of it (UTC).
RUN_INTERVAL = 12 * 3600


def missed_writes(writes: DataFrame, interval: int = RUN_INTERVAL) -> DataFrame:
    """Ids of ``writes`` (``id``, ``created``, ``stored`` in epoch seconds) that no extraction run fetched.

    A write is offered to the first run after it was stored, which fetches it
    if it was created after the run's mark: the latest creation time offered to
    any earlier run. The marks follow from each run's own maximum, a table with
    one row per run, so the writes are never sorted. Returns the first write of
    each missed id with its run and that run's mark.
    """
    offered = writes.withColumn("run", F.ceil(F.col("stored") / interval) * interval)
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = offered.groupBy("run").agg(F.max("created").alias("latest")).select("run", F.max("latest").over(earlier).alias("mark"))
    fetched = F.col("mark").isNull() | (F.col("created") > F.col("mark"))
    first = F.min_by(F.struct("created", "stored", "run", "mark"), F.struct("stored", -F.unix_micros("created")))
    ids = offered.join(marks, "run").groupBy("id").agg(F.max(fetched).alias("fetched"), first.alias("w")).where("not fetched")
    return ids.select(
        "id",
        F.col("w.created").alias("created_dtc"),
        F.timestamp_seconds("w.stored").alias("stored_dtc"),
        F.timestamp_seconds("w.run").alias("run_dtc"),
        F.col("w.mark").alias("mark_dtc"),
    )


def audit_missed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move events that reached the store too late for every extraction run."""
    docs = valid_documents(read_table(spark, tables_dir, "hub_documents")).where(event_type_is("__doc", "AssessmentMoveCompleted"))
    writes = docs.select("id", created_time("__doc").alias("created"), F.col("_ts").alias("stored"))
    return missed_writes(writes.where("created is not null"))


def dropped_outcomes(outcomes: DataFrame, headers: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome rows that no result table shows, each with the first step that lost it.

    Result tables show the greatest value per assessment and label. The
    greatest values of an assessment are gathered by label, at most one for
    each label, and compared with every row of the assessment in one join.
    """
    product = "healthcare_product_name"
    headed = headers.select(F.col("assessment_id").alias("assessment_test_id"), product, F.lit(True).alias("headed")).distinct()
    described = labels.groupBy(F.col("id").alias("outcome_id"), product).agg(F.collect_set("description").alias("labels"))
    traced = outcomes.join(headed, ["assessment_test_id", product], "left").join(described, ["outcome_id", product], "left")
    place = ["assessment_test_id", product]
    greatest = traced.where("value is not null").select(*place, "value", F.explode("labels").alias("label")).groupBy(*place, "label").agg(F.max("value").alias("value"))
    tops = greatest.groupBy(*place).agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("tops"))

    def beaten(label: Column) -> Column:
        return F.col("tops")[label] > F.col("value")

    reason = (
        F.when(F.col("headed").isNull(), "no header")
        .when(F.col("labels").isNull(), "no label")
        .when(F.col("value").isNotNull() & F.forall("labels", beaten), "lower value")
    )
    found = traced.join(tops, place, "left").withColumn("reason", reason).where("reason is not null")
    return found.select("id", "assessment_test_id", "outcome_id", product, "value", "reason")


def explain_dropped_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dropped_outcomes(*(read_table(spark, tables_dir, t) for t in ("test_outcomes", "result_base", "outcome_labels")))


AUDIT_MISSED_EVENTS_SQL = """
WITH w AS (
  SELECT id, _ts, (_ts + 43199) // 43200 * 43200 AS run,
         try_cast(replace(replace(json_extract_string(body, '$.CreatedHumanTime'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS created
  FROM (SELECT * FROM hub_documents WHERE json_valid(body))
  WHERE json_extract_string(body, '$.EventTypeName') = 'AssessmentMoveCompleted'),
o AS (SELECT *, (SELECT max(created) FROM w e WHERE e.run < r.run) AS mark FROM (SELECT DISTINCT run FROM w WHERE created IS NOT NULL) r),
f AS (SELECT w.*, o.mark, mark IS NULL OR created > mark AS fetched,
             row_number() OVER (PARTITION BY id ORDER BY _ts, created DESC) AS n, bool_or(mark IS NULL OR created > mark) OVER (PARTITION BY id) AS any_fetched
      FROM w JOIN o USING (run) WHERE created IS NOT NULL)
SELECT id, created AS created_dtc, make_timestamp(_ts * 1000000) AS stored_dtc, make_timestamp(run * 1000000) AS run_dtc, mark AS mark_dtc
FROM f WHERE n = 1 AND NOT any_fetched
"""

EXPLAIN_DROPPED_OUTCOMES_SQL = """
WITH l AS (SELECT o.id, o.assessment_test_id AS a, o.healthcare_product_name AS p, o.value, d.description
           FROM test_outcomes o JOIN outcome_labels d ON o.outcome_id = d.id AND o.healthcare_product_name = d.healthcare_product_name),
r AS (SELECT id, assessment_test_id, outcome_id, healthcare_product_name, value,
        CASE WHEN NOT EXISTS (SELECT 1 FROM result_base b WHERE b.assessment_id = o.assessment_test_id
                              AND b.healthcare_product_name = o.healthcare_product_name) THEN 'no header'
             WHEN id NOT IN (SELECT id FROM l) THEN 'no label'
             WHEN id IN (SELECT id FROM (SELECT id, value < max(value) OVER (PARTITION BY a, p, description) AS lower FROM l)
                         GROUP BY id HAVING bool_and(lower)) THEN 'lower value' END AS reason
      FROM test_outcomes o)
SELECT * FROM r WHERE reason IS NOT NULL
"""
