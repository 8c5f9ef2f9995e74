"""SQL access to the library's rules.

The file-name load-date rule is registered as a SQL function defined by a SQL
expression, so queries that call it stay inside the JVM: no Python worker is
started and the call is inlined into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL body of the load-date rule, the same as strata.functions.dates.filename_load_date.
FILENAME_LOAD_DATE_SQL_BODY = (
    "CASE WHEN name IS NULL THEN NULL "
    "WHEN replace(name, ' ', '') RLIKE '[-._]' "
    "THEN regexp_extract(replace(name, ' ', ''), '(?:^|[-._])(20[^-._]{5,})', 1) "
    "ELSE '' END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``get_filename_load_date(name)`` as a temporary SQL function."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_filename_load_date(name STRING) "
        f"RETURNS STRING RETURN {FILENAME_LOAD_DATE_SQL_BODY}"
    )
