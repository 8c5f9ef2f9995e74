"""Run one job over a folder of layer tables and write its result as parquet.

    spark-submit strata/cli.py curate-answers --tables /lake/bronze --out /lake/transformed/answers

The session comes from ``spark-submit`` (cluster settings, ``spark.checkpoint.dir``);
``--local`` builds a local session instead.
"""

from __future__ import annotations

import argparse
import os
import sys


def jobs() -> dict:
    """Job names mapped to functions of (session, tables folder)."""
    from strata.plans import column_jobs, curation, quality_jobs, table_jobs

    return {
        "curate-answers": curation.curate_answers_job,
        "curate-forms": curation.curate_forms_job,
        "latest-study-list": table_jobs.latest_study_list,
        "latest-answers-per-study": table_jobs.latest_answers_per_study,
        "study-name-standards": table_jobs.study_name_standards,
        "current-event-documents": table_jobs.current_event_documents,
        "queue-events": table_jobs.queue_events,
        "current-marks": table_jobs.current_marks,
        "file-marks": table_jobs.file_marks,
        "new-source-files": table_jobs.new_source_files,
        "pattern-recall-results": table_jobs.pattern_recall_results,
        "scale-form-answers": table_jobs.scale_form_answers,
        "pump-rates": table_jobs.pump_rates,
        "file-load-dates": column_jobs.file_load_dates,
        "question-labels": column_jobs.question_labels,
        "raw-reconciliation": quality_jobs.raw_reconciliation_report,
        "answers-grain-check": quality_jobs.answers_grain_check,
        "lookup-census": quality_jobs.lookup_census,
        "form-column-statistics": quality_jobs.form_column_statistics,
        "answer-column-profile": quality_jobs.answer_column_profile,
    }


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    available = jobs()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (printed when omitted)")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    if args.local:
        from strata.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    # Run as a script (spark-submit strata/cli.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    raise SystemExit(main())
