"""Run one job from the command line.

    python -m almanac <job> <tables_dir> [--output PATH] [--show N]

The result is shown (first N rows) or written as Parquet to a new folder; an
existing output folder is never replaced. ``python -m almanac --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from almanac.plans import audit, calendar, documents, extracts, profiles, publishing, staging, streams

JOBS = {
    "run_calendar": calendar.run_calendar,
    "run_args_validation": calendar.run_args_validation,
    "daily_extract": extracts.daily_extract,
    "weekly_extract": extracts.weekly_extract,
    "daily_extract_backfill": extracts.daily_extract_backfill,
    "weekly_extract_backfill": extracts.weekly_extract_backfill,
    "extract_request_gaps": extracts.extract_request_gaps,
    "first_row_per_day": extracts.first_row_per_day,
    "profile_columns": profiles.visits_profile,
    "table_definition": profiles.visits_table_definition,
    "batch_table_definitions": profiles.batch_table_definitions,
    "batch_schema_drift": profiles.batch_schema_drift,
    "publish_table": publishing.publish_table,
    "publish_rejections": publishing.publish_rejections,
    "extract_and_publish": publishing.extract_and_publish,
    "daily_publish_backfill": publishing.daily_publish_backfill,
    "programme_doc_scan": documents.programme_doc_scan,
    "programme_doc_rejects": documents.programme_doc_rejects,
    "staged_csv_load": staging.staged_csv_load,
    "staged_csv_rejects": staging.staged_csv_rejects,
    "staged_store_state": staging.staged_store_state,
    "staged_file_sync": streams.staged_file_sync,
    "staged_publish_stream": streams.staged_publish_stream,
    "daily_extract_stream": streams.daily_extract_stream,
    "load_log_audit": audit.load_log_audit,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m almanac", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use --list")
    session = spark or SparkSession.builder.appName(f"almanac {args.job}").getOrCreate()
    result = JOBS[args.job](session, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
