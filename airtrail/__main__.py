"""Command-line entry: `spark-submit airtrail/__main__.py <job> ...` or `python -m airtrail <job> ...`.

Each job raises on failure, so the process exits non-zero and a scheduler
never runs the next step on missing input.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="airtrail", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("import", help="import landed lines as one batch of the readings table")
    s.add_argument("input"), s.add_argument("table"), s.add_argument("batch_id")
    s.add_argument("num_files", type=int)
    s.add_argument("--quarantine"), s.add_argument("--format", default="parquet",
                                                   choices=["parquet", "text"])

    s = sub.add_parser("bulk-load", help="append the cells of landed lines to the cell store")
    s.add_argument("input"), s.add_argument("store"), s.add_argument("version", type=int)
    s.add_argument("num_files", type=int), s.add_argument("--quarantine")

    s = sub.add_parser("report", help="cell store -> kept hourly text -> rolling report text")
    s.add_argument("store"), s.add_argument("hourly_dir"), s.add_argument("report_dir")

    s = sub.add_parser("hourly", help="hourly ozone means of the cell store as kept text")
    s.add_argument("store"), s.add_argument("hourly_dir")

    s = sub.add_parser("rolling", help="rolling report text from kept hourly text alone")
    s.add_argument("hourly_dir"), s.add_argument("report_dir")

    s = sub.add_parser("lines-report", help="import landed lines, then hourly and report text")
    s.add_argument("input"), s.add_argument("table"), s.add_argument("batch_id")
    s.add_argument("num_files", type=int), s.add_argument("hourly_dir"), s.add_argument("report_dir")
    s.add_argument("--quarantine")

    s = sub.add_parser("export-wide", help="cell store as sorted wide readings")
    s.add_argument("store"), s.add_argument("output"), s.add_argument("num_files", type=int)

    s = sub.add_parser("upsert", help="merge landed lines into a current-readings table")
    s.add_argument("input"), s.add_argument("table")
    s.add_argument("--num-files", type=int, default=8)

    s = sub.add_parser("correct-store", help="append corrected values and flags to the cell store")
    s.add_argument("input"), s.add_argument("store")

    s = sub.add_parser("retire-store", help="cell store and landed lines as one history of readings")
    s.add_argument("input"), s.add_argument("store"), s.add_argument("history"), s.add_argument("quarantine")
    s.add_argument("num_files", type=int)

    s = sub.add_parser("keep-state", help="keep hourly and report tables for later refreshes")
    s.add_argument("table"), s.add_argument("hourly_out"), s.add_argument("report_out")

    s = sub.add_parser("refresh", help="merge a new batch into kept hourly and report tables")
    s.add_argument("table"), s.add_argument("batch_id"), s.add_argument("hourly_in")
    s.add_argument("report_in"), s.add_argument("hourly_out"), s.add_argument("report_out")
    s.add_argument("--report-text")

    s = sub.add_parser("resume", help="import files without a finished run and log the runs")
    s.add_argument("input"), s.add_argument("import_log"), s.add_argument("table")
    s.add_argument("run_log"), s.add_argument("batch_id"), s.add_argument("num_files", type=int)
    s.add_argument("--quarantine")
    return p


def main(argv: list[str] | None = None) -> None:
    from airtrail.plans import imports as I
    from airtrail.plans import jobs as J
    from airtrail.plans import revisions as R

    a = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"airtrail-{a.job}").getOrCreate()
    if a.job == "import":
        I.import_reading_files(spark, a.input, a.table, a.batch_id, a.num_files, a.quarantine,
                               a.format)
    elif a.job == "bulk-load":
        I.bulk_load_cells(spark, a.input, a.store, a.version, a.num_files, a.quarantine)
    elif a.job == "report":
        J.rolling_report_job(spark, a.store, a.hourly_dir, a.report_dir)
    elif a.job == "hourly":
        J.hourly_job(spark, a.store, a.hourly_dir)
    elif a.job == "rolling":
        J.rolling_stage(spark, a.hourly_dir, a.report_dir)
    elif a.job == "lines-report":
        J.lines_report_job(spark, a.input, a.table, a.batch_id, a.num_files, a.hourly_dir,
                           a.report_dir, a.quarantine)
    elif a.job == "export-wide":
        J.export_wide_table(spark, a.store, a.output, a.num_files)
    elif a.job == "upsert":
        I.upsert_readings(spark, a.input, a.table, a.num_files)
    elif a.job == "correct-store":
        R.apply_corrections(spark, a.input, a.store)
    elif a.job == "retire-store":
        R.retire_store(spark, a.input, a.store, a.history, a.quarantine, a.num_files)
    elif a.job == "keep-state":
        J.keep_report_state(spark, a.table, a.hourly_out, a.report_out)
    elif a.job == "refresh":
        J.refresh_outputs(spark, a.table, a.batch_id, a.hourly_in, a.report_in, a.hourly_out,
                          a.report_out, a.report_text)
    elif a.job == "resume":
        J.resume_import(spark, a.input, a.import_log, a.table, a.run_log, a.batch_id, a.num_files,
                        a.quarantine)


if __name__ == "__main__":
    main(sys.argv[1:])
