"""Run one job over a data folder and write its result.

    python -m zaiko JOB TABLES_DIR OUT_DIR [--master local[*]]
    python -m zaiko write-NAME TABLES_DIR OUT_DIR
    python -m zaiko VIEW TABLES_DIR OUT_DIR --saved SAVED_DIR

A plain job writes its rows as Parquet. ``write-…`` jobs write whole folders: clean
tables, comparisons, reports, a history. With ``--saved`` a view is served from a
comparison that ``write-saved-comparison`` left, without reading the counts again.
"""

from __future__ import annotations

import argparse

from zaiko.operators.saved import SavedComparison
from zaiko.plans import backfill, catalog, comparison, ingest, views
from zaiko.session import build_session

# Jobs that write a folder themselves: functions of (spark, tables_dir, out_dir).
WRITERS = {
    "write-table-ingest": ingest.run_table_ingest,
    "write-workbook-ingest": ingest.run_workbook_ingest,
    "write-store-comparison": comparison.run_store_comparison,
    "write-workbook-comparison": comparison.run_workbook_comparison,
    "write-saved-comparison": comparison.save_comparison,
    "write-filtered-report": views.export_filtered_report,
    "write-requested-reports": views.write_requested_reports,
    "write-report-workbooks": views.write_report_workbooks,
    "write-history": backfill.save_backfill,
}
VIEWS = catalog.jobs_of("zaiko.plans.views")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zaiko", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*catalog.JOB_MODULES, *WRITERS]), metavar="JOB")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--saved", default=None, help="folder of a saved comparison to serve a view from")
    args = parser.parse_args(arguments)
    if args.saved and args.job not in VIEWS:
        parser.error(f"{args.job} is no view of the comparison")
    spark = build_session(args.master)
    if args.job in WRITERS:
        WRITERS[args.job](spark, args.tables_dir, args.out_dir)
        return
    job, saved = catalog.job(args.job), args.saved and SavedComparison(spark, args.saved)
    if saved and args.job in ("requested_reports", "report_workbooks"):
        rows = job(spark, args.tables_dir, saved)
    else:
        rows = job(spark, saved or args.tables_dir)
    rows.write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
