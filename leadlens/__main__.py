"""Run a leadlens job from the command line.

    python -m leadlens list
    python -m leadlens source_breakdown --tables /data/leads --as-of 2026-05-20
    python -m leadlens daily_lead_report --tables /data/leads --as-of 2026-05-20 --output /reports/latest
    python -m leadlens headline_kpis_backfill --tables /data/leads --output /out/backfill --format parquet

Without --output the result is shown; with it, the result is written there
(overwriting) in the chosen format. Jobs that publish by themselves
(daily_lead_report, write_report, report_backfill, report_snapshot_archive)
get --output as their own output folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from leadlens import config as C
from leadlens.functions.session import RECOMMENDED_CONF
from leadlens.plans import jobs, report_jobs
from leadlens.streaming import jobs as stream_jobs

MODULES = (jobs, report_jobs, stream_jobs)
HELPERS = {"raw_leads", "clean_leads", "current_leads", "flat_report"}
# Jobs whose own parameter names the folder they write to.
OUTPUT_PARAMETER = {
    "daily_lead_report": "output_dir",
    "write_report": "output_dir",
    "report_backfill": "output_dir",
    "report_snapshot_archive": "archive_dir",
    "lead_changes_merge": "output_dir",
    "test_record_quarantine": "output_dir",
}


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m leadlens", description="Run a lead-funnel job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--tables", help="folder holding the lead-funnel Parquet tables")
    parser.add_argument("--as-of", help="reporting day, YYYY-MM-DD, or 'today' in the reporting zone")
    parser.add_argument("--tz", help="reporting time zone")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a job name from 'list' and --tables")
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in accepted:
        if args.as_of == "today":
            kwargs["as_of"] = dt.datetime.now(ZoneInfo(args.tz or C.REPORT_ZONE)).date()
        else:
            kwargs["as_of"] = args.as_of
    if args.tz and "tz" in accepted:
        kwargs["tz"] = args.tz
    own_output = OUTPUT_PARAMETER.get(args.job)
    if args.output and own_output:
        kwargs[own_output] = args.output

    spark = SparkSession.builder.appName(f"leadlens-{args.job}").config(map=RECOMMENDED_CONF).getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.output and not own_output:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)
    elif not args.output:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
