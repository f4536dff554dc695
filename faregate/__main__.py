"""Command line: load source files, run the daily job or a backfill, mend the warehouse, and write reports.

    python -m faregate load     --files DIR --tables DIR [--whole-files]
    python -m faregate daily    --tables DIR --warehouse DIR --date 2025-01-01 [--task trips]
    python -m faregate backfill --tables DIR --warehouse DIR --first 2025-01-01 --last 2025-01-31
    python -m faregate validate --warehouse DIR --since 2025-01-01 [--task validate_weather]
    python -m faregate validate --warehouse DIR --new-loads
    python -m faregate refresh  --tables DIR --warehouse DIR --first 2025-01-01 --last 2025-01-31
    python -m faregate release  --warehouse DIR --waive T2
    python -m faregate report   --tables DIR --name daily_zone_pickups --out DIR [--format parquet]
    python -m faregate reports  --tables DIR --out DIR [--names daily_zone_pickups permit_events]

The session comes from ``spark-submit`` when run on a cluster (its
``spark.checkpoint.dir`` must name a shared folder); run directly, a local
session is started.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from faregate.plans import daily, landing, new_loads, refresh, release, reports, source_files, validation
from faregate.plans.warehouse import Warehouse, read_raw_trips, read_raw_weather, read_raw_zones
from faregate.session import local_session
from faregate.sources import landed

def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faregate")
    sub = parser.add_subparsers(dest="command", required=True)
    f = sub.add_parser("load", help="load a folder of downloaded source files into new landing tables")
    f.add_argument("--files", required=True)
    f.add_argument("--tables", required=True)
    f.add_argument("--whole-files", action="store_true", help="each JSON file is one document, on however many lines")
    d = sub.add_parser("daily", help="load, validate and quarantine one date")
    d.add_argument("--tables", required=True)
    d.add_argument("--warehouse", required=True)
    d.add_argument("--date", required=True)
    d.add_argument("--task", default=None)
    b = sub.add_parser("backfill", help="the daily job over a date range, resumable")
    b.add_argument("--tables", required=True)
    b.add_argument("--warehouse", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)
    b.add_argument("--chunk-days", type=int, default=daily.DEFAULT_CHUNK_DAYS)
    v = sub.add_parser("validate", help="validate tables already loaded, from a date on, and append the failures to quarantine")
    v.add_argument("--warehouse", required=True)
    which = v.add_mutually_exclusive_group(required=True)
    which.add_argument("--since")
    which.add_argument("--new-loads", action="store_true", help="only trip loads that no run with this option has checked")
    v.add_argument("--task", default=None, choices=validation.SINCE_TASKS)
    c = sub.add_parser("refresh", help="reload the days whose source rows changed")
    c.add_argument("--tables", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--first", required=True)
    c.add_argument("--last", required=True)
    q = sub.add_parser("release", help="move trips that fail only waived rules out of quarantine")
    q.add_argument("--warehouse", required=True)
    q.add_argument("--waive", required=True, nargs="+")
    e = sub.add_parser("reports", help="write several reports as CSV to a new folder")
    e.add_argument("--tables", required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--names", nargs="+", default=reports.DEFAULT_REPORTS)
    r = sub.add_parser("report", help="compute one report and write it to a new folder")
    r.add_argument("--tables", required=True)
    r.add_argument("--name", required=True, choices=sorted(reports.REPORTS))
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="parquet", choices=landing.EXPORT_FORMATS)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = _session()
    if args.command == "report":
        landing.export_table(reports.REPORTS[args.name](spark, args.tables), args.out, args.format)
        return
    if args.command == "reports":
        reports.export_reports(spark, args.tables, args.out, args.names).show(truncate=False)
        return
    if args.command == "load":
        source_files.load_source_folder(spark, args.files, args.tables, args.whole_files).show(truncate=False)
        return
    wh = Warehouse(args.warehouse)
    if args.command == "release":
        print(f"released {release.release_trips(spark, wh, args.waive).count()} trips")
        return
    if args.command == "refresh":
        refresh.refresh_days(spark, landed.yellow_trips(spark, args.tables), wh.raw_trips, args.first, args.last).show(1000, truncate=False)
        return
    if args.command == "validate" and args.new_loads:
        print(f"checked {new_loads.validate_new_loads(spark, read_raw_trips(spark, wh.raw_trips), wh)} loads")
        return
    if args.command == "validate":
        raw = (read_raw_trips(spark, wh.raw_trips), read_raw_weather(spark, wh.raw_weather), read_raw_zones(spark, wh.raw_zones))
        print(validation.validate_raw_since(*raw, wh.quarantine, args.since, args.task))
        return
    sources = (
        landed.yellow_trips(spark, args.tables),
        landed.weather_docs(spark, args.tables),
        landed.taxi_zones(spark, args.tables),
    )
    if args.command == "daily":
        print(daily.daily_run(spark, wh, *sources, args.date, args.task))
    else:
        print(daily.backfill(spark, wh, *sources, args.first, args.last, chunk_days=args.chunk_days))


if __name__ == "__main__":
    main()
