"""Command line: run one report or job over a folder of tables.

    python -m pluvio incremental_missing_metrics /data/lake --output /data/out/metrics
    python -m pluvio daily_lake_runs /data/landing --lake s3a://bucket/wx
    python -m pluvio --list

With ``--lake``, the daily job keeps its tables there between calls: each call ingests the
fetch runs that are new in the folder, and nothing twice.
Without ``--output`` the first rows are printed.  Set ``spark.checkpoint.dir``
(``--conf spark.checkpoint.dir=...``) to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pluvio import queries
from pluvio.plans.daily import run_days
from pluvio.session import build_session
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_pages


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pluvio", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="report or job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--lake", help="folder in which daily_lake_runs keeps its tables between calls")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the available reports and jobs")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.query:
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in jobs or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir; see --list")
    if args.lake and args.query != "daily_lake_runs":
        parser.error("only daily_lake_runs keeps a lake")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    if args.lake:
        lake = Lake(spark, args.lake, args.data_dir)
        run_days(lake, read_pages(spark, args.data_dir))
        result = lake.read("daily_runs")
    else:
        result = jobs[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
