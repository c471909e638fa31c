"""Command line: run the load and the fact refresh as one command, e.g. from ``spark-submit``.

    python -m quotemill load-and-refresh --landing /shared/landing/prices --staging /shared/tables/staging \\
        --fact /shared/tables/fact --work /shared/work/2019-04-03 --cutoff 2013-01-01 \\
        --run-ts "2019-04-03 00:00:00"

``--landing`` is a folder of CSV price files; ``--landing-tables`` instead names a folder holding the
``landing_files`` and ``landing_lines`` tables. ``--staging-base`` and ``--fact-base`` start new
tables from existing Parquet tables, read in place.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from quotemill.operators.aggregate import DEFAULT_CUTOFF
from quotemill.plans import fact as fact_jobs
from quotemill.plans import staging as staging_jobs
from quotemill.sources import csv_folder, landing
from quotemill.sources.tables import LANDING_FILES, LANDING_LINES, read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("load-and-refresh", "load", "refresh"):
        cmd = commands.add_parser(name)
        source = cmd.add_mutually_exclusive_group(required=name != "refresh")
        source.add_argument("--landing", help="folder of CSV price files")
        source.add_argument("--landing-tables", help="folder holding landing_files and landing_lines")
        cmd.add_argument("--folder", default=landing.DEFAULT_FOLDER, help="landing folder name to select")
        cmd.add_argument("--staging", required=True)
        cmd.add_argument("--staging-base")
        cmd.add_argument("--fact", required=name != "load")
        cmd.add_argument("--fact-base")
        cmd.add_argument("--work", required=True, help="folder for intermediate results and quarantine")
        cmd.add_argument("--cutoff", default=DEFAULT_CUTOFF.isoformat())
        cmd.add_argument("--run-ts", help="run time stamped on updated rows (default: now)")
        cmd.add_argument("--limit", type=int, help="read only the first N selected files")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quotemill {args.command}").getOrCreate()
    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now()
    staging = staging_jobs.staging_table(spark, args.staging, args.staging_base)
    if args.landing:
        files, lines = csv_folder.landing_from_folder(spark, args.landing, args.folder, args.work, args.limit)
    elif args.landing_tables:
        files = read_table(spark, args.landing_tables, LANDING_FILES)
        lines = read_table(spark, args.landing_tables, LANDING_LINES)
    if args.command == "load":
        staging_jobs.load_price_files(spark, files, lines, staging, args.work, run_ts, args.folder, args.limit)
        return
    fact = fact_jobs.fact_table(spark, args.fact, args.fact_base)
    if args.command == "refresh":
        fact_jobs.refresh_fact_table(staging, fact, args.cutoff, run_ts)
        return
    fact_jobs.load_and_refresh_run(
        spark, files, lines, staging, fact, args.work, run_ts, args.cutoff, args.folder, limit=args.limit
    )


if __name__ == "__main__":
    main()
