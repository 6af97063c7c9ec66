"""Command-line entry point for the warehouse jobs.

    python -m starmart refresh  --sources <folder> --root <warehouse> [--gate [--allow-source-faults]] [--run-id ID] [--csv]
    python -m starmart report   --sources <folder> [--failed-only]
    python -m starmart dataset  --sources <folder> --name top_10_movies [--out <folder>]

``refresh`` rebuilds and publishes the warehouse (resuming ``--run-id`` if
given); ``report`` prints the quality report; ``dataset`` prints one dataset
or writes it as Parquet to ``--out``. Under ``spark-submit`` the session comes
from the submit configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starmart", description="Movie-rating warehouse jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild and publish the whole warehouse")
    r.add_argument("--sources", required=True, help="folder holding <source>.parquet")
    r.add_argument("--root", required=True, help="warehouse folder")
    r.add_argument("--gate", action="store_true", help="publish only if every quality check passes")
    r.add_argument("--allow-source-faults", action="store_true", help="let the gate block on faults of the build only")
    r.add_argument("--run-id", default=None, help="resume this run instead of starting a new one")
    r.add_argument("--csv", action="store_true", help="sources are <name>.csv files rather than Parquet")
    q = sub.add_parser("report", help="print the quality report")
    q.add_argument("--sources", required=True)
    q.add_argument("--failed-only", action="store_true")
    d = sub.add_parser("dataset", help="compute one dataset by name")
    d.add_argument("--sources", required=True)
    d.add_argument("--name", required=True)
    d.add_argument("--out", default=None, help="write Parquet here instead of printing")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate()
    from starmart.plans import jobs, queries
    from starmart.session import configure
    from starmart.sources.tables import load_csv_sources, load_sources
    from starmart.streaming import queries as streams

    configure(spark)
    if args.command == "refresh":
        try:
            src = load_csv_sources(spark, args.sources) if args.csv else load_sources(spark, args.sources)
            counts = jobs.refresh(spark, src, args.root, gate=args.gate, allow_source_faults=args.allow_source_faults, run_id=args.run_id)
        except jobs.QualityGateError as exc:
            print(exc, file=sys.stderr)
            return 2
        counts.show(len(jobs.WAREHOUSE_TABLES), truncate=False)
        return 0
    if args.command == "report":
        report = queries.quality_report(spark, args.sources)
        if args.failed_only:
            report = report.where("NOT passed")
        report.show(1000, truncate=False)
        return 0
    fn = getattr(queries, args.name, None) or getattr(streams, args.name, None)
    if fn is None or args.name.startswith("_"):
        print(f"unknown dataset {args.name}", file=sys.stderr)
        return 2
    df = fn(spark, args.sources)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0
