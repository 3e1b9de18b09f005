"""Command line: build the warehouse, publish its dashboard, or run one job.

    spark-submit --py-files claimstar.zip claimstar/__main__.py build SOURCE_DIR TARGET
    python -m claimstar build SOURCE_DIR TARGET [--unique]
    python -m claimstar refresh DELIVERY_DIR TARGET DELIVERY
    python -m claimstar sql TARGET QUERY
    python -m claimstar compare EARLIER LATER TARGET
    python -m claimstar publish TARGET
    python -m claimstar run JOB SOURCE_DIR OUTPUT
    python -m claimstar stream REMITTANCE_DIR TARGET [--pattern GLOB] [--keep-running]
    python -m claimstar compact TARGET
    python -m claimstar jobs

The Spark session comes from the environment (``spark-submit`` settings or the
defaults of a local run). ``run`` writes the job's result as Parquet to OUTPUT,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from claimstar import jobs
from claimstar.plans import warehouse
from claimstar.plans.comparison import compare_stars
from claimstar.sources import read_sources
from claimstar.streaming import compact_remittance_totals, start_remittance_totals


def job_names() -> list[str]:
    """Every job of :mod:`claimstar.jobs`, by name."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimstar", description="Claims star schema jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="full refresh of the warehouse under TARGET")
    build.add_argument("source_dir")
    build.add_argument("target")
    build.add_argument("--unique", action="store_true", help="one facility and one patient row per key")
    refresh = commands.add_parser("refresh", help="add a delivery of new source rows to the star under TARGET")
    refresh.add_argument("delivery_dir")
    refresh.add_argument("target")
    refresh.add_argument("delivery", help="the delivery's name; one that was added before is not added again")
    sql = commands.add_parser("sql", help="show the result of a SQL query over the star under TARGET")
    sql.add_argument("target")
    sql.add_argument("query")
    publish = commands.add_parser("publish", help="write the dashboard reports of the star under TARGET")
    publish.add_argument("target")
    compare = commands.add_parser("compare", help="store under TARGET what the star under LATER changes against that under EARLIER")
    compare.add_argument("earlier")
    compare.add_argument("later")
    compare.add_argument("target")
    run = commands.add_parser("run", help="run one job and write its result as Parquet to OUTPUT")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir")
    run.add_argument("output")
    stream = commands.add_parser("stream", help="keep per-claim remittance totals under TARGET current")
    stream.add_argument("remittance_dir")
    stream.add_argument("target")
    stream.add_argument("--pattern", default="*.parquet", help="names of the remittance files to read")
    stream.add_argument("--keep-running", action="store_true", help="poll for new files instead of stopping")
    compact = commands.add_parser("compact", help="write the current streaming totals under TARGET as a base")
    compact.add_argument("target")
    commands.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = spark or SparkSession.builder.appName("claimstar").getOrCreate()
    if args.command == "build":
        built = warehouse.build_warehouse(spark, read_sources(spark, args.source_dir), args.target, unique=args.unique)
        built.tables.show(truncate=False)
        built.checks.show(truncate=False)
    elif args.command == "refresh":
        star = warehouse.refresh_warehouse(spark, read_sources(spark, args.delivery_dir), args.target, args.delivery)
        print(f"fact_claims: {star.fact_claims.count()} rows")
    elif args.command == "sql":
        warehouse.query_star(spark, args.target, args.query).show(truncate=False)
    elif args.command == "compare":
        stars = (warehouse.read_star(spark, folder) for folder in (args.earlier, args.later))
        compare_stars(spark, *stars, args.target).show(truncate=False)
    elif args.command == "publish":
        warehouse.publish_dashboard(spark, args.target).show(truncate=False)
    elif args.command == "stream":
        query = start_remittance_totals(
            spark, args.remittance_dir, args.target, file_pattern=args.pattern, available_now=not args.keep_running
        )
        query.awaitTermination()
    elif args.command == "compact":
        print(f"base covers batches up to {compact_remittance_totals(spark, args.target)}")
    else:
        getattr(jobs, args.job)(spark, args.source_dir).write.parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    return 0


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    sys.exit(main())
