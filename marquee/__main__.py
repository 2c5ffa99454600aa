"""Command line: run the whole job, or one report, on a folder of tables.

    spark-submit --py-files marquee.zip -m marquee run TABLES OUT
    spark-submit --py-files marquee.zip -m marquee report NAME TABLES OUT

``run`` loads ``movie_lines`` and ``rating_feed`` from ``TABLES``, counts
them, writes the three leaderboards and the two CSV exports below ``OUT``
and prints the load counts. ``report`` writes one report (a function of
``marquee.jobs``) as Parquet to ``OUT``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marquee import jobs
from marquee.plans.pipeline import full_analysis_run
from marquee.sources.tables import load_tables


def _reports() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="load, count, build the leaderboards and save the exports")
    run.add_argument("tables")
    run.add_argument("out")
    one = commands.add_parser("report", help="write one report as Parquet")
    one.add_argument("name", choices=_reports())
    one.add_argument("tables")
    one.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee {args.command}").getOrCreate()
    if args.command == "run":
        t = load_tables(spark, args.tables)
        full_analysis_run(t.movie_lines, t.rating_feed, args.out).show()
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
