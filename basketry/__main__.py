"""Command line: `python -m basketry <job> <extracts> <out> [--database NAME]`.

Jobs: clean (clean tables + quality report), refresh (clean, load, SQL analyses,
analytics; resumable), show <analysis> (print one analysis of the extracts).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry")
    sub = parser.add_subparsers(dest="job", required=True)
    clean = sub.add_parser("clean", help="write clean tables and the quality report")
    clean.add_argument("extracts")
    clean.add_argument("out")
    refresh = sub.add_parser("refresh", help="clean, load, run SQL analyses and analytics; resumable")
    refresh.add_argument("extracts")
    refresh.add_argument("out")
    refresh.add_argument("--database", default="shop")
    show = sub.add_parser("show", help="print one analysis, e.g. monthly_revenue")
    show.add_argument("analysis")
    show.add_argument("extracts")
    show.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    from basketry.plans import catalog, jobs
    if args.job == "clean":
        jobs.clean_raw_tables(spark, args.extracts, args.out).show(truncate=False)
    elif args.job == "refresh":
        jobs.end_to_end_refresh(spark, args.extracts, args.out, args.database).show(truncate=False)
    else:
        getattr(catalog, args.analysis)(spark, args.extracts).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
