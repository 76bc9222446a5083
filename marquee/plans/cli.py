"""Command line for the scheduled daily run and for loading a range of runs.

    python -m marquee.plans.cli daily --source RAW --warehouse WH --log LOG --staging STAGE --batch run_2024-03-01
    python -m marquee.plans.cli load-all --source RAW --warehouse WH --work WORK

``daily`` exits with status 1 when the load is rejected or the check verdict is FAILED
(after the check rows were appended to the log).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marquee.plans import refresh
from marquee.plans.rating_sums import BEFORE_FEED, RatingSums
from marquee.plans.warehouse import LoadRejected, Warehouse
from marquee.sources import tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="stage, transform, load and check one run")
    daily.add_argument("--source", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--log", required=True)
    daily.add_argument("--staging", required=True)
    daily.add_argument("--batch", required=True)
    daily.add_argument("--rating-sums", help="store of rating sums; only ratings of the feed that are new are then read")
    every = sub.add_parser("load-all", help="load every run of the catalogue in order")
    every.add_argument("--source", required=True)
    every.add_argument("--warehouse", required=True)
    every.add_argument("--work", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate()
    movies = tables.read_movies(spark, args.source)
    ratings = tables.read_ratings(spark, args.source)
    observations = tables.read_observations(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "daily":
        sums = None
        if args.rating_sums:
            sums = RatingSums(spark, args.rating_sums)
            if sums.until() is None:
                sums.add(ratings, BEFORE_FEED)
            ratings = tables.read_rating_feed(spark, args.source)
        try:
            result = refresh.daily_refresh(spark, movies, ratings, observations, args.batch, args.staging,
                                           warehouse, refresh.CheckLog(spark, args.log), rating_sums=sums)
        except (LoadRejected, refresh.ValidationFailed) as failure:
            print(failure, file=sys.stderr)
            return 1
        result.checks.results.show(truncate=False)
        return 0
    state, outcomes = refresh.load_runs(spark, movies, ratings, observations, tables.batch_ids(movies),
                                        args.work, warehouse)
    for batch, outcome in outcomes.items():
        print(f"{batch}: {outcome}")
    state.row_counts().show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
