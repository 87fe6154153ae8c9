"""Command line: run the warehouse jobs and reports with spark-submit or python -m.

    python -m cadenza build   SOURCES WAREHOUSE            land, append raw deliveries, load silver, rebuild star
    python -m cadenza load    SOURCES WAREHOUSE            append raw deliveries, load silver, refresh touched days
    python -m cadenza follow  SOURCES WAREHOUSE            take in what came since the last call: plays, switches, erasures
    python -m cadenza refresh WAREHOUSE START END          replace the fact rows of [START, END)
    python -m cadenza purge   SOURCES WAREHOUSE            erase the plays named in purge_requests
    python -m cadenza report  WAREHOUSE NAME [OUTPUT]      run a named report over the stored tables, show it or write it

SOURCES is a folder of ``<table>.parquet`` operational tables; WAREHOUSE a
folder on storage shared by all executors.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cadenza.plans import queries as q
from cadenza.plans import warehouse as W
from cadenza.session import apply_recommended
from cadenza.sources.readers import Sources
from cadenza.sources.store import Store
from cadenza.streaming import continuous


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build")
    build.add_argument("sources")
    build.add_argument("warehouse")
    load = sub.add_parser("load")
    load.add_argument("sources")
    load.add_argument("warehouse")
    follow = sub.add_parser("follow")
    follow.add_argument("sources")
    follow.add_argument("warehouse")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("warehouse")
    refresh.add_argument("start")
    refresh.add_argument("end")
    purge = sub.add_parser("purge")
    purge.add_argument("sources")
    purge.add_argument("warehouse")
    report = sub.add_parser("report")
    report.add_argument("warehouse")
    report.add_argument("name")
    report.add_argument("output", nargs="?")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cadenza-{args.command}").getOrCreate()
    apply_recommended(spark)
    if args.command == "build":
        q.full_build(Store(spark, args.warehouse), Sources(spark, args.sources))
    elif args.command == "load":
        W.daily_load(Store(spark, args.warehouse), Sources(spark, args.sources).raw_deliveries)
    elif args.command == "follow":
        continuous.follow(Store(spark, args.warehouse, continuous.TABLES), args.sources)
    elif args.command == "refresh":
        W.refresh_window(Store(spark, args.warehouse), args.start, args.end)
    elif args.command == "purge":
        sources = Sources(spark, args.sources)
        counts = W.purge_events(Store(spark, args.warehouse), W.purge_ids(sources.purge_requests))
        for layer, (before, after) in counts.items():
            print(f"{layer}: {before} -> {after}")
    elif args.command == "report":
        runner = getattr(q, args.name, None)
        if runner is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        df = runner(spark, args.warehouse)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
