"""Run one study query by name and write its result as Parquet.

    python -m cohortspark QUERY ROOT OUT        (or spark-submit with this file)

``ROOT`` is the folder holding the dataset's Parquet tables and ``OUT`` a folder that
must not exist yet; the session comes from the environment (``spark-submit`` settings,
or a local session when run directly). ``python -m cohortspark --list`` names the queries.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cohortspark.plans.catalog import QUERIES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortspark", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("root", nargs="?", help="folder of the dataset's Parquet tables")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, (query, _) in sorted(QUERIES.items()):
            summary = " ".join((query.__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name}: {summary}")
        return 0
    if not (args.query and args.root and args.out):
        parser.error("QUERY, ROOT and OUT are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"cohortspark {args.query}").getOrCreate()
    QUERIES[args.query][0](spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
