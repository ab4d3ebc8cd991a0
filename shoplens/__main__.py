"""Run one shoplens job from the command line.

    python -m shoplens price_band_sales --tables s3a://bucket/warehouse --out s3a://bucket/out/pbs
    python -m shoplens --list

The job reads the tables stored under ``--tables`` (``{root}/{table}.parquet``) and its result is
written as Parquet to ``--out``, a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplens.plans import (backfill, crawl, daily, fields, ingest, marts, page_files, reports, similarity, topics,
                            warehouse_care)
from shoplens.streaming import queries as streams

MODULES = [marts, reports, fields, ingest, backfill, daily, page_files, crawl, warehouse_care, similarity, topics, streams]


def jobs() -> dict:
    """Every ``run_<job>(spark, root)`` function of the job modules, by job name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_") and callable(getattr(module, name)):
                found[name[len("run_"):]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--tables", help="folder holding {table}.parquet")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
