"""Command line: run one job over a folder of tables.

    python -m cartwise <job> <tables_folder> [--out PATH] [--format parquet|csv|json]
                       [--master local[*]] [--checkpoint-dir DIR] [--show N]

``<job>`` is any job of ``cartwise.plans`` (``python -m cartwise --list``).
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartwise.plans import (
    basket, churn, dimensions, engagement, explore, ingest, models, reports, streams,
)

JOB_MODULES = (engagement, explore, basket, churn, models, reports, dimensions, ingest, streams)


def available_jobs() -> dict:
    """Public functions of the plan modules that take exactly (spark, root)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if (name.startswith("_") or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")

    from pyspark.sql import SparkSession

    from cartwise.session import build_session

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
