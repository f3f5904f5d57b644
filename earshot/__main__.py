"""Run one job from the command line.

    python -m earshot <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N] [--tables PATH]

``data_dir`` holds the raw tables as Parquet. Without ``--out`` the first rows
are printed; with it the whole result is written there by Spark. Jobs that store
tables keep them under ``--tables``, where the next run replaces or extends them.
"""

from __future__ import annotations

import argparse
import inspect

from earshot.plans import jobs
from earshot.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m earshot", description="Run one listening-analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    parser.add_argument("--tables", help="folder that keeps the job's stored tables between runs")
    args = parser.parse_args()
    job = getattr(jobs, args.job)
    if args.tables and "tables" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores no tables")
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **({"tables": args.tables} if args.tables else {}))
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
