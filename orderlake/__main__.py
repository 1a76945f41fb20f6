"""Run one job from the command line: ``python -m orderlake <job> <table folder> [--rows N]``.

The job's result is shown on the console; jobs that publish tables write them
under the session's checkpoint folder. ``python -m orderlake --list`` names
the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description="Run one orderlake job.")
    parser.add_argument("job", nargs="?", help="job name, for example gold_daily_revenue")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
