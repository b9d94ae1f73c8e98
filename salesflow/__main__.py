"""Run one job from the command line.

    python -m salesflow <job> <tables_dir> [--out PATH] [--rows N]

Prints the first N rows of the job's result, or writes the whole result as
Parquet to PATH (a new folder) with --out. `python -m salesflow --list`
names every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salesflow.plans import jobs


def job_names() -> list[str]:
    """Public jobs of `salesflow.plans.jobs`: functions of (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if not name.startswith("_") and fn.__module__ == jobs.__name__:
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m salesflow", description="Run one salesflow job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of landed Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job from --list and a tables folder")
    spark = SparkSession.builder.appName(f"salesflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
