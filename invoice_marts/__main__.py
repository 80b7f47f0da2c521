"""Command line: run one job over a data folder.

    python -m invoice_marts JOB DATA_FOLDER [--show N | --output PATH]

With ``--show`` the first N rows are printed as JSON lines; with ``--output`` the whole
result is written as Parquet to a new folder. ``python -m invoice_marts --list`` names the
jobs. Runs under ``spark-submit`` as well, using its session settings.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from invoice_marts import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m invoice_marts", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    out = parser.add_mutually_exclusive_group()
    out.add_argument("--show", type=int, default=20, help="print the first N rows (default 20)")
    out.add_argument("--output", help="write the whole result as Parquet to this new folder")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if not args.job or not args.data_folder:
        parser.error("JOB and DATA_FOLDER are required")
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"invoice_marts {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(json.dumps({"job": args.job, "output": args.output}))
    else:
        for row in result.limit(args.show).collect():
            print(json.dumps(row.asDict(recursive=True), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
