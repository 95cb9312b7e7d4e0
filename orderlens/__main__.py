"""Run one job from the command line.

    python -m orderlens payments_by_state /data/marketplace --output /results/payments_by_state
    spark-submit --py-files orderlens.zip orderlens/__main__.py payments_by_state /data/marketplace
    python -m orderlens --list

Without --output the first rows are shown; with it the result is written as
Parquet, replacing an earlier copy at that path.
"""

from __future__ import annotations

import argparse
import inspect

from orderlens import jobs


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description="Run an orderlens job over a dataset folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("dataset_dir", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return
    if args.job not in available():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.dataset_dir:
        parser.error("dataset_dir is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.dataset_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
