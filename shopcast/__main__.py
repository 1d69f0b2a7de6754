"""Run one job from the command line and store its result as Parquet.

    python -m shopcast list
    python -m shopcast run training_snapshot /data/shop /data/out/training_snapshot

The session comes from the environment (for example `spark-submit`), so cluster settings,
including the shared `spark.checkpoint.dir`, are the deployment's own.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

JOB_MODULES = ("snapshots", "features", "evaluation", "quality", "reports", "models", "storage", "products")


def available_jobs() -> dict[str, Callable]:
    """Job name -> function of (spark, data_dir), for every `<name>_job` in shopcast.jobs."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"shopcast.jobs.{module_name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopcast", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each feed")
    run.add_argument("output", help="where to write the result (replaced if present)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m shopcast list`")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shopcast-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
