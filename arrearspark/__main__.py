"""Command line: run one job over a folder of staging sources.

    python -m arrearspark JOB DATA_DIR [--out PATH] [--master URL] [--sql FILE ...]

JOB is any job in :mod:`arrearspark.jobs` (for example ``run_full_refresh``
or ``mart_contact_priority``). Without ``--out`` the first rows are shown;
with it the result is written as Parquet. Jobs that build the warehouse run
the ``--sql`` files, in order, over the new build. ``validate_warehouse`` prints its
report and exits with status 1 when the gate fails.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from . import jobs
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arrearspark")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--sql", action="append", default=[], metavar="FILE")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job}")
    if args.sql and "sql_files" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} runs no SQL files")
    options = {"sql_files": args.sql} if args.sql else {}
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir, **options)
    if args.job == "validate_warehouse":
        checks = [r.asDict() for r in result.collect()]
        bundle = jobs.model_location(spark, args.data_dir)
        print(json.dumps({"checks": checks, "model_path": bundle}, indent=2, default=str))
        gate = next(c for c in checks if c["check_name"] == "gate")
        return 0 if gate["passed"] else 1
    if args.job == "run_full_refresh":
        stages = [r.asDict() for r in result.collect()]
        print(json.dumps(stages, indent=2))
        return 1 if any(stage["status"] == "failed" for stage in stages) else 0
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
