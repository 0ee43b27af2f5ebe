"""Run a named job from the command line.

    python -m salarium JOB DATA_DIR [--out PATH] [--show N]
    spark-submit salarium/__main__.py JOB DATA_DIR --out PATH

The job reads the source tables in DATA_DIR.  With ``--out`` its result is
written there as Parquet (replacing what was there); otherwise the first
``--show`` rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salarium import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salarium", description="Run a salary analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. salary_summary")
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(job_names())}")
    from salarium.session import build_session

    spark = build_session(f"salarium-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
