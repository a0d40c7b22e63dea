"""Run one job from the command line.

    python -m tickerscope JOB DATA_FOLDER [--out PATH] [--show N] [--master URL]

``--out`` writes the result as Parquet (replacing PATH); otherwise the first
``--show`` rows are printed.  ``python -m tickerscope --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickerscope import jobs
from tickerscope.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data:
        parser.error("give a job from --list and a data folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
