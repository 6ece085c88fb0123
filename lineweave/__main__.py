"""Run one job from the command line and write its result as Parquet.

    python -m lineweave <job> <tables_dir> <output_dir> [--master local[8]]
    python -m lineweave --list
"""

from __future__ import annotations

import argparse
import inspect

from lineweave import jobs
from lineweave.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main() -> None:
    parser = argparse.ArgumentParser(prog="lineweave", description="Run a lineweave job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in found or not args.tables_dir or not args.output_dir:
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = build_session(f"lineweave-{args.job}", master=args.master)
    found[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
