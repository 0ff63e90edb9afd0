"""Run a job from the command line.

    python -m quarry list
    python -m quarry run <job> <tables_dir> [--output PATH] [--show N] [--master local[8]]

``run`` writes the job's result as Parquet to ``--output`` when given, and
otherwise prints the first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.jobs import flowers, images, models, objects, records, streams, tickets
from quarry.session import build_session

MODULES = [flowers, images, models, objects, records, streams, tickets]


def job_registry() -> dict:
    """Every public job function taking (spark, tables_dir, ...), by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    jobs = job_registry()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m quarry list`", file=sys.stderr)
        return 2
    spark = build_session(master=args.master, app_name=f"quarry-{args.job}")
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
