"""Run one kestrel job from the command line.

    python -m kestrel list
    python -m kestrel <job> <data_dir> [--out PATH] [--show N] [--master URL]

``data_dir`` holds the source tables as ``<name>.parquet``. With ``--out`` the result is
written there as Parquet (the folder must not exist); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kestrel.jobs import commerce, layouts, listings, streams

MODULES = (commerce, listings, layouts, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and len(params) == 2:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; try 'list' ({len(jobs)} jobs)")

    from kestrel.session import build_session

    spark = build_session(args.master, f"kestrel-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
