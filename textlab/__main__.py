"""Run one batch job from the command line.

    python -m textlab <job> <data_dir> [--show N] [--out PATH] [--master local[8]]

``<job>`` is any job of :mod:`textlab.plans` (``python -m textlab --list`` prints them).
The result is shown, or written as Parquet to ``--out`` (a new folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame

MODULES = ["posts", "titles", "features", "evaluation", "model", "votes", "exports", "similarity", "topics", "forecast"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        mod = importlib.import_module(f"textlab.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame and (fn.__doc__ or "").strip():
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m textlab", description="Run one textlab job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master when no session exists")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(f"{name:32s} {table[name].__doc__.strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from textlab.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("error").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
