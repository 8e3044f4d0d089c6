"""Command line: run one named job over a tables folder.

    python -m chatterlens JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder (the job fails if PATH already exists). ``python -m chatterlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chatterlens.plans import collection, dashboard, reports, scoring, streams, upkeep, words

MODULES = [collection, scoring, reports, words, streams, dashboard, upkeep]


def jobs() -> dict:
    """Every public function of the plan modules taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and "DataFrame" in str(returns):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chatterlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    from chatterlens.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
