"""Command line: run one named job over a folder of input tables.

    python -m salesight top_selling /data/landed
    python -m salesight monthly_volume /data/landed --out /data/reports/monthly_volume
    python -m salesight --list

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing that folder). Spark settings come from the usual places
(``spark-submit --conf``, ``spark-defaults.conf``); jobs that store data need
``spark.checkpoint.dir`` to name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesight import queries
from salesight.session import build_session


def jobs() -> dict:
    """Public functions of :mod:`salesight.queries` that take (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesight", description="Run a salesight job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"give a job name and a folder; jobs: {', '.join(sorted(available))}")
    spark = build_session()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
