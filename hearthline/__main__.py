"""Run one query from the command line.

    python -m hearthline QUERY DATA_DIR [--out PATH] [--master URL] [--show N]

QUERY is any function of ``hearthline.jobs``; DATA_DIR holds one
``<table>.parquet`` per table.  With ``--out`` the result is written as
Parquet (the path must not exist); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from hearthline import jobs
from hearthline.session import build_session


def available() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hearthline", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available(), metavar="QUERY")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
