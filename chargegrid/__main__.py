"""Command line: run one published query and write or show its rows.

    python -m chargegrid list
    python -m chargegrid monthly_supply /data/feeds --out /data/out/monthly_supply
    python -m chargegrid fct_mismatch /data/feeds --show 20
    python -m chargegrid rebuild_with_assumptions /data/feeds --assume monthly_distance_km=950
"""

from __future__ import annotations

import argparse
import inspect
from decimal import Decimal, InvalidOperation

from chargegrid import jobs
from chargegrid.config import ASSUMPTION_TYPES, Assumptions


def published_queries() -> dict:
    """Every ``(spark, data_dir)`` job of ``chargegrid.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def assumption(text: str) -> tuple[str, Decimal]:
    """``name=value`` of one demand assumption."""
    name, _, value = text.partition("=")
    try:
        number = Decimal(value)
    except InvalidOperation:
        number = None
    if name not in ASSUMPTION_TYPES or number is None or not number.is_finite():
        raise argparse.ArgumentTypeError(f"{text!r}: give NAME=NUMBER with a name of {', '.join(ASSUMPTION_TYPES)}")
    return name, number


def main(argv=None) -> None:
    queries = published_queries()
    p = argparse.ArgumentParser(prog="chargegrid")
    p.add_argument("query", help="query name, or 'list'")
    p.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet feeds")
    p.add_argument("--out", help="write the rows as Parquet here (a new folder)")
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    p.add_argument("--local", default=None, help="run on local[N] instead of the configured master")
    p.add_argument(
        "--assume",
        action="append",
        type=assumption,
        metavar="NAME=NUMBER",
        help="set a demand assumption (rebuild_with_assumptions); others keep their baseline",
    )
    args = p.parse_args(argv)
    if args.query == "list":
        for name in sorted(queries):
            print(f"{name}: {(queries[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in queries or not args.data_dir:
        p.error("give a known query and a data folder (see 'list')")
    options = {"assumptions": Assumptions(**dict(args.assume))} if args.assume else {}
    if not set(options) <= set(inspect.signature(queries[args.query]).parameters):
        p.error(f"{args.query} takes no assumptions")
    from pyspark.sql import SparkSession

    if args.local:
        from chargegrid.session import local_session

        spark = local_session(cores=args.local)
    else:
        spark = SparkSession.builder.appName(f"chargegrid-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.data_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
