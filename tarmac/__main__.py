"""Command line: run the daily load for one day, or catch up on every landed day.

    python -m tarmac daily --root s3a://lake/airline --date 2024-04-15 [--layer all]
    python -m tarmac catch-up --root s3a://lake/airline [--through 2024-04-15]
"""

from __future__ import annotations

import argparse
import datetime as dt

from tarmac.plans import daily
from tarmac.session import session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description="Layered airline-operations load on Spark")
    commands = parser.add_subparsers(dest="command", required=True)
    one = commands.add_parser("daily", help="load one day through the named layer, or all layers")
    one.add_argument("--root", required=True, help="storage root holding bronze/, silver/, gold/ and audit/")
    one.add_argument("--date", required=True, type=dt.date.fromisoformat, help="load day, YYYY-MM-DD")
    one.add_argument("--layer", default="all", help="env_setup, cleaning, dq_checks, transform or all")
    one.add_argument("--incremental-gold", action="store_true", help="keep the other load days in the gold table")
    one.add_argument("--master", default=None)
    many = commands.add_parser("catch-up", help="load every landed day not loaded yet, in one pass per dataset")
    many.add_argument("--root", required=True)
    many.add_argument("--through", default=None, type=dt.date.fromisoformat)
    many.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = session("tarmac-" + args.command, args.master)
    if args.command == "daily":
        result = daily.daily_load(spark, args.root, args.date, args.layer, incremental_gold=args.incremental_gold)
        print(result)
    else:
        audit = daily.catch_up(spark, args.root, args.through).orderBy("table_name", "version")
        print(*audit.columns, sep="\t")
        for row in audit.toLocalIterator():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
