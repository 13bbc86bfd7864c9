"""Run one query over a landed folder: ``python -m stridelake QUERY FOLDER [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse

from stridelake import catalog
from stridelake.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    parser.add_argument("query", choices=catalog.names())
    parser.add_argument("folder", help="folder holding the landed <table>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    args = parser.parse_args()
    spark = build_session(args.master, app=f"stridelake-{args.query}")
    result = catalog.get(args.query)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
