"""Command line: run one warehouse job over a folder of tables and store the result.

    python -m emporia list
    python -m emporia run order_detail_fact --root /data/retail --out /data/facts/order_detail
    python -m emporia run traffic_channel_window --root /data/retail --out /serving/traffic --summary

``--summary`` appends to a serving table partitioned by ``cur_date``;
``--key`` merges into a keyed table (newest version wins per key);
otherwise the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from emporia.plans import moderation, profiles, sales, traffic, warehouse
from emporia.session import configure

MODULES = (warehouse, traffic, sales, profiles, moderation)


def jobs() -> dict:
    found = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="emporia")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True)
    run.add_argument("--summary", action="store_true")
    run.add_argument("--key", nargs="*")
    run.add_argument("--order", default="ts_ms")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(jobs()):
            print(name)
        return
    from pyspark.sql import SparkSession
    from emporia.sources.sinks import write_summary, write_upsert
    spark = configure(SparkSession.builder.appName(f"emporia-{args.job}").getOrCreate())
    df = jobs()[args.job](spark, args.root)
    if args.summary:
        write_summary(df, args.out)
    elif args.key:
        write_upsert(df, args.out, args.key, args.order)
    else:
        df.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
