"""Run one report from the command line and write its result.

    python -m profspark numeric_summary /data/specimens-folder --out /data/out/numeric_summary
    python -m profspark --list

The result is written as Parquet (or CSV with ``--format csv``); with no
``--out`` the first rows are printed.  Reports that persist tables need
``spark.checkpoint.dir`` set to a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from profspark import reports


# Report functions whose report name differs from the function name.
RENAMED = {"feature_values_report": "feature_values"}


def available() -> dict:
    """Every report function: public, taking (spark, root) and perhaps a state folder."""
    out = {}
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != reports.__name__:
            continue
        if list(inspect.signature(fn).parameters) in (["spark", "root"], ["spark", "root", "state"]) and name != "specimens":
            out[RENAMED.get(name, name)] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m profspark", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data_folder", nargs="?", help="folder holding the specimen tables as Parquet")
    parser.add_argument("--out", help="output folder; prints the first rows when omitted")
    parser.add_argument("--state", help="folder in which an incremental or streaming report keeps its state between runs")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.report:
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in table or not args.data_folder:
        parser.error("give a known report name and a data folder")
    if args.state and "state" not in inspect.signature(table[args.report]).parameters:
        parser.error(f"{args.report} keeps no state")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"profspark-{args.report}").getOrCreate()
    df = table[args.report](spark, args.data_folder, **({"state": args.state} if args.state else {}))
    if args.out:
        writer = df.write.mode("error")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(40, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
