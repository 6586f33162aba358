"""Run one job from the command line.

    python -m sensorlake summary_report /data/folder --param start=2024-06-01 --param end=2024-08-31
    python -m sensorlake consolidate_device_histories /data/folder --param output_dir=/shared/history
    python -m sensorlake fill_linear /data/folder --output /shared/out/fill --format parquet
    python -m sensorlake --list

Without ``--output`` the first rows are shown; with it the result is written
(Parquet by default, or CSV with a header).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from sensorlake.plans import exports, history_reports, replies, server_points

MODULES = (history_reports, server_points, exports, replies)


def _value(text: str):
    """A parameter value: JSON literals (true, 3, 0.5, ["a"]) as such, anything else as text."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def jobs() -> dict:
    """Every job of the plans modules: public functions taking (spark, base_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="sensorlake", description="Run one sensorlake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    params = {}
    for item in args.param:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"parameter {item!r} is not KEY=VALUE")
        params[key] = _value(value)

    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    df = available[args.job](spark, args.data, **params)
    if args.output:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
