"""Command line: run one job over a folder of tables and write its result.

    python -m encore list
    python -m encore next_three_songs /data/listening --output /data/out/next3
    python -m encore song_bias /data/listening --show 20

The session comes from ``spark-submit`` or, when run directly, from
:func:`encore.session.build_session`; set ``spark.checkpoint.dir`` to a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.plans import batch, discover, messages, recommend, streams
from encore.session import build_session

_SKIP = {"ingest", "decode_split", "publish", "encode_events", "table_source"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules that takes ``(spark, tables_dir)``."""
    found = {}
    for module in (batch, discover, messages, recommend, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(app_name=f"encore-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())


__all__ = ["jobs", "main"]
