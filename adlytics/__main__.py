"""Command-line runner: ``python -m adlytics JOB FOLDER OUTPUT``.

Runs one job over the tables in FOLDER and writes its result to OUTPUT as
Parquet (or shows it with ``--show``).  With ``spark-submit``, ship the package
with ``--py-files`` and pass the module's path.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from adlytics.plans import actions, ads, candy, loads, people, words
from adlytics.session import build_session
from adlytics.streaming import backfills

_MODULES: list[ModuleType] = [actions, ads, words, candy, people, loads, backfills]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, folder)`` runner, by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="adlytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="a Spark setting, e.g. spark.checkpoint.dir=hdfs:///shared/ckpt (repeatable)")
    args = parser.parse_args(argv)
    extra = {}
    for item in args.conf:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--conf needs KEY=VALUE, got {item!r}")
        extra[key] = value
    spark = build_session(f"adlytics-{args.job}", master=args.master, extra=extra)
    result = available[args.job](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        parser.error("give an output folder or --show N")
    return 0


if __name__ == "__main__":
    sys.exit(main())
