"""Run one job from the command line (or with spark-submit).

    python -m dwellkit sightings.visits_backfill /data/zoo --out /data/out/visits
    spark-submit --master yarn dwellkit/__main__.py reports.visit_count_by_zone /data/zoo

    python -m dwellkit reports.visit_count_for_zone /data/zoo --set zone=5 --set start="2026-05-01 00:00:00"

The job is named as ``<module>.<function>`` of ``dwellkit.plans`` (for
example ``streams.visits_stream``). Its result is written as Parquet to
``--out`` or, without it, a few rows and the row count are printed;
``--explain`` prints the formatted physical plan instead. The session comes
from spark-submit's settings; the time zone is pinned to UTC.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

MODULES = ("captures", "feed", "sightings", "reports", "visits", "messages", "streams", "store")


def resolve(name: str):
    """The job function named ``<module>.<function>``; exits on unknown names."""
    module, _, function = name.partition(".")
    if module not in MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module in {', '.join(MODULES)}")
    job = getattr(importlib.import_module(f"dwellkit.plans.{module}"), function, None)
    if not callable(job) or getattr(job, "__module__", None) != f"dwellkit.plans.{module}":
        raise SystemExit(f"unknown job {name!r}")
    return job


def argument(text: str) -> tuple[str, str | int]:
    """A job argument written as ``name=value``; whole numbers become integers."""
    name, equals, value = text.partition("=")
    if not equals or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, int(value) if value.removeprefix("-").isdecimal() else value


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run one job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m dwellkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. sightings.visits_backfill")
    parser.add_argument("tables_dir", help="directory holding <table>.parquet")
    parser.add_argument("--set", action="append", default=[], type=argument, metavar="NAME=VALUE",
                        help="an argument of the job, such as zone=5; may be repeated")
    parser.add_argument("--out", help="write the result as Parquet here (a path that does not exist yet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan and stop")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"dwellkit {args.job}").config(
        "spark.sql.session.timeZone", "UTC").getOrCreate()
    result = job(spark, args.tables_dir, **dict(args.set))
    if args.explain:
        result.explain("formatted")
        return 0
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
