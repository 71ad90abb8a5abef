"""Run one job from the command line and store its result as Parquet.

    python -m tillsight JOB TABLES OUTPUT [name=value ...]

JOB is a function of :mod:`tillsight.jobs`, TABLES the folder of the input
tables, OUTPUT a Parquet path that must not exist yet. Parameters are passed
as ``name=value``; id sets and search terms are separated by commas
(``store_ids=1,2,10``, ``stores=central,5``).
The session comes from ``spark-submit`` or the environment's defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tillsight import jobs

ID_SETS = {"store_ids", "seller_ids"}
TERMS = {"stores", "products", "categories"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise ValueError(f"expected name=value, got {pair!r}")
        if name in ID_SETS:
            params[name] = tuple(int(v) for v in value.split(",") if v.strip())
        elif name in TERMS:
            params[name] = tuple(v.strip() for v in value.split(",") if v.strip())
        else:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tillsight", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding {table}.parquet")
    parser.add_argument("output", help="Parquet path for the result (must not exist)")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillsight-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables, **parse_params(args.params))
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
