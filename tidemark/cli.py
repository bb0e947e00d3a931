"""Run one job from the command line.

    python -m tidemark <job> <tables_dir> [name=value ...] [--out PATH] [--show N]

``job`` is the name of a function in one of the job modules (for example
``series_hourly`` or ``maintenance_cycle``); ``name=value`` pairs are passed
as keyword arguments (numbers are converted). With ``--out`` the result is
written as Parquet, otherwise the first rows are printed. Under
``spark-submit`` the submitted session is used; otherwise a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import ingest, maintenance, metadata, quality, repair, requests, series, streams, trends, users
from tidemark.session import configure, local_session

MODULES = (ingest, quality, series, maintenance, repair, requests, streams, trends, users, metadata)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return None if text == "none" else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("args", nargs="*", help="keyword arguments as name=value")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ns = parser.parse_args(argv)
    kwargs = {}
    for pair in ns.args:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"expected name=value, got {pair}")
        kwargs[key] = _value(value)
    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None else local_session()
    result = find_job(ns.job)(spark, ns.tables_dir, **kwargs)
    if ns.out:
        result.write.mode("errorifexists").parquet(ns.out)
    else:
        result.show(ns.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
