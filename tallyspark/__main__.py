"""Run one job from the command line.

    python -m tallyspark global_refund_report /data/raw --show 20
    python -m tallyspark daily_metrics /data/raw --out /data/reports/daily_metrics
    python -m tallyspark daily_scorecard /data/raw --set day=2026-02-27

``--out`` writes the result as Parquet (replacing that folder); otherwise the
first rows are shown. Under ``spark-submit`` the submitted session is used;
run directly, a local session with ``--cores`` cores is started.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from . import queries
from .session import local_session


def available_jobs() -> list[str]:
    jobs = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and params[:2] == ["spark", "source"] and not name.startswith("_"):
            jobs.append(name)
    return sorted(jobs)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tallyspark", description="Run one tallyspark job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source", help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as day, shop, target or keywords")
    args = parser.parse_args(argv)
    job = getattr(queries, args.job)
    chosen = dict(pair.partition("=")[::2] for pair in args.set)
    if unknown := chosen.keys() - list(inspect.signature(job).parameters)[2:]:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    if os.environ.get("PYSPARK_GATEWAY_PORT"):
        spark = SparkSession.builder.appName(f"tallyspark-{args.job}").getOrCreate()
    else:
        spark = local_session(args.cores, app_name=f"tallyspark-{args.job}")
    result = job(spark, args.source, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
