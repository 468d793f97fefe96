"""Command line: run the daily build or any ready-made job.

    python -m playledger daily --data DIR --root WAREHOUSE [--force]
    python -m playledger run NAME --data DIR --out PATH
    python -m playledger list

On a cluster, ship the package with ``spark-submit --py-files playledger.zip`` and
submit ``playledger/__main__.py`` with the same arguments.

``--data`` is the folder holding listen_events, song_records, landed_files and
songplay_history as Parquet.  ``run`` writes the job's result to ``--out`` as
Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from playledger import jobs
from playledger.plans import daily
from playledger.sources import tables


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playledger")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="reuse or build the star schema, then publish the report")
    d.add_argument("--data", required=True)
    d.add_argument("--root", required=True)
    d.add_argument("--force", action="store_true")
    r = sub.add_parser("run", help="run one job and save its result as Parquet")
    r.add_argument("name", choices=sorted(available_jobs()))
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0

    spark = SparkSession.builder.appName(f"playledger-{args.command}").getOrCreate()
    if args.command == "daily":
        run_id, report = daily.daily_build_or_reuse_report(
            spark,
            tables.listen_events(spark, args.data),
            tables.song_records(spark, args.data),
            args.root,
            force=args.force,
        )
        print(f"run {run_id}: {report.count()} titles in the published report")
    else:
        available_jobs()[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
        print(f"{args.name}: written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
