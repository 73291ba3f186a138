"""Command line: ingest one run to CSV, or write any job's result.

    python -m wattweather.cli ingest --tables DIR --out DIR [--run-id RUN]
    python -m wattweather.cli run JOB --tables DIR --out DIR [--master URL]
    python -m wattweather.cli history --tables DIR --weather DIR --energy DIR

``ingest`` builds one run's daily weather and energy tables and overwrites
``<out>/weather`` and ``<out>/energy`` as headed CSV folders (the default
run is the latest completed one; a stopped run writes nothing).  ``run``
writes the named job of ``wattweather.jobs`` as Parquet to ``<out>``.
``history`` applies the completed runs that the stored merged tables lack;
running it again, or after a stopped run's restart, is safe.
"""

from __future__ import annotations

import argparse
import sys

from wattweather import jobs
from wattweather.session import build_session
from wattweather.sources.stored_history import apply_energy_runs, apply_weather_runs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattweather")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="build one run and write the two CSV outputs")
    ingest.add_argument("--tables", required=True, help="folder of the landed tables")
    ingest.add_argument("--out", required=True, help="folder for weather/ and energy/")
    ingest.add_argument("--run-id", type=int, default=None)
    run = sub.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    hist = sub.add_parser("history", help="apply every completed run to the stored merged tables")
    hist.add_argument("--tables", required=True)
    hist.add_argument("--weather", required=True, help="stored merged weather table")
    hist.add_argument("--energy", required=True, help="stored merged energy table")
    for p in (ingest, run, hist):
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session("wattweather", master=args.master)
    if args.command == "ingest":
        report = jobs.ingest_run_to_csv(spark, args.tables, run_id=args.run_id, out_dir=args.out)
        for row in report.collect():
            print(f"{row['table']}: {row['rows']} rows")
    elif args.command == "history":
        apply_weather_runs(spark, args.tables, args.weather)
        apply_energy_runs(spark, args.tables, args.energy)
    else:
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
