"""Ingest runs: which runs count, their windows and the default run.

The run log is a small fixed-size table (one row per scheduled or manual
run), so it is safe to broadcast it into joins with the response archive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    run_id: int
    status: str
    window_start: date
    window_end: date


def run_windows(ingest_runs: DataFrame, only_ok: bool = True) -> DataFrame:
    """Runs with their request window ``as_of - lookback_days .. as_of``.

    Columns: run_id, started_at, status, window_start, window_end.
    """
    runs = ingest_runs
    if only_ok:
        runs = runs.where(F.col("status") == "ok")
    return runs.select("run_id", "started_at", "status",
                       F.date_sub("as_of", F.col("lookback_days")).alias("window_start"),
                       F.col("as_of").alias("window_end"))


def resolve_run(ingest_runs: DataFrame, run_id: int | None = None) -> Run:
    """The run to build: ``run_id`` if given, else the latest-started ok run.

    Reads one row of the run log on the driver, so that the run id becomes a
    literal that Spark can push into the archive scans.
    """
    runs = run_windows(ingest_runs, only_ok=run_id is None)
    if run_id is None:
        row = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
    else:
        row = runs.where(F.col("run_id") == F.lit(run_id)).first()
    if row is None:
        raise ValueError(f"no such run: {run_id!r}" if run_id is not None else "no completed run")
    return Run(int(row["run_id"]), row["status"], row["window_start"], row["window_end"])


def one_run_window(ingest_runs: DataFrame, run: Run) -> DataFrame:
    """The run log restricted to one run, in the shape of ``run_windows``."""
    return run_windows(ingest_runs, only_ok=False).where(F.col("run_id") == F.lit(run.run_id))
