"""Streams stopped and restarted over files that land in several waves.

Later files also carry copies of responses landed earlier, as repeated
landings do; the results must equal the batch jobs over all files.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import differences
from wattweather import jobs
from wattweather.streaming import monitor

STATIC = ("cities", "grid_regions", "ingest_runs")


def land_in_waves(spark, source_dir, target_dir, tables, waves=3):
    """Copy the static tables, and append each response table in ``waves`` parts.

    Returns a function that lands wave ``i`` (0-based) of every table.
    """
    for name in STATIC:
        spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")) \
            .write.parquet(os.path.join(target_dir, f"{name}.parquet"))
    parts = {}
    for name in tables:
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        df = df.withColumn("_part", F.pmod(F.xxhash64("response_id"), F.lit(waves))).cache()
        copies = df.where(F.col("_part") == 0).limit(5).withColumn("_part", F.lit(waves - 1))
        parts[name] = df.unionByName(copies)

    def land(i):
        for name, df in parts.items():
            (df.where(F.col("_part") == i).drop("_part").coalesce(1)
             .write.mode("append").parquet(os.path.join(target_dir, f"{name}.parquet")))
    return land


def test_fetch_monitor_restart_does_not_double_count(spark, small_dir, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    state = os.path.join(scratch_dir, "state")
    land = land_in_waves(spark, small_dir, tables,
                          ["weather_responses", "grid_responses", "series_responses"])
    land(0)
    monitor.stream_fetch_monitor(spark, tables, state_dir=state).count()
    land(1)
    land(2)
    got = monitor.stream_fetch_monitor(spark, tables, state_dir=state)
    want = jobs.fetch_attempt_summary(spark, small_dir).select(
        "run_id", "feed", "attempts", "failed", "invalid", "empty")
    assert differences(got.toPandas(), want.toPandas()) == []
