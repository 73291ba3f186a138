"""Running counts over the response streams.

Both monitors are streaming aggregations whose state Spark checkpoints:
the fetch monitor first drops repeated landings (``dropDuplicates`` on the
feed and response id, so a copy in a later micro-batch is not counted
again), the freshness monitor needs no de-duplication because a maximum is
unchanged by copies.  Each micro-batch writes the complete, small result
(one row per run and feed, or per station and respondent) over the result
folder, which is read back when the streams are consumed.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweather.plans.checks import attempt_counts, unusable
from wattweather.session import fresh_dir, path_exists
from wattweather.sources.payloads import grid_rows, landing_outcomes, weather_rows
from wattweather.streaming.history import store_batches
from wattweather.streaming.sources import response_stream

FEED_TABLES = {"weather": "weather_responses", "grid": "grid_responses",
               "series": "series_responses"}


def _read_result(spark: SparkSession, state: str, like: DataFrame) -> DataFrame:
    out = os.path.join(state, "result")
    if not path_exists(spark, out):
        return spark.createDataFrame([], like.schema)
    return spark.read.parquet(out)


def _write_complete(result: DataFrame, state: str, name: str):
    out = os.path.join(state, "result")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (result.writeStream.queryName(f"{name}-{os.path.basename(state)}")
            .outputMode("complete")
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start())


def stream_fetch_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per run and feed: attempts, failed, invalid and empty responses, as they land."""
    state = state_dir or fresh_dir(spark, "stream_fetch_monitor")
    outcomes = None
    for feed, table in FEED_TABLES.items():
        o = landing_outcomes(response_stream(spark, tables_dir, table, files_per_batch), feed)
        outcomes = o if outcomes is None else outcomes.unionByName(o)
    counts = attempt_counts(outcomes.dropDuplicates(["feed", "response_id"]))
    _write_complete(counts, state, "fetch-monitor").awaitTermination()
    cols = ["attempts", "failed", "invalid", "empty"]
    return _read_result(spark, state, counts).select(
        "run_id", "feed", *[F.col(c).cast("long").alias(c) for c in cols])


def stream_quarantine(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """The responses of all feeds that give no readings, each judged once, as they land.

    Every micro-batch appends the responses it sets aside to the stored table
    ``<state_dir>/quarantine``.  The state that drops repeated landings holds only
    the ids of responses set aside, not those of all responses.
    """
    state = state_dir or fresh_dir(spark, "stream_quarantine")
    judged = reduce(DataFrame.unionByName, [unusable(landing_outcomes(
        response_stream(spark, tables_dir, table, files_per_batch), feed)) for feed, table in FEED_TABLES.items()])
    once = judged.dropDuplicates(["feed", "response_id"])
    store = os.path.join(state, "quarantine")
    store_batches(once, store, os.path.join(state, "checkpoint"), f"quarantine-{os.path.basename(state)}").awaitTermination()
    if not path_exists(spark, store):
        return spark.createDataFrame([], once.schema)
    return spark.read.parquet(store).select(*once.columns)


def stream_freshness(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Latest reading date per weather station and per grid respondent, as they land."""
    state = state_dir or fresh_dir(spark, "stream_freshness")
    weather = (weather_rows(response_stream(spark, tables_dir, "weather_responses", files_per_batch))
               .where(F.col("datatype").isin("TMAX", "TMIN") & F.col("value").isNotNull())
               .select(F.lit("station").alias("kind"), F.col("station_id").alias("key"), "date"))
    grid = (grid_rows(response_stream(spark, tables_dir, "grid_responses", files_per_batch))
            .where(F.col("value").isNotNull())
            .select(F.lit("respondent").alias("kind"), F.col("respondent").alias("key"), "date"))
    latest = weather.unionByName(grid).groupBy("kind", "key").agg(F.max("date").alias("latest_date"))
    _write_complete(latest, state, "freshness").awaitTermination()
    return _read_result(spark, state, latest).select("kind", "key", "latest_date")
