"""The landed tables: dimensions, the run log and the response archive.

``load_archive`` opens each table lazily as a Parquet scan so that filters
(for example on ``run_id``) and column selections reach the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("cities", "grid_regions", "ingest_runs",
               "weather_responses", "grid_responses", "series_responses")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


RESPONSE_TABLES = ("weather_responses", "grid_responses", "series_responses")

BATCH_KEY = "spark.sql.parquet.columnarReaderBatchSize"
BODY_BATCH_ROWS = 8


def read_few_rows_at_once(spark: SparkSession) -> None:
    """Let the session read Parquet in batches of at most ``BODY_BATCH_ROWS`` rows.

    A task holds a whole batch in memory, in a buffer that doubles as it grows.
    Response bodies can exceed a megabyte, so Spark's default of 4,096 rows can
    take several gigabytes.  Spark has this setting for a session only, and looks
    it up when a query runs.
    """
    if int(spark.conf.get(BATCH_KEY)) > BODY_BATCH_ROWS:
        spark.conf.set(BATCH_KEY, str(BODY_BATCH_ROWS))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if name in RESPONSE_TABLES:
        read_few_rows_at_once(spark)
    return spark.read.parquet(table_path(tables_dir, name))


class Archive:
    """All inputs of the study, each opened as a lazy DataFrame on first use.

    A job therefore only needs the tables it reads.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._dir = tables_dir
        self._open: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._dir, name)
        return self._open[name]

    @property
    def cities(self) -> DataFrame:
        return self._table("cities")

    @property
    def grid_regions(self) -> DataFrame:
        return self._table("grid_regions")

    @property
    def ingest_runs(self) -> DataFrame:
        return self._table("ingest_runs")

    @property
    def weather_responses(self) -> DataFrame:
        return self._table("weather_responses")

    @property
    def grid_responses(self) -> DataFrame:
        return self._table("grid_responses")

    @property
    def series_responses(self) -> DataFrame:
        return self._table("series_responses")


def load_archive(spark: SparkSession, tables_dir: str | Archive) -> Archive:
    """The tables of a folder; an archive that is open already is taken as it is."""
    return tables_dir if isinstance(tables_dir, Archive) else Archive(spark, tables_dir)
