"""Headed CSV outputs of the daily tables, and reading them back.

Each output is a folder of CSV part files with a header row and no index
column, written by the executors in parallel.  Reading uses a fixed schema
(never inference), so dates parse as dates; nulls are
written as \\N, so blank texts and outer spaces read back as they were.  A
missing output is an error rather than an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
])

ENERGY_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_units", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
])

_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "\\N",
            "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A quoted empty field is an empty text; Spark's reader names it by what it stands for.
_READ_OPTIONS = _OPTIONS | {"emptyValue": ""}


def write_csv_table(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as headed CSV; return the rows written.

    With nothing to write the existing output is left untouched and 0 is
    returned.  The rows are counted from a persisted copy, so the table is
    computed once for the check, the count and the write.
    """
    cached = df.persist()
    try:
        rows = cached.count()
        if rows == 0:
            return 0
        cached.write.mode("overwrite").options(**_OPTIONS).csv(path)
        return rows
    finally:
        cached.unpersist()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV output with a fixed schema; fail if it is missing.

    ``enforceSchema`` is off so the header is checked against the schema's
    column names.
    """
    return (spark.read.schema(schema).options(**_READ_OPTIONS)
            .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
