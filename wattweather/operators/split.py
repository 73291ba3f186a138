"""Low/High labels against a median, and marker sizes for the map.

The statistic of the whole table is a one-row aggregate used as a scalar
subquery, so no row moves to a single task and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _split(df: DataFrame, col: str, threshold: F.Column) -> F.Column:
    v = F.col(col)
    return F.when(v.isNull(), F.lit(None).cast("string")) \
        .when(v <= threshold, "Low").otherwise("High")


def approx_median_split(df: DataFrame, col: str = "value", accuracy: int = 10000) -> DataFrame:
    """Add ``color``: Low at or below an approximate median of ``col``, else High.

    ``percentile_approx`` merges per-partition sketches; with the default
    accuracy the chosen value ranks within ``n / accuracy`` of the middle.
    """
    q = df.agg(F.percentile_approx(col, 0.5, accuracy).alias("q")).scalar()
    return df.withColumn("color", _split(df, col, q))


def median_split(df: DataFrame, col: str = "value") -> DataFrame:
    """Add ``color`` against the exact interpolated median (ties go to Low).

    Exact percentiles keep the distinct values in memory, so use this on
    small summaries such as one row per city, never on a raw fact table.
    """
    q = df.agg(F.percentile(col, 0.5).alias("q")).scalar()
    return df.withColumn("color", _split(df, col, q))


def scale_size(df: DataFrame, col: str = "value", floor: float = 0.1) -> DataFrame:
    """Add ``size``: ``(s - min) / (max - min + 1e-6) * 50 + 10`` with ``s = max(v, floor)``.

    A null value keeps a null size; equal values all give 10.
    """
    v = F.col(col)
    s = F.when(v < floor, F.lit(floor)).otherwise(v)
    bounds = df.select(s.alias("_s")).agg(F.min("_s").alias("lo"), F.max("_s").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return df.withColumn("size", (s - lo) / (hi - lo + F.lit(1e-6)) * 50 + 10)
